"""Prediction tracking agrees with a plain reading of the rules on the small tables."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from eodspark.plans import tracking_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_prediction_levels(spark, tables):
    expected = brute.prediction_levels(brute.export_rows(_rows(tables, "watchlist_files")))
    got = {(r["prediction_date"], r["sc_code"]): r
           for r in tracking_jobs.prediction_levels_job(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, p in expected.items():
        g = got[key]
        assert g["predicted_direction"] == p["direction"], key
        assert (g["entry_price"], g["target_price"], g["stop_loss"]) == \
            (p["entry"], p["target"], p["stop"]), key
        assert _same(g["combined_score"], p["score"]), key
        assert g["strategy_type"] == p["strategy"], key


def test_prediction_outcomes(spark, tables):
    levels = brute.prediction_levels(brute.export_rows(_rows(tables, "watchlist_files")))
    bars = {(b["sc_code"], b["trading_date"]): b for b in _rows(tables, "equity_bars")}
    expected = brute.prediction_outcomes(levels, bars)
    got = {(r["prediction_date"], r["sc_code"], r["days_after"]): r
           for r in tracking_jobs.prediction_outcomes_job(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, o in expected.items():
        g = got[key]
        assert g["evaluation_date"] == o["evaluation_date"]
        assert g["direction_correct"] == o["correct"], key
        assert g["target_hit"] == o["target_hit"], key
        assert g["stop_hit"] == o["stop_hit"], key
        for a, b in (("max_gain_pct", "max_gain"), ("max_loss_pct", "max_loss"),
                     ("close_gain_pct", "close_gain")):
            assert _same(g[a], o[b]), (key, a, g[a], o[b])


def _bars_by_code(tables):
    by_code = {}
    for b in _rows(tables, "equity_bars"):
        by_code.setdefault(b["sc_code"], []).append(b)
    for v in by_code.values():
        v.sort(key=lambda b: b["trading_date"])
    return by_code


def test_prediction_outcomes_trading_days(spark, tables):
    levels = brute.prediction_levels(brute.export_rows(_rows(tables, "watchlist_files")))
    by_code = _bars_by_code(tables)
    want = {}
    for (date, code), p in levels.items():
        later = [b for b in by_code.get(code, []) if b["trading_date"] > date]
        for h in (1, 3, 5):
            if len(later) >= h:
                bar = later[h - 1]
                # The calendar-day rules applied to the h-th later bar.
                o = brute.prediction_outcomes({(date, code): p},
                                              {(code, date + (bar["trading_date"] - date)): bar},
                                              horizons=((bar["trading_date"] - date).days,))
                want[(date, code, h)] = next(iter(o.values())) if o else None
    got = {(r["prediction_date"], r["sc_code"], r["days_after"]): r
           for r in tracking_jobs.prediction_outcomes_trading_days_job(spark, tables).collect()}
    assert set(got) == set(want)
    for key, o in want.items():
        if o is None:
            continue
        g = got[key]
        assert g["evaluation_date"] == o["evaluation_date"]
        assert g["direction_correct"] == o["correct"]
        assert g["target_hit"] == o["target_hit"] and g["stop_hit"] == o["stop_hit"]
        assert _same(g["close_gain_pct"], o["close_gain"])


def test_outcomes_wide_and_recent_calls(spark, tables):
    import datetime as dt
    levels = brute.prediction_levels(brute.export_rows(_rows(tables, "watchlist_files")))
    bars = {(b["sc_code"], b["trading_date"]): b for b in _rows(tables, "equity_bars")}
    as_of = max(d for _, d in bars)
    outs = brute.prediction_outcomes(levels, bars)
    wide = {(r["prediction_date"], r["sc_code"]): r
            for r in tracking_jobs.outcomes_wide_job(spark, tables).collect()}
    recent = {k for k in levels if as_of - dt.timedelta(days=30) <= k[0] <= as_of}
    assert set(wide) == recent
    for k in recent:
        for h in (1, 3, 5):
            o = outs.get((k[0], k[1], h))
            assert wide[k][f"correct_{h}"] == (o["correct"] if o else None)
            assert _same(wide[k][f"gain_{h}"], o["close_gain"] if o else None)
    ones = sorted(((d, c, o) for (d, c, h), o in outs.items()
                   if h == 1 and d >= as_of - dt.timedelta(days=7)),
                  key=lambda x: (-x[0].toordinal(), x[1]))[:20]
    calls = tracking_jobs.recent_calls_job(spark, tables).collect()
    got_recent = sorted((r for r in calls if r["list"] == "RECENT"), key=lambda r: r["position"])
    assert [(r["prediction_date"], r["sc_code"]) for r in got_recent] == \
        [(d, c) for d, c, _ in ones]
    if ones:
        rate = sum(1 for _, _, o in ones if o["correct"]) / len(ones)
        assert all(_same(r["hit_rate"], rate) for r in calls)
    ranked = sorted(enumerate(ones), key=lambda x: (
        x[1][2]["close_gain"] is None, -(x[1][2]["close_gain"] or 0), x[0]))[:5]
    got_best = sorted((r for r in calls if r["list"] == "BEST"), key=lambda r: r["position"])
    assert [(r["prediction_date"], r["sc_code"]) for r in got_best] == \
        [(d, c) for _, (d, c, _) in ranked]
