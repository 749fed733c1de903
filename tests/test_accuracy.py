"""Accuracy summaries, score buckets, best strategy and z-test against a plain reading."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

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


def _expected(tables):
    files = pq.read_table(os.path.join(tables, "watchlist_files.parquet")).to_pylist()
    bars = pq.read_table(os.path.join(tables, "equity_bars.parquet")).to_pylist()
    levels = brute.prediction_levels(brute.export_rows(files))
    by_key = {(b["sc_code"], b["trading_date"]): b for b in bars}
    outcomes = brute.prediction_outcomes(levels, by_key)
    return brute.accuracy_summaries(levels, outcomes, [b["trading_date"] for b in bars])


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_accuracy_summary(spark, tables):
    want = _expected(tables)
    got = {r["summary_date"]: r for r in tracking_jobs.accuracy_summary_job(spark, tables).collect()}
    assert set(got) == set(want)
    for s, w in want.items():
        g = got[s]
        assert g["period_days"] == 30
        assert (g["total_predictions"], g["total_evaluated"]) == (w["total"], w["evaluated"])
        for h in (1, 3, 5):
            assert g[f"direction_correct_{h}d"] == w[f"correct_{h}"]
            assert _close(g[f"direction_accuracy_{h}d"], w[f"acc_{h}"])
        assert _close(g["targets_hit_pct"], w["targets"])
        assert _close(g["stops_hit_pct"], w["stops"])


def test_accuracy_by_score_and_best_strategy(spark, tables):
    want = _expected(tables)
    by_score = {r["summary_date"]: r
                for r in tracking_jobs.accuracy_by_score_job(spark, tables).collect()}
    best = {r["summary_date"]: r for r in tracking_jobs.best_strategy_job(spark, tables).collect()}
    assert set(by_score) == set(want) == set(best)
    for s, w in want.items():
        for k in ("high", "medium", "low"):
            assert _close(by_score[s][f"{k}_score_accuracy"], w[k]), (s, k)
        assert best[s]["best_strategy"] == w["best"][0]
        assert _close(best[s]["best_strategy_accuracy"], w["best"][1])


def test_accuracy_ztest(spark, tables):
    want = _expected(tables)
    got = {(r["summary_date"], r["horizon"]): r
           for r in tracking_jobs.accuracy_ztest_job(spark, tables).collect()}
    assert len(got) == 3 * len(want)
    for s, w in want.items():
        for h in (1, 3, 5):
            g = got[(s, h)]
            n = w[f"n_{h}"]
            p = float(Decimal(repr(w[f"acc_{h}"])).quantize(Decimal("0.01"), ROUND_HALF_UP)) / 100
            assert g["n"] == n and _close(g["accuracy"], p)
            if n >= 30:
                z = (p - 0.5) / math.sqrt(0.25 / n)
                assert _close(g["z"], z) and g["significant"] == (abs(z) > 1.96)
            else:
                assert g["z"] is None and g["significant"] is False


def test_exclude_neutral_drops_neutral_calls(spark, data_root):
    from eodspark.operators import tracking
    from eodspark.sources.exports import load_watchlist_exports
    tables = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(os.path.join(tables, "watchlist_files.parquet"))
    bars = spark.read.parquet(os.path.join(tables, "equity_bars.parquet"))
    preds = tracking.prediction_levels(load_watchlist_exports(files))
    outs = tracking.prediction_outcomes(preds, bars)
    kept = tracking.summary_rows(preds, outs, bars, exclude_neutral=True)
    every = tracking.summary_rows(preds, outs, bars)
    neutral = every.where("predicted_direction = 'NEUTRAL'").count()
    assert kept.where("predicted_direction = 'NEUTRAL'").count() == 0
    assert kept.count() == every.count() - neutral
