"""Ledger jobs against a plain reading of the position rules."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from eodspark.plans import tracking_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _marks(tables: str):
    bars = _rows(tables, "equity_bars")
    as_of = max(b["trading_date"] for b in bars)
    latest = {}
    for b in bars:
        if b["trading_date"] <= as_of:
            cur = latest.get(b["sc_code"])
            if cur is None or b["trading_date"] > cur["trading_date"]:
                latest[b["sc_code"]] = b
    out = {}
    for p in _rows(tables, "paper_positions"):
        if p["status"] != "OPEN" or p["sc_code"] not in latest:
            continue
        bar = latest[p["sc_code"]]
        q = p["quantity"] or 100
        if bar["close_price"] is None:
            pnl = pct = None
        else:
            sign = 1 if p["direction"] == "BUY" else -1
            pnl = sign * float(bar["close_price"] - p["entry_price"]) * q
            pct = sign * float(bar["close_price"] - p["entry_price"]) / float(p["entry_price"]) * 100
        out[p["trade_id"]] = {"bar": bar, "pnl": pnl, "pct": pct,
                              "days": (as_of - p["entry_date"]).days, "as_of": as_of}
    return out


def test_mark_to_market(spark, tables):
    want = _marks(tables)
    got = {r["trade_id"]: r for r in tracking_jobs.mark_to_market_job(spark, tables).collect()}
    assert set(got) == set(want)
    for tid, m in want.items():
        g = got[tid]
        assert g["bar_date"] == m["bar"]["trading_date"]
        assert g["current_price"] == m["bar"]["close_price"]
        assert g["days_held"] == m["days"]
        for a, b in ((g["pnl_amount"], m["pnl"]), (g["pnl_percent"], m["pct"])):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _reason(m, direction):
    pct, days, bar = m["pct"], m["days"], m["bar"]
    if pct is None:
        return None
    if pct <= -2:
        return "STOP_LOSS"
    if pct >= 3:
        return "TARGET"
    if days >= 5:
        return "TIME_EXIT"
    if (direction == "BUY" and 1 < pct < 1.5 and days >= 2 and bar["high_price"] is not None
            and float(bar["high_price"]) > 1.015 * float(bar["close_price"])):
        return "TRAILING_STOP"
    return None


def test_position_exits(spark, tables):
    marks = _marks(tables)
    ledger = _rows(tables, "paper_positions")
    got = {r["trade_id"]: r for r in tracking_jobs.position_exits_job(spark, tables).collect()}
    assert len(got) == len({p["trade_id"] for p in ledger})
    for p in ledger:
        g = got[p["trade_id"]]
        m = marks.get(p["trade_id"])
        reason = _reason(m, p["direction"]) if m else None
        if reason is None:
            assert g["status"] == p["status"] and g["exit_reason"] == p["exit_reason"]
            continue
        assert g["status"] == "CLOSED" and g["exit_reason"] == reason
        assert g["exit_date"] == m["as_of"] and g["exit_price"] == m["bar"]["close_price"]
        assert g["holding_days"] == m["days"]
        two = Decimal("0.01")
        assert g["pnl_percent"] == Decimal(repr(m["pct"])).quantize(two, ROUND_HALF_UP)
        assert abs(float(g["pnl_amount"]) - m["pnl"]) <= 0.005 + 1e-9
