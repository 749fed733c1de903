"""Exit settings, opening gaps and futures against readings of the rules row by row."""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from eodspark.plans import watchlist_jobs
from eodspark.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def studied(spark, data_root, request):
    """(tables folder, signals, bars by code in date order)"""
    folder = os.path.join(data_root, request.param)
    bars = defaultdict(dict)
    for row in Tables(spark, folder).equity_bars.collect():
        bars[row.sc_code][row.trading_date] = row
    signals = [r for r in watchlist_jobs.signal_decisions_job(spark, folder).collect() if r.direction in ("BULLISH", "BEARISH")]
    return folder, signals, {code: [days[d] for d in sorted(days)] for code, days in bars.items()}


def test_every_exit_setting_equals_following_each_trade(spark, studied):
    folder, signals, bars = studied
    paths = []
    for s in signals:
        if s.should_trade:
            entry, sign = Fraction(str(s.close_price)), -1 if s.direction == "BEARISH" else 1
            paths.append([((b.trading_date - s.as_of_date).days, sign * (Fraction(b.close_price) - entry) / entry * 100)
                          for b in bars[s.sc_code] if b.trading_date > s.as_of_date and b.close_price is not None])
    want = {}
    for stop, target, days in product(range(1, 6), range(1, 11), range(1, 11)):
        ends, gains = dict.fromkeys(["stopped", "hit", "expired", "unfinished"], 0), []
        for path in paths:
            for age, gain in path:
                end = "stopped" if gain <= -stop else "hit" if gain >= target else "expired" if age >= days else None
                if end:
                    gains.append(gain)
                    break
            else:
                end = "unfinished"
            ends[end] += 1
        want[stop, target, days] = (len(paths), *ends.values(), pytest.approx(float(sum(gains) / len(gains))) if gains else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in watchlist_jobs.exit_rule_sweep_job(spark, folder).collect()}
    assert len(got) == 500 and got == want


def test_exit_settings_exist_without_trades(spark, small_dir):
    from eodspark.operators.signal_studies import exit_rule_sweep

    none = watchlist_jobs.signal_decisions_job(spark, small_dir).where("false")
    found = exit_rule_sweep(none, Tables(spark, small_dir).equity_bars).collect()
    assert len(found) == 500 and {tuple(r)[3:] for r in found} == {(0, 0, 0, 0, 0, None)}


def test_gap_risk_equals_sorting_each_codes_gaps(spark, studied):
    folder, _, bars = studied
    found = watchlist_jobs.premarket_gap_risk_job(spark, folder).collect()
    assert len(found) == watchlist_jobs.watchlist_history_job(spark, folder).count()
    for r in found:
        gaps = [(b.trading_date, Fraction(b.open_price - b.prev_close) / Fraction(b.prev_close) * 100) for b in bars[r.sc_code]
                if (b.no_of_shrs or 0) > 0 and (b.open_price or 0) > 0 and (b.prev_close or 0) > 0]
        turn = {"BULLISH": lambda g: -g, "BEARISH": lambda g: g}.get(r.direction, abs)
        past = sorted(turn(g) for day, g in gaps if day <= r.as_of_date)
        later = [turn(g) for day, g in gaps if day > r.as_of_date]
        want = [len(past), *([None] * 3 if not past else [
            sum(g >= 2 for g in past) / len(past) * 100, float(past[-(-95 * len(past) // 100) - 1]), float(past[-1])]),
            float(later[0]) if later else None]
        assert list(r)[3:] == [v if v is None else pytest.approx(v, abs=1e-9) for v in want]
