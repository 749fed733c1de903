"""Signal breakdown and accuracy intervals against plain countings, on the test tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations, product

import numpy as np

from eodspark.operators import tracking
from eodspark.operators.watchlist import BREAKDOWN
from eodspark.plans import market_jobs, watchlist_jobs
from eodspark.tables import Tables


def test_every_subtotal_equals_counting_its_signals(spark, small_dir):
    t = Tables(spark, small_dir)
    regimes = {r.trading_date: r.regime for r in market_jobs.market_context_job(spark, small_dir).collect()}
    quality = {(r.as_of_date, r.sc_code): r.data_quality for r in watchlist_jobs.options_score_job(spark, small_dir).collect()}
    bars = {}
    for r in t.equity_bars.select("sc_code", "trading_date", "sc_group", "close_price").collect():
        bars.setdefault(r.sc_code, {})[r.trading_date] = (r.sc_group, r.close_price)
    signals = []
    for r in watchlist_jobs.signal_decisions_job(spark, small_dir).collect():
        if r.direction not in ("BULLISH", "BEARISH"):
            continue
        own = bars[r.sc_code]
        group = (own[max(d for d in own if d <= r.as_of_date)][0] or "").strip(" ") or "NONE"
        later = min((d for d in own if d > r.as_of_date), default=None)
        close = own[later][1] if later else None
        gain = None if close is None else (float(close) - r.close_price) / r.close_price * (100 if r.direction == "BULLISH" else -100)
        signals.append(((regimes[r.as_of_date], r.direction, quality[r.as_of_date, r.sc_code], group), gain))
    want = {}
    for names in (names for n in range(5) for names in combinations(range(4), n)):
        for values, gain in signals:
            key = (",".join(BREAKDOWN[i] for i in names), *(v if i in names else None for i, v in enumerate(values)))
            want.setdefault(key, []).append(gain)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in watchlist_jobs.signal_breakdown_job(spark, small_dir).collect()}
    assert signals and found.keys() == want.keys()
    for key, gains in want.items():
        known = [g for g in gains if g is not None]
        right = sum(g > 0 for g in known)
        assert found[key][:3] == (len(gains), len(known), right)
        assert np.isclose(found[key][3], right / len(known) * 100 if known else 0)
        assert np.isclose(found[key][4], np.mean(known)) if known else found[key][4] is None


def test_redrawn_range_equals_all_possible_redraws():
    correct, calls = np.array([1, 0, 5, 2]), np.array([2, 3, 5, 7])
    every = sorted(correct[list(draw)].sum() / calls[list(draw)].sum() * 100 for draw in product(range(4), repeat=4))
    low, high = tracking.redrawn_range(correct, calls)

    def at(share):
        return every[int(np.ceil(share * len(every))) - 1]

    assert at(0.015) <= low <= at(0.035) and at(0.965) <= high <= at(0.985)
    assert tracking.redrawn_range(np.array([3]), np.array([4])) == (75, 75)


def test_intervals_cover_a_planted_rate_although_days_move_together():
    draw, covered = np.random.default_rng(5), 0
    for _ in range(300):
        right = draw.beta(3, 2, 60)  # each day has a rate of its own; 60% on average
        calls = draw.integers(5, 30, 60)
        low, high = tracking.redrawn_range(draw.binomial(calls, right), calls, 2000)
        covered += low <= 60 <= high
    assert 0.9 <= covered / 300 <= 0.98


def test_intervals_do_not_depend_on_order_or_partitions(spark):
    draw, day = np.random.default_rng(6), dt.date(2024, 3, 1)
    rows = [(day + dt.timedelta(int(i) % 20), str(i), int(h), bool(draw.random() < 0.6) if i % 9 else None) for i in range(400) for h in (1, 3)]
    calls = [(day + dt.timedelta(i % 20), str(i), "ABC"[i % 3]) for i in range(400)]
    predictions = spark.createDataFrame(calls, "prediction_date date, sc_code string, strategy_type string")
    results = [sorted(map(tuple, tracking.accuracy_intervals(predictions, spark.createDataFrame(
        some, "prediction_date date, sc_code string, days_after int, direction_correct boolean").repartition(n)).collect()))
        for some, n in ((rows, 1), (rows[::-1], 5))]
    assert results[0] == results[1] and len(results[0]) == 6
    for strategy, after, dates, n, accuracy, low, high, beats in results[0]:
        own = [r for r in rows if r[2] == after and "ABC"[int(r[1]) % 3] == strategy and r[3] is not None]
        assert (dates, n, beats) == (len({r[0] for r in own}), len(own), low > 50)
        assert low <= accuracy <= high and np.isclose(accuracy, sum(r[3] for r in own) / len(own) * 100)


def test_intervals_of_the_exported_predictions(spark, small_dir):
    from eodspark.plans import tracking_jobs

    strategies = {(r.prediction_date, r.sc_code): r.strategy_type for r in tracking_jobs.prediction_levels_job(spark, small_dir).collect()}
    want = {}
    for r in tracking_jobs.prediction_outcomes_job(spark, small_dir).collect():
        if r.direction_correct is not None:
            want.setdefault((strategies[r.prediction_date, r.sc_code], r.days_after), []).append(r.direction_correct)
    found = tracking_jobs.accuracy_intervals_job(spark, small_dir).collect()
    assert {(r.strategy_type, r.days_after): (r.calls, round(r.accuracy_pct, 6)) for r in found} == {
        key: (len(right), round(np.mean(right) * 100, 6)) for key, right in want.items()}
