"""Gate decisions, their backtest and the watchlist files. Odd texts are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from eodspark.operators.watchlist import watchlist_backtest
from eodspark.plans import watchlist_jobs


def test_reasons_add_up_and_taken_signals_make_the_watchlist(spark, small_dir):
    taken = defaultdict(list)
    for row in watchlist_jobs.signal_decisions_job(spark, small_dir).collect():
        change = sum(float(reason.split()[1]) for reason in row.market_reasons)
        assert round(0.5 + change, 1) == row.market_confidence
        directed = row.direction != "NEUTRAL/WAIT"
        assert [r.split()[0] for r in row.market_reasons][:1] == ["REGIME"] * directed
        assert directed == (row.strategy_reason != "UNCLEAR")
        if row.should_trade:
            taken[row.as_of_date].append((-row.options_score, row.sc_code))
    listed = defaultdict(list)
    for row in watchlist_jobs.watchlist_history_job(spark, small_dir).collect():
        listed[row.as_of_date].append((-row.options_score, row.sc_code))
    assert {day: sorted(of)[:30] for day, of in taken.items()} == {day: sorted(of) for day, of in listed.items()}


def test_backtest_counts_the_codes_own_next_bars(spark):
    day = dt.date(2024, 5, 1)
    bars = [("a", 0, 100.0), ("a", 40, 110.0), ("a", 41, None), ("a", 42, 90.0), ("b", 0, 50.0), ("b", 3, 50.0),
            ("c", 0, 10.0)]
    bars = [(code, day + dt.timedelta(n), close) for code, n, close in bars]
    signals = [("a", day + dt.timedelta(2), "BULLISH", 9, True, 100.0), ("b", day, "BEARISH", 8, True, 50.0),
               ("c", day, "BEARISH", 7, False, 10.0), ("b", day + dt.timedelta(2), "BULLISH", 3, True, 50.0)]
    found = watchlist_backtest(
        spark.createDataFrame(signals, "sc_code string, as_of_date date, direction string, options_score int, "
                                       "should_trade boolean, close_price double"),
        spark.createDataFrame([*bars, bars[0]], "sc_code string, trading_date date, close_price double"), n=1, horizons=(1, 2, 3))
    got = {(r.selection, r.direction, r.horizon): tuple(r)[3:] for r in found.collect()}
    assert got == {
        ("LISTED", "BULLISH", 1): (1, 1, 1, 100.0, 10.0), ("LISTED", "BULLISH", 2): (1, 0, 0, 0.0, None),
        ("LISTED", "BULLISH", 3): (1, 1, 0, 0.0, -10.0),
        ("LISTED", "BEARISH", 1): (1, 1, 0, 0.0, 0.0), ("LISTED", "BEARISH", 2): (1, 0, 0, 0.0, None),
        ("LISTED", "BEARISH", 3): (1, 0, 0, 0.0, None),
        ("CROWDED_OUT", "BULLISH", 1): (1, 1, 0, 0.0, 0.0), ("CROWDED_OUT", "BULLISH", 2): (1, 0, 0, 0.0, None),
        ("CROWDED_OUT", "BULLISH", 3): (1, 0, 0, 0.0, None),
        **{("SKIPPED", "BEARISH", h): (1, 0, 0, 0.0, None) for h in (1, 2, 3)}}


def test_watchlist_files_hold_the_watchlist(spark, small_dir):
    want = sorted((f"options_watchlist_{r.as_of_date:%Y%m%d}.csv", r.rank, r.sc_code, r.close_price, r.market_confidence)
                  for r in watchlist_jobs.watchlist_history_job(spark, small_dir).collect())
    found = watchlist_jobs.watchlist_export_files_job(spark, small_dir)
    assert found.columns == ["file_name", "position", *watchlist_jobs.FILE_FIELDS]
    assert sorted((r.file_name, r.position, r.sc_code, r.close_price, r.market_confidence) for r in found.collect()) == want
