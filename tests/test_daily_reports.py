"""The stored accuracy report and the trading sheets, as kept and as read back."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from eodspark.operators import tracking
from eodspark.operators.options import TRADING_SHEET
from eodspark.plans import derivatives_jobs, tracking_jobs


def test_latest_summary_is_the_newest_stored_report(spark, small_dir):
    (got,) = tracking_jobs.latest_summary_job(spark, small_dir).collect()
    want = {}
    for job in (tracking_jobs.accuracy_summary_job, tracking_jobs.accuracy_by_score_job,
                tracking_jobs.best_strategy_job):
        newest = max(job(spark, small_dir).collect(), key=lambda r: r["summary_date"])
        want |= newest.asDict()
    assert set(got.asDict()) == set(want) and len(want) == 17
    for name, value in got.asDict().items():
        if isinstance(value, Decimal):
            assert abs(float(value) - want[name]) <= 0.005 + 1e-9, name
        else:
            assert value == want[name], name


def test_storing_a_report_again_replaces_its_row(spark, scratch_dir):
    def report(total):
        row = {c: 50.005 for c in tracking_jobs.REPORT_COLUMNS}
        row |= {c: 1 for c in tracking_jobs.COUNTS}
        row |= {"summary_date": dt.date(2024, 5, 2), "total_predictions": total, "total_evaluated": 1,
                "best_strategy": "MOMENTUM"}
        return spark.createDataFrame([row])

    path = os.path.join(scratch_dir, "summaries")
    tracking_jobs.store_report(spark, path, report(3))
    (row,) = tracking_jobs.latest_summary(tracking_jobs.store_report(spark, path, report(4))).collect()
    assert row["total_predictions"] == 4 and row["targets_hit_pct"] == Decimal("50.01")
    assert tracking_jobs.latest_summary(spark.read.parquet(path).limit(0)).count() == 0


def test_repeated_bars_give_one_outcome(spark):
    day = dt.date(2024, 5, 2)
    predictions = spark.createDataFrame(
        [(day, "1", "BULLISH", 10.0, 11.0, 9.0)],
        "prediction_date date, sc_code string, predicted_direction string, entry_price double, "
        "target_price double, stop_loss double")
    bars = spark.createDataFrame(
        [("1", day + dt.timedelta(1), 10.0, 12.0, 10.0, 11.5, 5)] * 3,
        "sc_code string, trading_date date, open_price double, high_price double, low_price double, "
        "close_price double, no_of_shrs long")
    (row,) = tracking.prediction_outcomes(predictions, bars).collect()
    assert row["days_after"] == 1 and row["target_hit"] and row["actual_close"] == 11.5


def test_trading_sheets_are_ordered_and_complete(spark, small_dir):
    sheets = derivatives_jobs.trading_sheet_job(spark, small_dir)
    assert sheets.columns == ["setup_date", "position", *TRADING_SHEET]
    rows = sheets.orderBy("setup_date", "position").collect()
    assert len(rows) == derivatives_jobs.trade_setups_job(spark, small_dir).count() > 0
    for before, row in zip(rows, rows[1:]):
        if before["setup_date"] == row["setup_date"]:
            assert row["position"] == before["position"] + 1
            assert row["confidence_score"] <= before["confidence_score"]
        else:
            assert row["position"] == 1
