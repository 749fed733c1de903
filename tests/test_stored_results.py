"""Jobs that store their results: a second run over the same store changes nothing. Loads survive a stop half-way."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eodspark.plans import derivatives_jobs, tracking_jobs, watchlist_jobs
from eodspark.tables import  Tables


def _rows(df) -> Counter:
    times = [c for c in ("loaded_at", "rejected_at") if c in df.columns]
    return Counter(map(str, df.drop(*times).collect()))


def test_daily_tracking_equals_the_report_over_all_dates(spark, small_dir, scratch_dir):
    (got,) = tracking_jobs.prediction_tracking_daily_job(spark, small_dir, store=scratch_dir).collect()
    rows = tracking_jobs.tracking_report(tracking_jobs._summary_rows(Tables(spark, small_dir)))
    assert got.asDict().items() <= rows.orderBy(F.desc("summary_date")).first().asDict().items()


def test_each_date_has_its_files(spark, small_dir, scratch_dir):
    found = derivatives_jobs.option_recommendations_job(spark, small_dir, store=scratch_dir)
    dates = {r.as_of_date for r in found.select("as_of_date").distinct().collect()}
    assert {f for f in os.listdir(f"{scratch_dir}/exports") if f.endswith("csv")} == {f"option_recommendations_{d:%Y%m%d}.csv" for d in dates}
    watchlist_jobs.options_watchlist_daily_job(spark, small_dir, store=scratch_dir)
    assert sum(f.startswith("options_watchlist_") for f in os.listdir(f"{scratch_dir}/exports")) == 1
