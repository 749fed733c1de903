"""Trading calendars, pending load dates, missing days and outage streaks.

All tables here are date-level: one row per calendar day at most, so they are
bounded by the span of dates and never by the size of the data.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import calendar_days, is_weekday
from eodspark.sources.landed import date_in_name

STREAK_MAX_STEP = 3
STREAK_MIN_DAYS = 3


def trading_calendar(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    """Weekdays of [start, end] that are not holidays."""
    days = calendar_days(spark, start, end, "trade_date").where(is_weekday(F.col("trade_date")))
    hol = holidays.select(F.col("holiday").alias("trade_date"))
    return days.join(hol, "trade_date", "left_anti")


def pending_load_dates(spark: SparkSession, bars: DataFrame, start, end, as_of,
                       recent_only: bool = False, recent_weekdays: int = 5) -> DataFrame:
    """Weekdays in [start, end], not after as_of, with no bars loaded yet."""
    days = calendar_days(spark, start, end, "load_date") \
        .where(is_weekday(F.col("load_date"))
               & (F.col("load_date") <= F.lit(str(as_of)).cast("date")))
    if recent_only:
        first = np.busday_offset(str(as_of), 1 - recent_weekdays, roll="backward")
        days = days.where(F.col("load_date") >= F.lit(str(first)).cast("date"))
    loaded = bars.select(F.col("trading_date").alias("load_date")).distinct()
    return days.join(loaded, "load_date", "left_anti")


def export_dates(watchlist_files: DataFrame) -> DataFrame:
    base = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return (watchlist_files.select(date_in_name(base, r"(\d{8})", "yyyyMMdd").alias("d"))
            .where(F.col("d").isNotNull()).distinct())


def missing_days(spark: SparkSession, bars: DataFrame, watchlist_files: DataFrame,
                 holidays: DataFrame, start, end) -> DataFrame:
    """Expected trading days with no bars ('bars') or no exported watchlist ('watchlists')."""
    expected = trading_calendar(spark, holidays, start, end).withColumnRenamed("trade_date", "d")
    bar_days = bars.select(F.col("trading_date").alias("d")).distinct()
    no_bars = expected.join(bar_days, "d", "left_anti").withColumn("dataset", F.lit("bars"))
    no_lists = expected.join(export_dates(watchlist_files), "d", "left_anti") \
                       .withColumn("dataset", F.lit("watchlists"))
    return no_bars.unionByName(no_lists).select(
        "dataset", F.col("d").alias("missing_date"),
        F.date_format("d", "EEEE").alias("weekday"))


def gap_streaks(missing: DataFrame, max_step: int = STREAK_MAX_STEP,
                min_days: int = STREAK_MIN_DAYS) -> DataFrame:
    """Runs of missing dates, each at most ``max_step`` days after the previous one."""
    w = Window.partitionBy("dataset").orderBy("missing_date")
    gap = F.datediff("missing_date", F.lag("missing_date").over(w))
    runs = missing.withColumn("_break", F.when(gap.isNull() | (gap > max_step), 1).otherwise(0)) \
                  .withColumn("_run", F.sum("_break").over(w))
    return (runs.groupBy("dataset", "_run")
            .agg(F.min("missing_date").alias("start_date"), F.max("missing_date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .where(F.col("days") >= min_days).drop("_run"))


def gap_summary(spark: SparkSession, missing: DataFrame, as_of, refill_days: dict[str, int] | None = None,
                recent_days: int = 30) -> DataFrame:
    """Per dataset: total, recent against older, and days due for refill."""
    refill = refill_days or {"bars": 30, "watchlists": 7}
    a = F.lit(str(as_of)).cast("date")
    datasets = spark.createDataFrame([(k, v) for k, v in refill.items()],
                                     "dataset string, refill int")
    counts = missing.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("total_gaps"),
        F.count(F.when(F.col("missing_date") >= F.date_sub(a, recent_days), 1)).alias("recent"))
    due = (missing.join(datasets, "dataset")
           .where(F.col("missing_date") >= F.date_sub(a, F.col("refill")))
           .groupBy("dataset").agg(F.count(F.lit(1)).alias("due_for_refill")))
    out = datasets.join(counts, "dataset", "left").join(due, "dataset", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "dataset", F.coalesce("total_gaps", z).alias("total_gaps"),
        F.coalesce("recent", z).alias("recent"),
        (F.coalesce("total_gaps", z) - F.coalesce("recent", z)).alias("older"),
        F.coalesce("due_for_refill", z).alias("due_for_refill"))


DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 6, 28)
