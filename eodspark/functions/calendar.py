"""Date expressions and small date-level tables.

Date-level tables (one row per calendar day) are bounded by the calendar, not
by the data volume: a year has at most 366 rows. That bound is what makes it
safe to broadcast them into joins with row-level data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def is_weekday(d: Column) -> Column:
    """Monday to Friday."""
    return F.dayofweek(d).between(2, 6)


def last_thursday(month_start: Column) -> Column:
    """Last Thursday of the month that contains ``month_start``."""
    return F.next_day(F.date_sub(F.last_day(month_start), 7), "Thu")


def nth_thursday_after(d: Column, n: Column | int) -> Column:
    """The n-th Thursday strictly after ``d`` (n = 1 is the next one)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.date_add(F.next_day(d, "Thu"), (n_col - 1) * 7)


def nearest_monthly_expiry(d: Column) -> Column:
    """The first last-Thursday-of-a-month strictly after ``d``."""
    this_month = last_thursday(F.trunc(d, "month"))
    next_month = last_thursday(F.add_months(F.trunc(d, "month"), 1))
    return F.when(this_month > d, this_month).otherwise(next_month)


def day_range(start: Column, end: Column) -> Column:
    """Array of the days from ``start`` to ``end``; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))) \
            .otherwise(F.array().cast("array<date>"))


def calendar_days(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                  name: str = "day") -> DataFrame:
    """One row per calendar day in [start, end] (no rows when start > end)."""
    one = spark.range(1).select(F.lit(str(start)).cast("date").alias("a"),
                                F.lit(str(end)).cast("date").alias("b"))
    return one.select(F.explode(day_range(F.col("a"), F.col("b"))).alias(name))


def distinct_dates(df: DataFrame, col: str = "trading_date", name: str | None = None) -> DataFrame:
    """Distinct dates of a row-level table: a date-level table, safe to broadcast."""
    return df.select(F.col(col).alias(name or col)).where(F.col(name or col).isNotNull()).distinct()


def serve_dates(df: DataFrame, date_col: str, span_days: int, dates: DataFrame,
                as_of_col: str = "as_of_date") -> DataFrame:
    """Fan each row out to the as-of dates within ``span_days`` after its date.

    Each row appears once for every date ``a`` of ``dates`` with
    ``date_col <= a <= date_col + span_days``. The candidate dates are produced by a
    bounded explode and matched with an equi-join against the (broadcast)
    date-level table, so no range join or cross product is planned.
    """
    exploded = df.withColumn(
        as_of_col,
        F.explode(F.sequence(F.col(date_col), F.date_add(F.col(date_col), span_days))))
    return exploded.join(F.broadcast(dates.select(F.col(dates.columns[0]).alias(as_of_col))),
                         as_of_col)
