"""Prices and volumes adjusted for splits and bonus issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import day_range, distinct_dates, is_weekday
from eodspark.functions.keys import one_row_per_key
from eodspark.tables import BAR_KEY

PRICES = {"adjusted_open": "open_price", "adjusted_high": "high_price", "adjusted_low": "low_price",
          "adjusted_close": "close_price"}


def _outages_before(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per trading date: how many expected days before it have no bars of any code. One row a date."""
    dates = distinct_dates(bars)
    last = Window.orderBy("trading_date")
    gaps = dates.select("trading_date", F.lag("trading_date").over(last).alias("before")).where("before is not null")
    days = gaps.select("trading_date", F.explode(day_range(F.date_add("before", 1), F.date_sub("trading_date", 1))).alias("day"))
    missed = (days.where(is_weekday(F.col("day")))
              .join(holidays.select(F.col("holiday").alias("day")), "day", "left_anti")
              .groupBy("trading_date").agg(F.count("*").alias("missed")))
    return dates.join(missed, "trading_date", "left").select(
        "trading_date", F.sum(F.coalesce("missed", F.lit(0))).over(last).alias("outages"))


def adjusted_bars(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each bar with the ``factor`` of its date, the ``adjustment`` of all later ones, and adjusted values.

    The exchange restates ``prev_close`` after a split or bonus issue, so its ratio to the code's last
    close is the factor. It is 1 for a first bar, for prices that are missing or not above 0, and
    when a trading day without any bars lies between, since trading may then explain the difference.
    """
    values = [*PRICES.values(), "prev_close"]
    rows = one_row_per_key(bars.select(*BAR_KEY, *(F.col(c).cast("double").alias(c) for c in values), "no_of_shrs"), BAR_KEY)
    # One row per trading date: bounded by the calendar.
    rows = rows.join(F.broadcast(_outages_before(bars, holidays)), "trading_date")
    by_code = Window.partitionBy("sc_code").orderBy("trading_date")
    last_close, last_outages = F.lag("close_price").over(by_code), F.lag("outages").over(by_code)
    known = (F.col("prev_close") > 0) & (last_close > 0) & (F.col("outages") == last_outages)
    rows = rows.withColumn("factor", F.when(known, F.try_divide("prev_close", last_close)).otherwise(1.0))
    newer = Window.partitionBy("sc_code").orderBy(F.desc("trading_date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("adjustment", F.coalesce(F.product("factor").over(newer), F.lit(1.0)))
    return rows.select(
        *BAR_KEY, "factor", "adjustment", *((F.col(c) * F.col("adjustment")).alias(name) for name, c in PRICES.items()),
        F.try_divide(F.col("no_of_shrs").cast("double"), "adjustment").alias("adjusted_volume"))
