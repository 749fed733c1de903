"""Per-code rolling bar metrics as of every trading date.

For an as-of date ``d`` a code's *window* is its bars dated in ``[d - 15, d]`` that
pass the liquidity filter (volume > 0, close >= 100; the filter runs before any
windowing). The newest window bar is the *latest*; the ``h`` bars before it
are the *earlier* bars. Ratios compare the latest bar with the earlier ones.

Plan shape: repeated rows of a (code, date) key are reduced first (partial
aggregation before the shuffle), then the bars are hash-partitioned by code; a
per-code window collects the up-to-15 preceding bars of each bar (a row frame,
because a code has at most one bar per day) and the date of its next bar. Each
bar then serves as *latest* for the as-of dates from its own date up to the day
before its next bar (at most 16 days); those candidate dates are matched with
an equi-join against the broadcast table of trading dates. Preceding bars that
fall outside the as-of date's calendar window are filtered out of the array.
No row is duplicated more than the number of as-of dates it serves, which for
a code that trades daily is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import distinct_dates
from eodspark.functions.keys import one_row_per_key

WINDOW_DAYS = 15
MIN_CLOSE = 100


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _arr_sum_long(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x[field].cast("bigint"), F.lit(0)))


def _arr_sum_dbl(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0.0),
                       lambda acc, x: acc + F.coalesce(x[field], F.lit(0.0)))


def _arr_count(arr: Column, field: str) -> Column:
    return F.size(F.filter(arr, lambda x: x[field].isNotNull()))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


def _ratio(latest: Column, mean: Column) -> Column:
    """latest / mean, 0 when the mean is not positive or unknown."""
    return F.when(mean > 0, F.try_divide(latest.cast("double"), mean)).otherwise(F.lit(0.0))


def bar_measures(df: DataFrame) -> DataFrame:
    """Single-bar measures: change %, intraday range % and close position in range.

    Prices are taken as doubles before any arithmetic, so that values on a
    tier boundary (a close exactly 70% up the range) fall where they do in
    binary floating point. A measure whose guard cannot be checked (a NULL
    price) takes its fallback, as a failed comparison does.
    """
    rng = _dbl("high_price") - _dbl("low_price")
    return df.withColumns({
        "price_change_pct": F.when(
            F.col("prev_close") > 0,
            F.try_divide(_dbl("close_price") - _dbl("prev_close"),
                         _dbl("prev_close")) * 100.0).otherwise(F.lit(0.0)),
        "intraday_volatility_pct": F.when(
            F.col("open_price") > 0,
            F.try_divide(rng, _dbl("open_price")) * 100.0).otherwise(F.lit(0.0)),
        "price_strength": F.when(
            rng > 0,
            F.try_divide(_dbl("close_price") - _dbl("low_price"), rng) * 100.0
        ).otherwise(F.lit(50.0)),
    })


def window_bars(bars: DataFrame, min_close: float = MIN_CLOSE) -> DataFrame:
    """Bars that may enter a metrics window, one per (code, date).

    Repeated rows of a key are reduced by an aggregation whose partial step runs
    before the shuffle, so copies of one key never meet in a single task however
    many there are.
    """
    kept = (bars
            .where((F.col("no_of_shrs") > 0) & (F.col("close_price") >= min_close))
            .select("sc_code", "sc_name", "trading_date", "open_price", "high_price",
                    "low_price", "close_price", "prev_close", "no_of_shrs", "no_of_trades",
                    "net_turnover"))
    return one_row_per_key(kept, ["sc_code", "trading_date"])


def intraday_metrics_full(bars: DataFrame, window_days: int = WINDOW_DAYS,
                          min_close: float = MIN_CLOSE, fresh_only: bool = False) -> DataFrame:
    """Metrics per (as_of_date, sc_code), with the latest bar's raw fields kept.

    ``bars`` is the bar table; the as-of dates are all its trading dates. Codes
    need at least one earlier window bar. With ``fresh_only`` a code whose
    latest bar is older than the as-of date is left out.
    """
    as_of_dates = distinct_dates(bars, "trading_date", "as_of_date")
    kept = window_bars(bars, min_close)
    w = Window.partitionBy("sc_code").orderBy("trading_date")
    hist_item = F.struct(
        F.col("trading_date").alias("d"),
        F.col("no_of_shrs").alias("vol"),
        _dbl("net_turnover").alias("turn"),
        F.col("no_of_trades").alias("trades"),
        (_dbl("high_price") - _dbl("low_price")).alias("rng"),
        _dbl("close_price").alias("close"),
    )
    with_hist = kept.select(
        "*",
        F.collect_list(hist_item).over(w.rowsBetween(-window_days, -1)).alias("hist"),
        F.lead("trading_date").over(w).alias("next_date"),
    )
    last_served = F.least(
        F.date_add("trading_date", window_days),
        F.coalesce(F.date_sub("next_date", 1), F.date_add("trading_date", window_days)))
    served = (with_hist
              .withColumn("as_of_date", F.explode(F.sequence(F.col("trading_date"), last_served)))
              .join(F.broadcast(as_of_dates), "as_of_date"))
    if fresh_only:
        served = served.where(F.col("trading_date") == F.col("as_of_date"))

    earlier = F.filter("hist", lambda x: x["d"] >= F.date_sub(F.col("as_of_date"), window_days))
    staged = served.withColumn("earlier", earlier).withColumn("h", F.size("earlier")) \
                   .where(F.col("h") >= 1)

    e = F.col("earlier")
    h = F.col("h")
    last5 = F.slice(e, F.greatest(h - 4, F.lit(1)), F.least(h, F.lit(5)))
    last3 = F.slice(e, F.greatest(h - 2, F.lit(1)), F.least(h, F.lit(3)))
    vol_sum = _arr_sum_long(e, "vol")
    vol_mean = _mean(vol_sum, _arr_count(e, "vol"))
    turn_mean = _mean(_arr_sum_dbl(e, "turn"), _arr_count(e, "turn"))
    trades_mean = _mean(_arr_sum_long(e, "trades"), _arr_count(e, "trades"))
    rng_mean5 = _mean(_arr_sum_dbl(last5, "rng"), _arr_count(last5, "rng"))
    close_3_back = F.try_element_at(e, F.lit(-3))["close"]
    last3_vol_mean = _mean(_arr_sum_long(last3, "vol"), F.lit(3))
    before_vol_mean = _mean(vol_sum - _arr_sum_long(last3, "vol"), h - 3)

    measured = bar_measures(staged.withColumns({
        "vol_mean": vol_mean, "turn_mean": turn_mean, "trades_mean": trades_mean,
        "rng_mean5": rng_mean5, "close_3_back": close_3_back,
        "last3_vol_mean": last3_vol_mean, "before_vol_mean": before_vol_mean,
    }))
    volume_ratio = _ratio(F.col("no_of_shrs"), F.col("vol_mean"))
    return measured.select(
        "as_of_date", "sc_code", "sc_name",
        F.col("trading_date").alias("latest_date"),
        _dbl("close_price").alias("close_price"),
        _dbl("open_price").alias("open_price"),
        _dbl("high_price").alias("high_price"),
        _dbl("low_price").alias("low_price"),
        F.col("no_of_shrs").alias("volume"),
        F.col("no_of_trades").alias("trades"),
        _dbl("net_turnover").alias("turnover"),
        volume_ratio.alias("volume_ratio"),
        _ratio(F.col("net_turnover"), F.col("turn_mean")).alias("turnover_ratio"),
        _ratio(F.col("no_of_trades"), F.col("trades_mean")).alias("trades_ratio"),
        "price_change_pct", "intraday_volatility_pct", "price_strength",
        F.when(h < 3, F.col("intraday_volatility_pct"))
         .otherwise(F.try_divide(F.col("rng_mean5"), _dbl("close_price")) * 100.0)
         .alias("atr_pct"),
        F.when(h < 3, F.col("price_change_pct"))
         .otherwise(F.try_divide(_dbl("close_price") - F.col("close_3_back"),
                                 F.col("close_3_back")) * 100.0)
         .alias("momentum_3d"),
        F.when(h < 3, volume_ratio).when(h == 3, F.lit(1.0))
         .otherwise(F.try_divide(F.col("last3_vol_mean"), F.col("before_vol_mean")))
         .alias("volume_trend"),
        (_dbl("net_turnover") / 1e7).alias("turnover_cr"),
        (h + 1).cast("int").alias("days_analyzed"),
    )


METRIC_COLUMNS = [
    "as_of_date", "sc_code", "latest_date", "close_price", "volume_ratio", "turnover_ratio",
    "trades_ratio", "price_change_pct", "intraday_volatility_pct", "price_strength", "atr_pct",
    "momentum_3d", "volume_trend", "turnover_cr", "days_analyzed",
]


def intraday_metrics(bars: DataFrame, window_days: int = WINDOW_DAYS,
                     fresh_only: bool = False) -> DataFrame:
    return intraday_metrics_full(bars, window_days, fresh_only=fresh_only).select(*METRIC_COLUMNS)


def history_depth(metrics: DataFrame) -> DataFrame:
    """Number of codes per count of bars analysed, per as-of date."""
    return (metrics.groupBy("as_of_date", "days_analyzed")
            .agg(F.count(F.lit(1)).alias("n_codes")))


def stale_codes(metrics: DataFrame) -> DataFrame:
    """Codes whose latest window bar is older than the as-of date."""
    return (metrics.where(F.col("latest_date") < F.col("as_of_date"))
            .select("as_of_date", "sc_code", "latest_date",
                    F.datediff("as_of_date", "latest_date").alias("days_stale")))
