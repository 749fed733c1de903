"""Screened, gated and ranked watchlists for any number of as-of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.keys import one_row_per_key
from eodspark.operators.market import gate_decisions, market_context
from eodspark.operators.metrics import intraday_metrics_full
from eodspark.operators.scoring import DEFAULT_SCREEN, ScreenPreset, options_score, screen

TOP_N = 30


# Calendar days of history one as-of date's watchlist and market context read:
# the metrics window (15) covers the regime (10) and sector (5) windows.
LOOKBACK_DAYS = 15


def bars_for_date(bars: DataFrame, as_of) -> DataFrame:
    """The bars one as-of date's watchlist and context depend on.

    A literal date range on ``trading_date``, so it reaches the Parquet scan
    (and prunes date partitions); results for ``as_of`` are the same as over
    the whole table.
    """
    day = F.lit(str(as_of)).cast("date")
    return bars.where(F.col("trading_date").between(F.date_sub(day, LOOKBACK_DAYS), day))


def scored_metrics(bars: DataFrame, liquid_codes: DataFrame, fresh_only: bool = False) -> DataFrame:
    return options_score(intraday_metrics_full(bars, fresh_only=fresh_only), liquid_codes)


def top_per_date(df: DataFrame, n: int = TOP_N, date_col: str = "as_of_date") -> DataFrame:
    """Best n rows per date by score, ties by code; planned as a per-date group limit."""
    w = Window.partitionBy(date_col).orderBy(F.desc("options_score"), F.asc("sc_code"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
             .withColumn("rank", F.col("rank").cast("int"))


def signal_decisions(bars: DataFrame, liquid_codes: DataFrame,
                     preset: ScreenPreset = DEFAULT_SCREEN, fresh_only: bool = False,
                     context: DataFrame | None = None) -> DataFrame:
    """Every screened code of every date, with whether and why the market gate takes it."""
    scored = scored_metrics(bars, liquid_codes, fresh_only)
    return gate_decisions(screen(scored, preset), context if context is not None else market_context(bars))


def ranked_watchlist(bars: DataFrame, liquid_codes: DataFrame,
                     preset: ScreenPreset = DEFAULT_SCREEN, n: int = TOP_N,
                     fresh_only: bool = False, context: DataFrame | None = None) -> DataFrame:
    """Score, screen, gate against the market context, then keep the top n per date."""
    return top_per_date(signal_decisions(bars, liquid_codes, preset, fresh_only, context)
                        .where("should_trade"), n)


def next_gains(signals: DataFrame, bars: DataFrame, horizons: tuple[int, ...], newest: tuple[str, ...] = ()) -> DataFrame:
    """Each signal at each ``horizon`` with the ``close`` of that many bars later and its ``gain`` in percent.

    ``signals`` have ``sc_code, as_of_date, direction, entry``; other columns stay. A fall is a gain for
    BEARISH ones. Bars of a code are numbered; a signal knows the number of the last bar up to its
    date, so its later bars are found by an equi-join however long the code paused. Columns named in
    ``newest`` are added from that last bar.
    """
    days = one_row_per_key(bars.select("sc_code", "trading_date", F.col("close_price").cast("double").alias("close"),
                                       F.struct(F.lit(True).alias("known"), *newest).alias("_bar")), ["sc_code", "trading_date"])
    so_far = (Window.partitionBy("sc_code").orderBy("trading_date", F.desc("is_bar"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A bar of the signal's own date comes before the signal.
    both = (days.select("*", F.lit(1).alias("is_bar"))
            .unionByName(signals.withColumnRenamed("as_of_date", "trading_date").withColumn("is_bar", F.lit(0)),
                         allowMissingColumns=True)
            .withColumns({"number": F.sum("is_bar").over(so_far), "_bar": F.last("_bar", ignorenulls=True).over(so_far)}))
    later = both.where("is_bar = 1").select("sc_code", "number", "close")
    due = (both.where("is_bar = 0").select("*", *(F.col(f"_bar.{c}").alias(c) for c in newest)).drop("close", "_bar")
           .withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
           .withColumn("number", F.col("number") + F.col("horizon")))
    gain = F.try_divide(F.col("close") - F.col("entry"), F.col("entry")) * 100.0
    return due.join(later, ["sc_code", "number"], "left").withColumn(
        "gain", F.when(F.col("direction") == "BEARISH", -gain).otherwise(gain))


def accuracy_pct() -> Column:
    return F.coalesce(F.try_divide(F.col("correct") * 100.0, "evaluated"), F.lit(0.0)).alias("accuracy_pct")


def watchlist_backtest(decisions: DataFrame, bars: DataFrame, n: int = TOP_N,
                       horizons: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """How bullish and bearish signals fared after some of their code's next bars.

    Signals are LISTED among the best ``n`` of their date, CROWDED_OUT by them, or SKIPPED by the
    market gate.
    """
    ranks = Window.partitionBy("as_of_date", "should_trade").orderBy(F.desc("options_score"), "sc_code")
    signals = (decisions.withColumn("selection", F.when(~F.col("should_trade"), "SKIPPED")
                                    .when(F.row_number().over(ranks) <= n, "LISTED").otherwise("CROWDED_OUT"))
               .where(F.col("direction").isin("BULLISH", "BEARISH"))
               .select("sc_code", "as_of_date", "selection", "direction", F.col("close_price").alias("entry")))
    return (next_gains(signals, bars, horizons).groupBy("selection", "direction", "horizon")
            .agg(F.count("*").alias("signals"), F.count("close").alias("evaluated"),
                 F.count_if(F.col("gain") > 0).alias("correct"), F.avg("gain").alias("avg_gain_pct"))
            .select("selection", "direction", "horizon", "signals", "evaluated", "correct", accuracy_pct(), "avg_gain_pct"))


BREAKDOWN = ["regime", "direction", "data_quality", "sc_group"]


def signal_breakdown(bars: DataFrame, liquid_codes: DataFrame) -> DataFrame:
    """Next-bar accuracy and gain of all bullish and bearish signals, for every combination of four groupings.

    Signals are counted once by all four (market regime, direction, data quality, series group);
    every subtotal is then added up from these counts in one pass. ``grouped_by`` names the
    groupings that a row stands for, and the others are NULL in it.
    """
    context = market_context(bars)
    # One row per trading date: bounded by the calendar.
    regimes = F.broadcast(context.select(F.col("trading_date").alias("as_of_date"), "regime"))
    signals = (signal_decisions(bars, liquid_codes, context=context).where(F.col("direction").isin("BULLISH", "BEARISH"))
               .select("sc_code", "as_of_date", "direction", "data_quality", F.col("close_price").alias("entry"))
               .join(regimes, "as_of_date", "left"))
    group = F.coalesce(F.nullif(F.trim("sc_group"), F.lit("")), F.lit("NONE"))
    counted = next_gains(signals, bars, (1,), ("sc_group",)).withColumn("sc_group", group).groupBy(*BREAKDOWN).agg(
        F.count("*").alias("signals"), F.count("close").alias("evaluated"), F.count_if(F.col("gain") > 0).alias("correct"),
        F.count("gain").alias("gains"), F.sum("gain").alias("gain"))
    names = F.array_compact(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWN)))
    return (counted.cube(*BREAKDOWN)
            .agg(F.array_join(names, ",").alias("grouped_by"), *(F.sum(c).alias(c) for c in ("signals", "evaluated", "correct")),
                 F.try_divide(F.sum("gain"), F.sum("gains")).alias("avg_gain_pct"))
            .select("grouped_by", *BREAKDOWN, "signals", "evaluated", "correct", accuracy_pct(), "avg_gain_pct"))


def daily_summary(watchlist: DataFrame, with_options_codes: DataFrame | None = None) -> DataFrame:
    """Per date: size, counts by direction, mean score, LOW-quality and F&O counts."""
    df = watchlist
    if with_options_codes is not None:
        flag = with_options_codes.select("sc_code").distinct().withColumn("_fno", F.lit(True))
        df = df.join(flag, "sc_code", "left")
    else:
        df = df.withColumn("_fno", F.lit(None).cast("boolean"))
    d = F.col("direction")
    agg = df.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(d == "BULLISH", 1)).alias("bullish"),
        F.count(F.when(d == "BEARISH", 1)).alias("bearish"),
        F.count(F.when(d == "NEUTRAL/WAIT", 1)).alias("neutral"),
        F.avg("options_score").alias("avg_score"),
        F.count(F.when(F.col("data_quality") == "LOW", 1)).alias("low_quality"),
        F.count(F.when(F.col("_fno"), 1)).alias("with_options"))
    return agg.withColumn("without_options", F.col("total") - F.col("with_options"))
