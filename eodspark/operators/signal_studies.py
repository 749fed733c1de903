"""What became of past signals: exit settings, opening gaps and the futures market's view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import distinct_dates
from eodspark.functions.keys import one_row_per_key
from eodspark.operators.derivatives import FUTURES
from eodspark.operators.options import mapped_symbols
from eodspark.operators.watchlist import next_gains
from eodspark.sources.contracts import reduce_contracts
from eodspark.tables import BAR_KEY

STOPS, TARGETS, MAX_DAYS = 5, 10, 10
STOP_PCT = 2.0


def _paise(price: str | Column) -> Column:
    """A price of two decimals as a whole number, so that comparisons of ratios are exact."""
    return F.round((F.col(price) if isinstance(price, str) else price) * 100).cast("bigint")


def _with_paths(trades: DataFrame, bars: DataFrame, max_days: int) -> DataFrame:
    """Trades (``sc_code, as_of_date, falls, entry``) with ``path``: their later closes in date order, up to
    the first that is at least ``max_days`` days away."""
    closes = (one_row_per_key(bars.select(*BAR_KEY, "close_price"), BAR_KEY).where("close_price is not null")
              .select("sc_code", F.unix_date("trading_date").alias("day"), _paise("close_price").alias("close")))
    both = (closes.withColumn("bar", F.struct("day", "close")).drop("close")
            .unionByName(trades.select("sc_code", F.unix_date("as_of_date").alias("day"), F.struct("falls", "entry").alias("trade")),
                         allowMissingColumns=True))
    # From the newest day back, later days come before, so both frames grow or move without a rescan.
    back = Window.partitionBy("sc_code").orderBy(F.desc("day"))
    due = F.last("bar", ignorenulls=True).over(back.rangeBetween(Window.unboundedPreceding, -max_days))
    near = F.collect_list("bar").over(back.rangeBetween(1 - max_days, -1))
    return (both.withColumns({"due": due, "near": near}).where("trade is not null")
            .select("day", "trade.*", F.array_compact(F.concat(F.array_sort("near"), F.array("due"))).alias("path")))


def exit_rule_sweep(decisions: DataFrame, bars: DataFrame, stops: int = STOPS, targets: int = TARGETS,
                    max_days: int = MAX_DAYS) -> DataFrame:
    """How all taken bullish and bearish signals end under every combination of stop, target and holding time.

    Stops and targets are whole percents from 1, holding times calendar days from 1. After each bar, the
    settings that still hold a trade are those above its largest loss, largest gain and age so far. So a
    bar ends the settings between two such corners, and only changes at corners are added up;
    running totals over the table of corners then give every setting. Trades are never copied to settings.
    """
    trades = (decisions.where("should_trade").where(F.col("direction").isin("BULLISH", "BEARISH"))
              .select("sc_code", "as_of_date", (F.col("direction") == "BEARISH").alias("falls"),
                      _paise("close_price").alias("entry")).where("entry > 0"))
    gain = F.expr("transform(path, x -> 100 * if(falls, entry - x.close, x.close - entry))")
    paths = (_with_paths(trades, bars, max_days).withColumn("gain", gain)
             .withColumns({"down": F.expr(f"concat(array(0L), transform(gain, g -> least(greatest(-g div entry, 0L), {stops}L)))"),
                           "up": F.expr(f"concat(array(0L), transform(gain, g -> least(greatest(g div entry, 0L), {targets}L)))"),
                           "age": F.expr(f"concat(array(0), transform(path, x -> least(x.day - day, {max_days})))")}))

    def corner(stop: Column, target: Column, days: Column, trades=0, stopped=0, hit=0, expired=0, gained=None) -> Column:
        counts = {"trades": trades, "stopped": stopped, "hit": hit, "expired": expired}
        return F.struct(stop.cast("int").alias("stop"), target.cast("int").alias("target"), days.cast("int").alias("max_days"),
                        *(F.lit(n).alias(name) for name, n in counts.items()),
                        (F.lit(0.0) if gained is None else gained).alias("gained"))

    def changes(i: Column) -> Column:
        """Of the i-th later bar: settings from the first corner on are held before it, from the last one on after it."""
        reached = {c: (F.array_max(F.slice(c, 1, i)) + 1, F.array_max(F.slice(c, 1, i + 1)) + 1) for c in ("down", "up", "age")}
        (stop, stop_after), (target, target_after), (days, days_after) = reached.values()
        pct = F.element_at("gain", i) / F.col("entry")
        return F.array(corner(stop, target, days, stopped=1, gained=pct),
                       corner(stop_after, target, days, stopped=-1, hit=1),
                       corner(stop_after, target_after, days, hit=-1, expired=1),
                       corner(stop_after, target_after, days_after, expired=-1, gained=-pct))

    one = F.lit(1)
    bars_seen = F.when(F.size("path") > 0, F.sequence(one, F.size("path"))).otherwise(F.array().cast("array<int>"))
    sums = ["trades", "stopped", "hit", "expired", "gained"]
    corners = (paths.select(F.explode(F.concat(F.array(corner(one, one, one, trades=1)), F.flatten(F.transform(bars_seen, changes)))).alias("c"))
               .select("c.*").where((F.col("stop") <= stops) & (F.col("target") <= targets) & (F.col("max_days") <= max_days))
               .groupBy("stop", "target", "max_days").agg(*(F.sum(c).alias(c) for c in sums)))
    axes = {"stop": stops, "target": targets, "max_days": max_days}
    grid = decisions.sparkSession.range(1)
    for name, size in axes.items():
        grid = grid.withColumn(name, F.explode(F.sequence(one, F.lit(size))))
    table = grid.drop("id").join(corners, list(axes), "left").fillna(0, sums)
    for name in axes:
        along = (Window.partitionBy(*(a for a in axes if a != name)).orderBy(name)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        table = table.withColumns({c: F.sum(c).over(along) for c in sums})
    ended = F.col("stopped") + F.col("hit") + F.col("expired")
    return table.select(*axes, "trades", "stopped", "hit", "expired", (F.col("trades") - ended).alias("unfinished"),
                        F.try_divide("gained", ended).alias("avg_gain_pct"))


def premarket_gap_risk(watchlist: DataFrame, bars: DataFrame, stop_pct: float = STOP_PCT) -> DataFrame:
    """For each listed code and date: how often and how far the code has opened against its signal.

    Only the listed codes' bars are looked up; a code has one gap a day at most.
    """
    price, before = _paise("open_price"), _paise("prev_close")
    gaps = one_row_per_key(
        bars.where("no_of_shrs > 0 and open_price > 0 and prev_close > 0")
        .select(*BAR_KEY, (((price - before) * 100) / before).alias("gap")), BAR_KEY)
    against = (F.when(F.col("direction") == "BULLISH", -F.col("gap")).when(F.col("direction") == "BEARISH", F.col("gap"))
               .otherwise(F.abs("gap")))
    known = F.col("trading_date") <= F.col("as_of_date")
    both = (watchlist.select("as_of_date", "sc_code", "direction").join(gaps, "sc_code", "left")
            .withColumns({"adverse": against, "past": F.when(known, against), "later": F.when(~known, F.col("trading_date"))}))
    return both.groupBy("as_of_date", "sc_code", "direction").agg(
        F.count("past").alias("gaps"),
        F.try_divide(F.count_if(F.col("past") >= stop_pct) * 100.0, F.count("past")).alias("past_stop_pct"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY past)").alias("p95_adverse_pct"),
        F.max("past").alias("worst_adverse_pct"), F.min_by("adverse", "later").alias("next_adverse_pct"))


def futures_by_symbol(contracts: DataFrame) -> DataFrame:
    """Per date and symbol with running futures: the change in open interest over all of them, and the settle
    price of the first to expire with its change since the preceding trading date (NULL if unknown)."""
    futures = (reduce_contracts(contracts.where("option_type = 'XX' and strike_price = 0 and expiry_date >= trading_date"))
               .where(F.col("instrument").isin(*FUTURES)))
    dates = distinct_dates(contracts)
    dates = dates.withColumn("preceding", F.lag("trading_date").over(Window.orderBy("trading_date")))
    contract = Window.partitionBy("symbol", "expiry_date").orderBy("trading_date")
    last = F.when(F.lag("trading_date").over(contract) == F.col("preceding"), F.lag("settle_price").over(contract))
    # One row per trading date: bounded by the calendar.
    moved = futures.join(F.broadcast(dates), "trading_date").withColumn("last", last.cast("double"))
    settle = F.col("settle_price").cast("double")
    change = F.when((settle > 0) & (F.col("last") > 0), F.try_divide(settle - F.col("last"), "last") * 100.0)
    return (moved.withColumn("change", change).groupBy("trading_date", "symbol")
            .agg(F.coalesce(F.sum("change_in_oi"), F.lit(0)).alias("oi_change"),
                 F.min_by("change", "expiry_date").alias("futures_change_pct")))


def futures_confirmation(decisions: DataFrame, bars: DataFrame, symbol_map: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each bullish or bearish signal on a code with futures: whether they back it, and the gain of the next bar."""
    signals = (decisions.where(F.col("direction").isin("BULLISH", "BEARISH"))
               .join(mapped_symbols(symbol_map, "chain").withColumnRenamed("nse_symbol", "symbol"), "sc_code")
               .join(futures_by_symbol(contracts).withColumnRenamed("trading_date", "as_of_date"), ["as_of_date", "symbol"])
               .select("sc_code", "as_of_date", "symbol", "direction", "should_trade", "oi_change", "futures_change_pct",
                       F.col("close_price").alias("entry")))
    price, interest = F.col("futures_change_pct"), F.col("oi_change")
    stance = (F.when((price > 0) & (interest > 0), "LONG_BUILDUP").when((price > 0) & (interest < 0), "SHORT_COVERING")
              .when((price < 0) & (interest > 0), "SHORT_BUILDUP").when((price < 0) & (interest < 0), "LONG_UNWINDING")
              .otherwise("UNCLEAR"))
    backed = F.col("stance") == F.when(F.col("direction") == "BULLISH", "LONG_BUILDUP").otherwise("SHORT_BUILDUP")
    return (next_gains(signals, bars, (1,)).withColumn("as_of_date", F.col("trading_date"))
            .withColumn("stance", stance).withColumn("backed", backed)
            .select("as_of_date", "sc_code", "symbol", "direction", "should_trade", "oi_change", "futures_change_pct",
                    "stance", "backed", F.col("gain").alias("next_gain_pct")))
