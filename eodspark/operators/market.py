"""Market breadth, regime, series-group performance and the daily context.

Breadth is a per-date aggregate (partial aggregation before the shuffle, so a
date's rows never meet in one buffer; the exact median sorts the counts of a
date's distinct changes, which can spill). The date spine, breadth and regime
inputs come from one per-date aggregation; the regime's trailing calendar
window then runs over that per-date table (one row per trading day, bounded
by the calendar rather than the data). Group performance counts the distinct
codes of a trailing window by a running total of when each code enters and
leaves it, over one row per group and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import distinct_dates

REGIME_DAYS = 10
SECTOR_DAYS = 5
SECTOR_MIN_CODES = 5


def change_pct() -> Column:
    return F.try_divide((F.col("close_price") - F.col("prev_close")).cast("double"),
                        F.col("prev_close").cast("double")) * 100.0


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def breadth_rows(bars: DataFrame) -> DataFrame:
    return bars.where((F.col("prev_close") > 0) & (F.col("no_of_shrs") > 0)
                      & (F.col("close_price") > 0))


def median_change(rows: DataFrame) -> DataFrame:
    """``_date, median_change_pct``: the exact median of ``chg`` per date, from running totals over its counts."""
    day = Window.partitionBy("trading_date")
    counts = rows.groupBy("trading_date", "chg").agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.select("trading_date", "chg", "_n", F.sum("_n").over(day).alias("_all"),
                           F.sum("_n").over(day.orderBy("chg").rowsBetween(Window.unboundedPreceding, 0)).alias("_end"))

    def at(place: str) -> Column:
        return F.max(F.when(F.expr(f"{place} >= _end - _n and {place} < _end"), F.col("chg")))

    return placed.groupBy(F.col("trading_date").alias("_date")).agg(
        (at("(_all - 1) div 2") * 0.5 + at("_all div 2") * 0.5).alias("median_change_pct"))


def market_breadth(bars: DataFrame) -> DataFrame:
    rows = breadth_rows(bars).select("trading_date", "close_price", "prev_close", "no_of_shrs",
                                     change_pct().alias("chg"))
    up = F.col("close_price") > F.col("prev_close")
    down = F.col("close_price") < F.col("prev_close")
    agg = rows.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("total_stocks"),
        _count_if(up).alias("advances"),
        _count_if(down).alias("declines"),
        _count_if(F.col("close_price") == F.col("prev_close")).alias("unchanged"),
        F.sum(F.when(up, F.col("no_of_shrs")).otherwise(F.lit(0))).alias("_up_vol"),
        F.sum(F.when(down, F.col("no_of_shrs")).otherwise(F.lit(0))).alias("_down_vol"),
        F.avg("chg").alias("avg_change_pct"),
    )
    median = median_change(rows)
    agg = agg.join(median, agg["trading_date"].eqNullSafe(median["_date"]))
    moved = F.col("_up_vol") + F.col("_down_vol")
    return agg.select(
        "trading_date", "total_stocks", "advances", "declines", "unchanged",
        (F.col("advances") / F.col("total_stocks")).alias("advance_ratio"),
        (F.col("declines") / F.col("total_stocks")).alias("decline_ratio"),
        F.when(moved == 0, F.lit(0.5))
         .otherwise(F.col("_up_vol").cast("double") / moved.cast("double")).alias("up_volume_ratio"),
        "avg_change_pct", "median_change_pct",
    )


def median_change_approx(bars: DataFrame, accuracy: int = 100) -> DataFrame:
    """Approximate median change per date; rank error at most 1/accuracy of the rows.

    Uses Spark's Greenwald-Khanna sketch, which merges per-partition summaries,
    so memory per date stays bounded whatever the universe size.
    """
    rows = breadth_rows(bars).select("trading_date", change_pct().alias("chg"))
    return rows.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("chg", 0.5, accuracy).alias("approx_median"))


def daily_market_values(bars: DataFrame) -> DataFrame:
    """One row per trading date of ``bars``, from a single aggregation of the bar table.

    Breadth columns (``advance_ratio``, ``decline_ratio``, ``up_volume_ratio``,
    ``avg_change_pct``) use rows with a previous close, volume and a positive
    close; they are NULL on a date with no such row. The regime inputs
    (``day_advance_ratio``, ``day_change_pct``) use rows with a previous close
    and volume. Every measure is a conditional aggregate, so the date spine,
    the breadth and the regime inputs come from one scan and one shuffle of
    per-date partial aggregates.
    """
    close, prev, vol = F.col("close_price"), F.col("prev_close"), F.col("no_of_shrs")
    eligible = (prev > 0) & (vol > 0)
    counted = eligible & (close > 0)
    up, down = close > prev, close < prev
    chg = change_pct()
    agg = bars.where(F.col("trading_date").isNotNull()).groupBy("trading_date").agg(
        _count_if(counted).alias("_n"),
        _count_if(counted & up).alias("_adv"),
        _count_if(counted & down).alias("_dec"),
        F.coalesce(F.sum(F.when(counted & up, vol)), F.lit(0)).alias("_up_vol"),
        F.coalesce(F.sum(F.when(counted & down, vol)), F.lit(0)).alias("_down_vol"),
        F.avg(F.when(counted, chg)).alias("avg_change_pct"),
        _count_if(eligible).alias("_m"),
        _count_if(eligible & up).alias("_m_adv"),
        F.avg(F.when(eligible, chg)).alias("day_change_pct"))
    has_breadth = F.col("_n") > 0
    moved = F.col("_up_vol") + F.col("_down_vol")
    return agg.select(
        "trading_date",
        F.when(has_breadth, F.col("_adv") / F.col("_n")).alias("advance_ratio"),
        F.when(has_breadth, F.col("_dec") / F.col("_n")).alias("decline_ratio"),
        F.when(has_breadth, F.when(moved == 0, F.lit(0.5))
               .otherwise(F.col("_up_vol").cast("double") / moved.cast("double")))
         .alias("up_volume_ratio"),
        "avg_change_pct",
        F.when(F.col("_m") > 0, F.col("_m_adv") / F.col("_m")).alias("day_advance_ratio"),
        "day_change_pct")


def regime_label(ratio: Column, change: Column) -> tuple[Column, Column]:
    label = (F.when((ratio >= 0.60) & (change > 0.5), F.lit("STRONG_BULLISH"))
             .when(ratio >= 0.55, F.lit("BULLISH"))
             .when(ratio >= 0.45, F.lit("NEUTRAL"))
             .when(ratio >= 0.40, F.lit("BEARISH"))
             .otherwise(F.lit("STRONG_BEARISH")))
    score = (F.when(label == "STRONG_BULLISH", 5).when(label == "BULLISH", 4)
             .when(label == "NEUTRAL", 3).when(label == "BEARISH", 2).otherwise(1))
    return label, score


def market_regime(bars: DataFrame, lookback_days: int = REGIME_DAYS) -> DataFrame:
    """Trailing-window regime for every trading date (dates with no values are left out)."""
    return regime_from_daily(daily_market_values(bars), lookback_days)


def regime_from_daily(daily: DataFrame, lookback_days: int = REGIME_DAYS) -> DataFrame:
    """The regime from the per-date table of ``daily_market_values``.

    The trailing window runs over that table, which has one row per trading
    date (a few hundred rows a year whatever the number of instruments), so
    it is computed in the same pipeline as the per-date aggregate instead of
    scanning the bars again.
    """
    w = Window.orderBy(F.unix_date("trading_date")).rangeBetween(-lookback_days, 0)
    r = F.col("day_advance_ratio")
    rolled = daily.select(
        "trading_date",
        F.count(r).over(w).cast("int").alias("days_analyzed"),
        F.avg(r).over(w).alias("avg_advance_ratio"),
        F.avg("day_change_pct").over(w).alias("avg_change_pct"),
        F.count(F.when(r > 0.5, F.lit(1))).over(w).cast("int").alias("bull_days"),
        F.count(F.when(r < 0.5, F.lit(1))).over(w).cast("int").alias("bear_days"),
    ).where(F.col("days_analyzed") > 0)
    label, score = regime_label(F.col("avg_advance_ratio"), F.col("avg_change_pct"))
    return rolled.select(
        "trading_date", "days_analyzed", "avg_advance_ratio", "avg_change_pct",
        label.alias("regime"), score.cast("int").alias("regime_score"),
        "bull_days", "bear_days",
        (F.greatest("bull_days", "bear_days") / F.col("days_analyzed")).alias("consistency"))


def sector_performance(bars: DataFrame, lookback_days: int = SECTOR_DAYS,
                       min_codes: int = SECTOR_MIN_CODES,
                       dates: DataFrame | None = None) -> DataFrame:
    """Per (trading date, series group) over the trailing calendar window.

    A code counts from its bar's date on. It is taken back when the bar leaves the window or when
    the code's next bar counts in its place, so a running total of these changes is the number of
    distinct codes in the window. No bar is copied to other dates; only the per-group daily totals
    are. ``dates`` is the table of as-of dates (default: the distinct trading dates of ``bars``).
    """
    dates = dates if dates is not None else distinct_dates(bars)
    ret, day = change_pct(), F.unix_date("trading_date")
    codes = (bars.where((F.col("prev_close") > 0) & (F.col("no_of_shrs") > 0)
                        & F.col("sc_group").isNotNull() & (F.col("sc_group") != ""))
             .groupBy("sc_group", "sc_code", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count(ret).alias("moves"), F.sum(ret).alias("ret"),
                  _count_if(F.col("close_price") > F.col("prev_close")).alias("up")))
    totals = ["change", "rows", "moves", "ret", "up"]
    own = Window.partitionBy("sc_group", "sc_code").orderBy("day")
    until = F.least(F.col("day") + lookback_days + 1, F.lead("day").over(own))

    def entry(at: Column, change: int | None, counted: bool) -> Column:
        given = F.col("change") if change is None else F.lit(change)
        return F.struct(at.alias("day"), (given if counted or change else F.lit(0)).cast("long").alias("change"),
                        *((F.col(c) if counted else F.lit(None).cast("double" if c == "ret" else "long")).alias(c)
                          for c in totals[1:]))

    def by_day(entries: DataFrame) -> DataFrame:
        return entries.select("sc_group", "e.*").groupBy("sc_group", "day").agg(*(F.sum(c).alias(c) for c in totals))

    changes = by_day(codes.withColumn("_until", until).select(
        "sc_group", F.explode(F.array(entry(F.col("day"), 1, True), entry(F.col("_until"), -1, False))).alias("e")))
    # Every day on which the window still holds a bar of the group gets a row.
    later = [entry(F.col("day") + i, 0, False) for i in range(1, lookback_days + 1)]
    daily = by_day(changes.select("sc_group", F.explode(F.array(entry(F.col("day"), None, True), *later)).alias("e")))
    group = Window.partitionBy("sc_group").orderBy("day")
    window = group.rangeBetween(-lookback_days, 0)
    served = daily.select(
        F.date_from_unix_date("day").alias("trading_date"), "sc_group",
        F.sum("change").over(group.rangeBetween(Window.unboundedPreceding, 0)).alias("stock_count"),
        (F.sum("ret").over(window) / F.sum("moves").over(window)).alias("avg_return"),
        (F.sum("up").over(window) / F.sum("rows").over(window)).alias("advance_pct"))
    return (served.where(F.col("stock_count") >= min_codes)
            .join(F.broadcast(dates.select(F.col(dates.columns[0]).alias("trading_date"))), "trading_date", "left_semi"))


def sector_leaders(sectors: DataFrame, n: int = 5) -> DataFrame:
    """The n best (TOP) and n worst (BOTTOM) groups per date by mean return.

    Both places are numbered on one evaluation of ``sectors`` (two windows over
    the same per-date partitioning), and each kept group is emitted once per
    side it belongs to.
    """
    best = Window.partitionBy("trading_date").orderBy(F.desc("avg_return"), F.asc("sc_group"))
    worst = Window.partitionBy("trading_date").orderBy(F.asc("avg_return"), F.desc("sc_group"))
    ranked = sectors.select("trading_date", "sc_group", "avg_return",
                            F.row_number().over(best).alias("_best"),
                            F.row_number().over(worst).alias("_worst")) \
                    .where((F.col("_best") <= n) | (F.col("_worst") <= n))
    sides = F.filter(F.array(
        F.struct(F.lit("TOP").alias("side"), F.col("_best").alias("position")),
        F.struct(F.lit("BOTTOM").alias("side"), F.col("_worst").alias("position"))),
        lambda x: x["position"] <= n)
    return ranked.select("trading_date", "sc_group", "avg_return",
                         F.explode(sides).alias("_s")).select(
        "trading_date", F.col("_s.side").alias("side"),
        F.col("_s.position").cast("int").alias("position"), "sc_group", "avg_return")


def _side_groups(leaders: DataFrame) -> DataFrame:
    """Per date: the TOP and BOTTOM groups as arrays in position order (one aggregation)."""
    def side(name: str) -> Column:
        picked = F.collect_list(F.when(F.col("side") == name,
                                       F.struct("position", "sc_group")))
        return F.transform(F.array_sort(picked), lambda x: x["sc_group"])
    return leaders.groupBy("trading_date").agg(side("TOP").alias("top_sectors"),
                                               side("BOTTOM").alias("bottom_sectors"))


def market_context(bars: DataFrame) -> DataFrame:
    """One row per trading date: breadth ratios, regime and sector leaders, with defaults.

    The date spine, breadth and regime inputs come from one per-date
    aggregation of the bars; the group leaders from the group performance.
    """
    daily = daily_market_values(bars)
    regime = regime_from_daily(daily).select("trading_date", "regime", "regime_score")
    leaders = sector_leaders(sector_performance(bars, dates=daily.select("trading_date")))
    ctx = (daily.join(regime, "trading_date", "left")
           .join(_side_groups(leaders), "trading_date", "left"))
    empty = F.array().cast("array<string>")
    return ctx.select(
        "trading_date", "advance_ratio", "decline_ratio", "up_volume_ratio", "avg_change_pct",
        F.coalesce("regime", F.lit("UNKNOWN")).alias("regime"),
        F.coalesce("regime_score", F.lit(3)).cast("int").alias("regime_score"),
        F.coalesce("top_sectors", empty).alias("top_sectors"),
        F.coalesce("bottom_sectors", empty).alias("bottom_sectors"))


def gate_changes(direction: Column, regime: Column, advance: Column, decline: Column,
                 up_volume: Column) -> dict[str, Column]:
    """What the day's context adds to a signal's trade confidence of 0.5, in tenths.

    Missing breadth ratios count as 0.5; a missing regime counts as UNKNOWN.
    Integer tenths keep the take/skip threshold exact.
    """
    adv = F.coalesce(advance, F.lit(0.5))
    dec = F.coalesce(decline, F.lit(0.5))
    upv = F.coalesce(up_volume, F.lit(0.5))
    reg = F.coalesce(regime, F.lit("UNKNOWN"))
    bull = {
        "REGIME": F.when(reg.isin("BULLISH", "STRONG_BULLISH"), 3).when(reg == "NEUTRAL", 1)
                   .otherwise(-3),
        "BREADTH": F.when(adv > 0.60, 2).when(adv < 0.45, -2).otherwise(0),
        "VOLUME": F.when(upv > 0.60, 1).otherwise(0)}
    bear = {
        "REGIME": F.when(reg.isin("BEARISH", "STRONG_BEARISH"), 3).when(reg == "NEUTRAL", 2)
                   .when(reg == "BULLISH", 0).otherwise(-2),
        "BREADTH": F.when(dec > 0.55, 2).otherwise(0),
        "VOLUME": F.when(upv < 0.40, 1).otherwise(0)}
    return {name: F.when(direction == "BULLISH", bull[name]).when(direction == "BEARISH", bear[name])
                   .otherwise(0) for name in bull}


def take_trade(direction: Column, tenths: Column) -> Column:
    return F.when(direction == "BULLISH", tenths >= 6) \
            .when(direction == "BEARISH", tenths >= 5).otherwise(F.lit(True))


def gate_decisions(signals: DataFrame, context: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """Each signal with ``should_trade``, ``market_confidence`` and the ``market_reasons`` for it.

    A reason is a part of the context and what it adds, such as ``BREADTH -0.2``. The regime is
    always listed for bullish and bearish signals, the other parts only when they add something.
    The context has one row per trading date (bounded by the calendar), so the join is a
    broadcast hash join.
    """
    ctx = context.select(F.col("trading_date").alias(date_col), "regime", "advance_ratio",
                         "decline_ratio", "up_volume_ratio")
    joined = signals.join(F.broadcast(ctx), date_col, "left")
    direction = F.col("direction")
    changes = gate_changes(direction, F.col("regime"), F.col("advance_ratio"),
                           F.col("decline_ratio"), F.col("up_volume_ratio"))
    staged = joined.withColumns({f"_{name}": change for name, change in changes.items()})
    tenths = F.lit(5)
    for name in changes:
        tenths = tenths + F.col(f"_{name}")
    directed = direction.isin("BULLISH", "BEARISH")

    def reason(name: str) -> Column:
        change = F.col(f"_{name}")
        listed = directed if name == "REGIME" else change != 0
        return F.when(listed, F.concat(F.lit(f"{name} "), F.when(change < 0, "-").otherwise("+"),
                                       F.lit("0."), F.abs(change).cast("string")))

    return (staged.withColumns({
        "should_trade": take_trade(direction, tenths), "market_confidence": tenths / 10.0,
        "market_reasons": F.array_compact(F.array(*map(reason, changes)))})
        .drop(*(f"_{name}" for name in changes), "regime", "advance_ratio", "decline_ratio",
              "up_volume_ratio"))


def market_gate(signals: DataFrame, context: DataFrame, date_col: str = "as_of_date") -> DataFrame:
    """The signals that the day's context lets pass, with its decision."""
    return gate_decisions(signals, context, date_col).where("should_trade")
