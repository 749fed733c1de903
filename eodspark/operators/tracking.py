"""Prediction tracking: signals to dated predictions, forward outcomes and accuracy.

Predictions are the exported top-of-watchlist rows, a few dozen per day, so
their count grows with days, not with the instrument universe. Outcome lookups
are equi-joins on (code, date) against the bar table; accuracy summaries fan
each prediction out to the summary dates whose trailing 30-day window holds
it (at most 31) and aggregate per summary date.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.calendar import distinct_dates, is_weekday
from eodspark.functions.keys import one_row_per_key

LONG = ("BULLISH", "BUY", "LONG", "UP")
SHORT = ("BEARISH", "SELL", "SHORT", "DOWN")
FLAT = ("NEUTRAL", "NEUTRAL/WAIT", "WAIT")

PREDICTION_DIRECTION_COLUMNS = ("direction", "predicted_direction", "signal")
TRADE_DIRECTION_COLUMNS = ("trade_direction", "direction", "predicted_direction", "signal")
PREDICTION_SCORE_COLUMNS = ("options_score", "combined_score", "combined_ml_score",
                            "confidence_score", "score")
TRADE_SCORE_COLUMNS = PREDICTION_SCORE_COLUMNS + ("momentum_score",)

LEVELS = {  # direction: (target multiplier, stop multiplier)
    "BULLISH": ("1.03", "0.98"),
    "BEARISH": ("0.97", "1.02"),
    "NEUTRAL": ("1.02", "0.98"),
}
HORIZONS = (1, 3, 5)
SUMMARY_DAYS = 30


def _col_or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)


def recognised_direction(df: DataFrame, columns: tuple[str, ...],
                         long: str = "BULLISH", short: str = "BEARISH",
                         flat: str | None = "NEUTRAL") -> Column:
    """First alias column whose value is a recognised direction, mapped to a side."""
    expr = None
    for c in columns:
        v = F.upper(F.trim(_col_or_null(df, c)))
        side = (F.when(v.isin(*LONG), F.lit(long)).when(v.isin(*SHORT), F.lit(short))
                .when(v.isin(*FLAT), F.lit(flat)))
        expr = side if expr is None else F.coalesce(expr, side)
    return expr


def first_score(df: DataFrame, columns: tuple[str, ...], default: float = 50.0) -> Column:
    return F.coalesce(*[_col_or_null(df, c, "double") for c in columns], F.lit(default))


def normalize_signals(exports: DataFrame) -> DataFrame:
    """Direction and score as the prediction tracker reads them."""
    rsi = _col_or_null(exports, "rsi", "double")
    mom = _col_or_null(exports, "momentum_3d", "double")
    direction = F.coalesce(
        recognised_direction(exports, PREDICTION_DIRECTION_COLUMNS),
        F.when(rsi > 70, F.lit("BEARISH")).when(rsi < 30, F.lit("BULLISH")),
        F.when(mom > 0, F.lit("BULLISH")).when(mom.isNotNull(), F.lit("BEARISH")),
        F.lit("BULLISH"))
    return exports.withColumns({
        "norm_direction": direction,
        "norm_score": first_score(exports, PREDICTION_SCORE_COLUMNS),
    })


def _level(entry: Column, direction: Column, which: int) -> Column:
    expr = None
    for d, mults in LEVELS.items():
        val = F.round(entry * F.lit(mults[which]).cast("decimal(4,2)"), 2)
        expr = F.when(direction == d, val) if expr is None else expr.when(direction == d, val)
    return expr.cast("decimal(15,2)")


def prediction_levels(exports: DataFrame) -> DataFrame:
    """Dated predictions with entry, target and stop levels (2 decimals, half up)."""
    sig = normalize_signals(exports).where(
        F.col("sc_code").isNotNull() & (F.trim("sc_code") != "") & (F.col("close_price") > 0))
    entry = F.col("close_price").cast("decimal(15,2)")
    z = F.lit(0.0)
    return sig.select(
        F.col("as_of_date").alias("prediction_date"), "sc_code", "sc_name",
        F.col("norm_direction").alias("predicted_direction"),
        entry.alias("entry_price"),
        _level(entry, F.col("norm_direction"), 0).alias("target_price"),
        _level(entry, F.col("norm_direction"), 1).alias("stop_loss"),
        F.col("norm_score").alias("combined_score"),
        F.coalesce("options_score", z).alias("options_score"),
        F.coalesce("momentum_3d", z).alias("momentum_3d"),
        F.coalesce("volume_ratio", z).alias("volume_ratio"),
        F.coalesce("atr_pct", z).alias("atr_pct"),
        F.coalesce("turnover_cr", z).alias("turnover_cr"),
        F.coalesce("strategy_type", F.lit("MOMENTUM")).alias("strategy_type"))


def _gain(x: Column, entry: Column, bullish: Column) -> Column:
    diff = F.when(bullish, x - entry).otherwise(entry - x)
    return F.try_divide(diff.cast("double"), entry.cast("double")) * 100.0


def outcome_flags(df: DataFrame) -> DataFrame:
    """Gains and hit flags of a prediction against one bar (BULLISH long, others short)."""
    bull = F.col("predicted_direction") == "BULLISH"
    e = F.col("entry_price")
    close, high, low = F.col("actual_close"), F.col("actual_high"), F.col("actual_low")
    return df.withColumns({
        "direction_correct": F.when(bull, close > e).otherwise(close < e),
        "target_hit": F.when(bull, high >= F.col("target_price"))
                       .otherwise(low <= F.col("target_price")),
        "stop_hit": F.when(bull, low <= F.col("stop_loss")).otherwise(high >= F.col("stop_loss")),
        "max_gain_pct": F.when(bull, _gain(high, e, F.lit(True))).otherwise(_gain(low, e, F.lit(False))),
        "max_loss_pct": F.when(bull, _gain(low, e, F.lit(True))).otherwise(_gain(high, e, F.lit(False))),
        "close_gain_pct": _gain(close, e, bull),
    })


def _bar_fields(bars: DataFrame) -> DataFrame:
    return bars.select("sc_code", F.col("trading_date").alias("evaluation_date"),
                         F.col("open_price").alias("actual_open"),
                         F.col("high_price").alias("actual_high"),
                         F.col("low_price").alias("actual_low"),
                         F.col("close_price").alias("actual_close"),
                         F.col("no_of_shrs").alias("actual_volume"))


OUTCOME_COLUMNS = ["prediction_date", "sc_code", "days_after", "evaluation_date", "actual_open",
                   "actual_high", "actual_low", "actual_close", "actual_volume",
                   "direction_correct", "target_hit", "stop_hit", "max_gain_pct",
                   "max_loss_pct", "close_gain_pct"]


def prediction_outcomes(predictions: DataFrame, bars: DataFrame,
                        horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per weekday prediction and calendar horizon: the bar on that day and the outcome."""
    p = predictions.where(is_weekday(F.col("prediction_date"))) \
        .withColumn("days_after", F.explode(F.array(*[F.lit(h) for h in horizons]))) \
        .withColumn("evaluation_date", F.date_add("prediction_date", F.col("days_after")))
    # Few bars are asked for, so copies of a bar are removed after the join.
    joined = one_row_per_key(p.join(_bar_fields(bars), ["sc_code", "evaluation_date"]),
                             ["prediction_date", "sc_code", "days_after"])
    return outcome_flags(joined).withColumn("days_after", F.col("days_after").cast("int"))


def prediction_outcomes_trading_days(predictions: DataFrame, bars: DataFrame,
                                     horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Outcomes where horizon h is the code's h-th bar after the prediction date.

    Bars of the predicted codes are numbered per code; predictions are merged
    into the same per-code ordering as marker rows, and a running count of bars
    gives each prediction the number of bars on or before its date. The h-th
    later bar is then an equi-join on (code, that number + h). One shuffle by
    code, no range join.
    """
    codes = predictions.select("sc_code").distinct()
    b = one_row_per_key(_bar_fields(bars).join(codes, "sc_code", "left_semi"),
                        ["sc_code", "evaluation_date"])
    wk = Window.partitionBy("sc_code").orderBy("evaluation_date")
    numbered = b.withColumn("bar_no", F.row_number().over(wk))
    keys = ["prediction_date", "sc_code"]
    marks = predictions.select(*keys, F.col("prediction_date").alias("_d"), F.lit(1).alias("_p"))
    barrows = b.select(F.lit(None).cast("date").alias("prediction_date"), "sc_code",
                       F.col("evaluation_date").alias("_d"), F.lit(0).alias("_p"))
    w = Window.partitionBy("sc_code").orderBy("_d", "_p") \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = barrows.unionByName(marks) \
        .withColumn("_before", F.sum(1 - F.col("_p")).over(w)) \
        .where(F.col("_p") == 1).select(*keys, "_before")
    pred = predictions.select(*keys, "predicted_direction", "entry_price", "target_price",
                              "stop_loss").join(counted, keys)
    pred = pred.withColumn("days_after", F.explode(F.array(*[F.lit(h) for h in horizons]))) \
               .withColumn("bar_no", F.col("_before") + F.col("days_after"))
    joined = pred.join(numbered, ["sc_code", "bar_no"])
    return outcome_flags(joined).select(
        "prediction_date", "sc_code", F.col("days_after").cast("int").alias("days_after"),
        "evaluation_date", "direction_correct", "target_hit", "stop_hit", "max_gain_pct",
        "max_loss_pct", "close_gain_pct")


def _pivot_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    o = outcomes
    keyed = o.groupBy("prediction_date", "sc_code").agg(
        *[F.max(F.when(F.col("days_after") == h, F.col("direction_correct"))).alias(f"correct_{h}")
          for h in HORIZONS],
        *[F.max(F.when(F.col("days_after") == h, F.col("close_gain_pct"))).alias(f"gain_{h}")
          for h in HORIZONS],
        *[F.max(F.when(F.col("days_after") == h, F.col("evaluation_date"))).alias(f"eval_{h}")
          for h in HORIZONS],
        F.max(F.when(F.col("days_after") == 1, F.col("target_hit"))).alias("target_hit_1"),
        F.max(F.when(F.col("days_after") == 1, F.col("stop_hit"))).alias("stop_hit_1"))
    return predictions.join(keyed, ["prediction_date", "sc_code"], "left")


WIDE_COLUMNS = ["prediction_date", "sc_code", "predicted_direction", "combined_score",
                "strategy_type", "correct_1", "correct_3", "correct_5", "gain_1", "gain_3",
                "gain_5", "target_hit_1", "stop_hit_1"]


def outcomes_wide(predictions: DataFrame, outcomes: DataFrame, as_of: Column,
                  days: int = SUMMARY_DAYS) -> DataFrame:
    """Predictions of [as_of - days, as_of] with their 1, 3 and 5 day results side by side."""
    recent = predictions.where(F.col("prediction_date").between(F.date_sub(as_of, days), as_of))
    return _pivot_outcomes(recent, outcomes).select(*WIDE_COLUMNS)


def summary_rows(predictions: DataFrame, outcomes: DataFrame, bars: DataFrame,
                 days: int = SUMMARY_DAYS, exclude_neutral: bool = False) -> DataFrame:
    """Each prediction paired with every summary date whose window holds it.

    A result at horizon h counts for summary date s only when it was known by s
    (its evaluation date is on or before s); otherwise it is NULL for that s.
    NEUTRAL calls are judged against long-side levels; ``exclude_neutral``
    leaves them out of the summaries instead.
    """
    if exclude_neutral:
        predictions = predictions.where(F.col("predicted_direction") != "NEUTRAL")
    wide = _pivot_outcomes(predictions, outcomes)
    dates = distinct_dates(bars, "trading_date", "summary_date")
    fanned = wide.withColumn(
        "summary_date",
        F.explode(F.sequence(F.col("prediction_date"), F.date_add("prediction_date", days)))
    ).join(F.broadcast(dates), "summary_date")
    s = F.col("summary_date")
    known = {h: F.col(f"eval_{h}") <= s for h in HORIZONS}
    return fanned.withColumns({
        **{f"correct_{h}": F.when(known[h], F.col(f"correct_{h}")) for h in HORIZONS},
        **{f"gain_{h}": F.when(known[h], F.col(f"gain_{h}")) for h in HORIZONS},
        "target_hit_1": F.when(known[1], F.col("target_hit_1")),
        "stop_hit_1": F.when(known[1], F.col("stop_hit_1")),
    })


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0).otherwise(F.lit(0.0))


def accuracy_summary(rows: DataFrame, days: int = SUMMARY_DAYS) -> DataFrame:
    """Per summary date: counts and direction accuracy per horizon, target and stop rates."""
    def n_if(c: Column) -> Column:
        return F.count(F.when(c, F.lit(1)))
    both = F.col("target_hit_1").isNotNull() & F.col("stop_hit_1").isNotNull()
    agg = rows.groupBy("summary_date").agg(
        F.count(F.lit(1)).alias("total_predictions"),
        n_if(F.col("correct_1").isNotNull()).alias("total_evaluated"),
        *[n_if(F.col(f"correct_{h}")).alias(f"direction_correct_{h}d") for h in HORIZONS],
        *[n_if(F.col(f"correct_{h}").isNotNull()).alias(f"n_{h}d") for h in HORIZONS],
        n_if(both).alias("_both"),
        n_if(both & F.col("target_hit_1")).alias("_targets"),
        n_if(both & F.col("stop_hit_1")).alias("_stops"))
    return agg.select(
        "summary_date", F.lit(days).alias("period_days"), "total_predictions", "total_evaluated",
        *[f"direction_correct_{h}d" for h in HORIZONS],
        *[_pct(F.col(f"direction_correct_{h}d"), F.col(f"n_{h}d")).alias(f"direction_accuracy_{h}d")
          for h in HORIZONS],
        _pct(F.col("_targets"), F.col("_both")).alias("targets_hit_pct"),
        _pct(F.col("_stops"), F.col("_both")).alias("stops_hit_pct"),
        *[f"n_{h}d" for h in HORIZONS])


def accuracy_by_score(rows: DataFrame) -> DataFrame:
    r = rows.where(F.col("correct_1").isNotNull())
    sc = F.col("combined_score")
    buckets = {"high": sc > 70, "medium": (sc >= 50) & (sc <= 70), "low": sc < 50}
    agg = r.groupBy("summary_date").agg(
        *[F.count(F.when(b, 1)).alias(f"_n_{k}") for k, b in buckets.items()],
        *[F.count(F.when(b & F.col("correct_1"), 1)).alias(f"_c_{k}") for k, b in buckets.items()])
    all_dates = rows.select("summary_date").distinct()
    agg = all_dates.join(agg, "summary_date", "left")
    z = F.lit(0)
    return agg.select("summary_date", *[
        _pct(F.coalesce(F.col(f"_c_{k}"), z), F.coalesce(F.col(f"_n_{k}"), z))
        .alias(f"{k}_score_accuracy") for k in buckets])


def best_strategy(rows: DataFrame) -> DataFrame:
    r = rows.where(F.col("correct_1").isNotNull() & F.col("strategy_type").isNotNull())
    per = r.groupBy("summary_date", "strategy_type").agg(
        (F.count(F.when(F.col("correct_1"), 1)) / F.count(F.lit(1)) * 100.0).alias("acc"))
    best = per.groupBy("summary_date").agg(
        F.min_by(F.struct("strategy_type", "acc"),
                 F.struct((-F.col("acc")).alias("k"), F.col("strategy_type").alias("n")))
        .alias("b"))
    all_dates = rows.select("summary_date").distinct()
    out = all_dates.join(best, "summary_date", "left")
    return out.select("summary_date",
                      F.coalesce(F.col("b.strategy_type"), F.lit("UNKNOWN")).alias("best_strategy"),
                      F.coalesce(F.col("b.acc"), F.lit(0.0)).alias("best_strategy_accuracy"))


def accuracy_ztest(summary: DataFrame, min_n: int = 30) -> DataFrame:
    """z of each horizon's accuracy (2-decimal, as stored) against 0.5, when n >= min_n."""
    per_h = summary.select("summary_date", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"n_{h}d").alias("n"),
                 F.col(f"direction_accuracy_{h}d").alias("acc")) for h in HORIZONS])).alias("x"))
    p = F.round(F.col("x.acc"), 2) / 100.0
    n = F.col("x.n")
    z = F.when(n >= min_n, (p - 0.5) / F.sqrt(F.lit(0.25) / n))
    return per_h.select("summary_date", F.col("x.horizon").cast("int").alias("horizon"),
                        n.alias("n"), p.alias("accuracy"), z.alias("z"),
                        F.coalesce(F.abs(z) > 1.96, F.lit(False)).alias("significant"))


REDRAWS = 20_000


def redrawn_range(correct: np.ndarray, calls: np.ndarray, redraws: int = REDRAWS) -> tuple[float, float]:
    """The 2.5% and 97.5% points of the accuracy (in percent) when whole dates are drawn anew with replacement.

    Each redraw takes as many dates as there are, with all their calls. The draws are the same in
    every run.
    """
    n, draw, found = len(calls), np.random.default_rng(20_240_101), []
    step = max(1, 2_000_000 // n)
    for first in range(0, redraws, step):
        times = draw.multinomial(n, np.full(n, 1 / n), min(step, redraws - first))
        found.append(times @ correct / (times @ calls) * 100)
    low, high = np.quantile(np.concatenate(found), [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def accuracy_intervals(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Direction accuracy per strategy and horizon, with a 95% interval that allows for days on which all calls fail.

    Calls of one date move together, so a test that counts each call as evidence of its own is too
    sure. Here dates are redrawn as a whole. Calls are first counted by date; a group then has one
    row for each day of the calendar at most, however many calls were made.
    """
    rows = (outcomes.where(F.col("direction_correct").isNotNull())
            .select("prediction_date", "sc_code", "days_after", "direction_correct")
            .join(predictions.select("prediction_date", "sc_code", "strategy_type"), ["prediction_date", "sc_code"])
            .groupBy("strategy_type", "days_after", "prediction_date")
            .agg(F.count_if("direction_correct").alias("correct"), F.count("*").alias("calls")))

    def interval(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("prediction_date")
        correct, calls = group["correct"].to_numpy(), group["calls"].to_numpy()
        low, high = redrawn_range(correct, calls)
        return pd.DataFrame([(group["strategy_type"].iloc[0], group["days_after"].iloc[0], len(group), calls.sum(),
                              correct.sum() / calls.sum() * 100, low, high, low > 50)])

    return rows.groupBy("strategy_type", "days_after").applyInPandas(
        interval, "strategy_type string, days_after int, dates long, calls long, accuracy_pct double, low_pct double, "
                  "high_pct double, beats_chance boolean")


def recent_calls(predictions: DataFrame, outcomes: DataFrame, as_of: Column, days: int = 7,
                 n: int = 20, best: int = 5) -> DataFrame:
    """The newest n one-day results of the last ``days`` days and the best few by gain.

    The newest-n cut is a global top-k (``TakeOrderedAndProject``); the windows
    after it run over at most n rows.
    """
    one = outcomes.where((F.col("days_after") == 1)
                         & (F.col("prediction_date") >= F.date_sub(as_of, days)))
    order = [F.desc("prediction_date"), F.asc("sc_code")]
    newest = one.orderBy(*order).limit(n)
    everyone = Window.partitionBy()
    recent = newest.withColumns({
        "position": F.row_number().over(Window.orderBy(*order)),
        "hit_rate": F.count(F.when(F.col("direction_correct"), 1)).over(everyone)
                    / F.count(F.lit(1)).over(everyone),
    })
    wb = Window.orderBy(F.desc_nulls_last("close_gain_pct"), *order)
    top = recent.withColumn("position", F.row_number().over(wb)).where(F.col("position") <= best)
    cols = [F.col("position").cast("int").alias("position"), "prediction_date", "sc_code",
            "predicted_direction", "entry_price", "close_gain_pct", "direction_correct",
            "target_hit", "hit_rate"]
    return recent.select(F.lit("RECENT").alias("list"), *cols) \
                 .unionByName(top.select(F.lit("BEST").alias("list"), *cols))
