"""Rule-based options-trading score, direction vote and strategy.

Every rule is a column expression over the metrics row, so scoring a whole
universe for every as-of date is a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tiers(*tiers: tuple[Column, int]) -> Column:
    """First matching tier's points, 0 when none matches (NULL never matches)."""
    expr = None
    for cond, points in tiers:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(points)) if expr is None \
            else expr.when(F.coalesce(cond, F.lit(False)), F.lit(points))
    return expr.otherwise(F.lit(0))


def score_parts(liquid: Column) -> dict[str, Column]:
    vr, trend = F.col("volume_ratio"), F.col("volume_trend")
    mom = F.abs(F.col("momentum_3d"))
    atr, tcr = F.col("atr_pct"), F.col("turnover_cr")
    trr, st = F.col("trades_ratio"), F.col("price_strength")
    return {
        "volume_points": _tiers(((vr >= 3) & (trend >= 1.2), 25), (vr >= 2.5, 20),
                                (vr >= 2, 15), (vr >= 1.5, 10)),
        "momentum_points": _tiers(((mom > 5) & (vr > 1.5), 20), (mom > 3, 15), (mom > 2, 10)),
        "volatility_points": _tiers((atr >= 3, 15), (atr >= 2, 12), (atr >= 1.5, 8), (atr >= 1, 5)),
        "turnover_points": _tiers((tcr >= 100, 20), (tcr >= 50, 15), (tcr >= 25, 10), (tcr >= 10, 5)),
        "trades_points": _tiers((trr >= 2, 10), (trr >= 1.5, 7), (trr >= 1.2, 4)),
        "strength_points": _tiers((st >= 80, 10), (st >= 70, 7), (st <= 20, 8), (st <= 30, 5)),
        "liquidity_points": F.when(F.coalesce(liquid, F.lit(False)), F.lit(10)).otherwise(F.lit(0)),
    }


def _vote(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def direction_vote() -> Column:
    """Two of three votes decide; otherwise NEUTRAL/WAIT."""
    mom, st, chg = F.col("momentum_3d"), F.col("price_strength"), F.col("price_change_pct")
    bull = _vote(mom > 2) + _vote(st >= 70) + _vote(chg > 1)
    bear = _vote(mom < -2) + _vote(st <= 30) + _vote(chg < -1)
    return (F.when(bull >= 2, F.lit("BULLISH"))
            .when(bear >= 2, F.lit("BEARISH"))
            .otherwise(F.lit("NEUTRAL/WAIT")))


def format_strike(strike: Column) -> Column:
    """A strike written without decimals when it is whole."""
    return F.when(strike == F.floor(strike), strike.cast("bigint").cast("string")) \
            .otherwise(strike.cast("string"))


def options_score(metrics: DataFrame, liquid_codes: DataFrame) -> DataFrame:
    """Adds score, data quality, direction, strategy and its reason, risk level and ATM strike.

    ``liquid_codes`` is joined on the code; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    liquid = liquid_codes.select("sc_code").distinct().withColumn("_liquid", F.lit(True))
    df = metrics.join(liquid, "sc_code", "left")
    parts = score_parts(F.col("_liquid"))
    score = None
    for part in parts.values():
        score = part if score is None else score + part
    direction = direction_vote()
    wide = F.coalesce(F.col("atr_pct") >= 2, F.lit(False))
    df = df.withColumns({
        "options_score": score.cast("int"),
        "data_quality": F.when(F.col("days_analyzed") >= 10, F.lit("HIGH"))
                         .when(F.col("days_analyzed") >= 5, F.lit("MEDIUM"))
                         .otherwise(F.lit("LOW")),
        "direction": direction,
        "atm_strike": F.bround(F.col("close_price") / 50.0, 0) * 50.0,
    })
    d = F.col("direction")
    df = df.withColumns({
        "strategy_type": F.when(d == "BULLISH", F.when(wide, F.lit("BUY CALL (ATM/Slightly OTM)"))
                                                .otherwise(F.lit("BUY CALL (ATM)")))
                          .when(d == "BEARISH", F.when(wide, F.lit("BUY PUT (ATM/Slightly OTM)"))
                                                 .otherwise(F.lit("BUY PUT (ATM)")))
                          .otherwise(F.lit("STRADDLE/STRANGLE or WAIT")),
        "strategy_reason": F.when(d == "NEUTRAL/WAIT", F.lit("UNCLEAR"))
                            .when(wide, F.lit("VOLATILE_MOMENTUM")).otherwise(F.lit("STEADY_MOMENTUM")),
        "risk_level": F.when(d == "NEUTRAL/WAIT", F.lit("HIGH"))
                       .when(wide, F.lit("MEDIUM-HIGH")).otherwise(F.lit("MEDIUM")),
        "otm_strike": F.when(d == "BULLISH", F.col("atm_strike") + 50.0)
                       .when(d == "BEARISH", F.col("atm_strike") - 50.0),
        "strike_suggestion": F.concat(F.lit("ATM: "), format_strike(F.col("atm_strike"))),
    })
    return df.drop("_liquid")


@dataclass(frozen=True)
class ScreenPreset:
    """Bounds of the watchlist screen; all inclusive."""
    min_close: float = 100.0
    max_close: float = 10000.0
    min_volume_ratio: float = 1.3
    max_volume_ratio: float = 50.0
    min_turnover_cr: float = 5.0
    min_score: int = 40
    min_days: int = 2


DEFAULT_SCREEN = ScreenPreset()
LIMITED_SCREEN = ScreenPreset(min_score=30, min_days=1)
STRICT_SCREEN = ScreenPreset(min_days=5)


def screen(scored: DataFrame, preset: ScreenPreset = DEFAULT_SCREEN) -> DataFrame:
    return scored.where(
        F.col("close_price").between(preset.min_close, preset.max_close)
        & F.col("volume_ratio").between(preset.min_volume_ratio, preset.max_volume_ratio)
        & (F.col("turnover_cr") >= preset.min_turnover_cr)
        & (F.col("options_score") >= preset.min_score)
        & (F.col("days_analyzed") >= preset.min_days))
