"""Big daily movers, whether they were predicted, and coverage of the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions.keys import one_row_per_key

MIN_CLOSE = 100
MIN_VOLUME = 100_000
MOVE_PCT = 3


def big_movers(bars: DataFrame) -> DataFrame:
    """Codes that moved more than 3% on volume, per trading date.

    The movers are found first; only they look up the same code's volume of the
    previous calendar day for the volume surge.
    """
    key = ["sc_code", "trading_date"]
    moved = F.abs(F.col("close_price") - F.col("prev_close")) * 100 > F.col("prev_close") * MOVE_PCT
    found = one_row_per_key(
        bars.select(*key, "sc_name", "close_price", "prev_close", "no_of_shrs")
        .where((F.col("close_price") > MIN_CLOSE) & (F.col("no_of_shrs") > MIN_VOLUME) & (F.col("prev_close") > 0) & moved), key)
    before = bars.select("sc_code", F.date_add("trading_date", 1).alias("trading_date"), F.col("no_of_shrs").alias("_prev_vol"))
    m = one_row_per_key(found.join(before, key, "left"), key)
    ret = (F.col("close_price") - F.col("prev_close")).cast("double") \
        / F.col("prev_close").cast("double") * 100.0
    surge = F.when(F.coalesce(F.col("_prev_vol"), F.lit(0)) == 0, F.lit(1.0)) \
             .otherwise(F.col("no_of_shrs").cast("double") / F.col("_prev_vol").cast("double"))
    m = m.withColumns({"day_return_pct": ret, "volume_surge": surge})
    r, s = F.col("day_return_pct"), F.col("volume_surge")
    return m.select(
        "trading_date", "sc_code", "sc_name", "day_return_pct", "volume_surge",
        F.when(r > 5, "GAINER_5PCT+").when(r > 3, "GAINER_3-5PCT").when(r < -5, "LOSER_5PCT+")
         .otherwise("LOSER_3-5PCT").alias("mover_category"),
        F.when(s < 1.5, "LOW_VOLUME_HISTORY").when(s > 5, "SUDDEN_SPIKE_NO_BUILDUP")
         .otherwise("BELOW_SCORE_THRESHOLD").alias("miss_reason"))


def movers_predicted(movers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Flags movers predicted on the previous calendar day; miss reason only for misses."""
    keys = (predictions.select("sc_code", F.date_add("prediction_date", 1).alias("trading_date"))
            .distinct().withColumn("was_predicted", F.lit(True)))
    df = movers.join(keys, ["sc_code", "trading_date"], "left") \
               .withColumn("was_predicted", F.coalesce("was_predicted", F.lit(False)))
    return df.select("trading_date", "sc_code", "day_return_pct", "volume_surge", "was_predicted",
                     F.when(~F.col("was_predicted"), F.col("miss_reason")).alias("miss_reason"),
                     "mover_category")


def mover_coverage(flagged: DataFrame) -> DataFrame:
    missed = ~F.col("was_predicted")
    agg = flagged.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("total_big_movers"),
        F.count(F.when(F.col("was_predicted"), 1)).alias("movers_predicted"),
        F.coalesce(F.sum(F.when(missed, F.abs("day_return_pct"))), F.lit(0.0))
         .alias("opportunity_cost"),
        F.coalesce(F.avg(F.when(missed, F.abs("day_return_pct"))), F.lit(0.0))
         .alias("avg_missed_return"))
    return agg.select(F.col("trading_date").alias("analysis_date"), "total_big_movers",
                      "movers_predicted",
                      (F.col("movers_predicted") / F.col("total_big_movers") * 100.0)
                      .alias("coverage_rate"),
                      "opportunity_cost", "avg_missed_return")
