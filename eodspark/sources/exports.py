"""Exported watchlist CSV files to one typed row per (run date, code).

Earlier daily runs exported two layouts: the base watchlist and an enhanced one
with model columns. Headers are snake case or title case; they are normalised
(trimmed, lower case, blanks to ``_``) and a few aliases are resolved once here
so every later operator sees one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.sources.landed import blank_to_null, date_in_name, field, file_lines

HEADER_ALIASES = {"close": "close_price", "volume_surge": "volume_ratio"}

TEXT_COLUMNS = ["sc_name", "nse_symbol", "direction", "strategy_type", "strike_suggestion",
                "data_quality", "market_filter_reason", "ml_direction",
                "predicted_direction", "signal", "trade_direction"]
NUMBER_COLUMNS = ["close_price", "price_change_pct", "momentum_3d", "volume_ratio",
                  "turnover_cr", "atr_pct", "options_score", "days_analyzed",
                  "market_confidence", "ml_score", "ml_confidence", "combined_ml_score",
                  "rsi", "combined_score", "confidence_score", "score", "momentum_score"]

EXPORT_COLUMNS = ["as_of_date", "sc_code", "sc_name", "nse_symbol", "close_price",
                  "price_change_pct", "momentum_3d", "volume_ratio", "turnover_cr", "atr_pct",
                  "options_score", "direction", "strategy_type", "ml_score",
                  "combined_ml_score", "source"]

ENHANCED_FIRST = ("enhanced", "base")
BASE_FIRST = ("base", "enhanced")


def normalise_header(name: Column) -> Column:
    key = F.regexp_replace(F.lower(F.trim(F.coalesce(name, F.lit("")))), r"\s+", "_")
    expr = key
    for alias, target in HEADER_ALIASES.items():
        expr = F.when(key == alias, F.lit(target)).otherwise(expr)
    return expr


def export_kind(path: Column) -> Column:
    base = F.regexp_extract(path, r"([^/]+)$", 1)
    return (F.when(base.startswith("enhanced_watchlist_"), F.lit("enhanced"))
            .when(base.startswith("options_watchlist_"), F.lit("base")))


def preferred_files(files: DataFrame, preference: tuple[str, ...] = ENHANCED_FIRST) -> DataFrame:
    """The one export file used per run date, by layout preference (then path)."""
    rank = F.lit(len(preference))
    for i, kind in reversed(list(enumerate(preference))):
        rank = F.when(F.col("source") == kind, F.lit(i)).otherwise(rank)
    meta = (files.select("path",
                         date_in_name(F.col("path"), r"(\d{8})", "yyyyMMdd").alias("as_of_date"),
                         export_kind(F.col("path")).alias("source"))
            .where(F.col("as_of_date").isNotNull() & F.col("source").isin(*preference)))
    w = Window.partitionBy("as_of_date").orderBy(rank, "path")
    return meta.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def load_watchlist_exports(files: DataFrame,
                           preference: tuple[str, ...] = ENHANCED_FIRST) -> DataFrame:
    """Typed rows of the preferred export per date; a repeated code keeps its first line.

    The output carries every known export column (NULL when a file lacks it), so
    alias resolution downstream can treat missing columns as NULL.
    """
    chosen = preferred_files(files, preference)
    picked = files.join(chosen, "path")
    lines = file_lines(picked, F.make_valid_utf8(F.col("content").cast("string")),
                       ["path", "as_of_date", "source"], normalise_header)
    typed = lines.select(
        "as_of_date", "source", "line_no",
        blank_to_null(field("sc_code")).alias("sc_code"),
        *[blank_to_null(field(c)).alias(c) for c in TEXT_COLUMNS],
        *[blank_to_null(field(c)).try_cast("double").alias(c) for c in NUMBER_COLUMNS],
    ).where(F.col("sc_code").isNotNull())
    # The first line of each (date, code): an aggregation whose partial step runs
    # before the shuffle, so a code repeated on many lines never meets in one task.
    keys = ["as_of_date", "sc_code"]
    others = [c for c in typed.columns if c not in keys and c != "line_no"]
    first = typed.groupBy(*keys).agg(F.min_by(F.struct(*others), "line_no").alias("_row"))
    return first.select(*keys, "_row.*").select(*[c for c in typed.columns if c != "line_no"])
