"""Market-context jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodspark.operators import market
from eodspark.tables import Tables


def market_breadth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advances, declines, ratios, up-volume ratio, mean and exact median change per date."""
    return market.market_breadth(Tables(spark, tables_dir).equity_bars)


def median_change_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median change per date for very large universes."""
    return market.median_change_approx(Tables(spark, tables_dir).equity_bars)


def market_regime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-day trailing regime per date."""
    return market.market_regime(Tables(spark, tables_dir).equity_bars)


def sector_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-day trailing performance per series group and date."""
    return market.sector_performance(Tables(spark, tables_dir).equity_bars)


def sector_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best and five worst series groups per date."""
    return market.sector_leaders(market.sector_performance(Tables(spark, tables_dir).equity_bars))


def market_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One context row per trading date."""
    return market.market_context(Tables(spark, tables_dir).equity_bars)
