"""Table access.

Every job reads its inputs from a folder of Parquet tables named after the
tables they hold (``<folder>/<name>.parquet``). Reads are lazy, so filters and
projections written later in a plan reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_KEY = ["sc_code", "trading_date"]
CONTRACT_KEY = ["trading_date", "symbol", "expiry_date", "strike_price", "option_type"]

BAR_COLUMNS = [
    "sc_code", "sc_name", "sc_group", "sc_type",
    "open_price", "high_price", "low_price", "close_price", "last_price", "prev_close",
    "no_of_shrs", "no_of_trades", "net_turnover", "isin_code", "trading_date",
]

CONTRACT_COLUMNS = [
    "trading_date", "instrument", "symbol", "expiry_date", "strike_price", "option_type",
    "open_price", "high_price", "low_price", "close_price", "settle_price",
    "contracts", "value_in_lakhs", "open_interest", "change_in_oi",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Named, lazily read tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
