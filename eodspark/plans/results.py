"""Result tables that the jobs keep.

A job that stores what it finds takes the folder of its tables as ``store``. Running it again
with the same folder updates the rows of the same keys and adds the new ones, so a rerun changes
nothing. Without a folder it keeps its results in a new one under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.session import new_run_dir
from eodspark.sources.sinks import insert_if_absent, upsert


def store_folder(spark: SparkSession, store: str | None) -> str:
    return store.rstrip("/") if store else new_run_dir(spark, "results")


def keep(spark: SparkSession, store: str | None, name: str, rows: DataFrame, key: list[str],
         update: list[str] | None = None) -> DataFrame:
    """Upsert ``rows`` into the table ``name`` of the store; returns the table as stored."""
    return upsert(spark, f"{store_folder(spark, store)}/{name}", rows, key, update)


def keep_refused(spark: SparkSession, store: str, name: str, refused: DataFrame) -> None:
    """Log refused lines (``path``, ``line_no``, ``reason``) once each, with the time of their refusal."""
    insert_if_absent(spark, f"{store}/rejects/{name}", refused.withColumn("rejected_at", F.current_timestamp()),
                     ["path", "line_no"])
