"""Keyed writes into Parquet tables: insert-if-absent and upsert.

A table is a Parquet folder. Grouping by key treats NULL key parts as equal, so
a NULL expiry is one key. A write first stores the new rows beside the table, in
``<table>_next``, and only then replaces what they stand for: the whole table,
or in a partitioned table the partitions that the batch touches. If the job
stops in between, the stored rows are complete, and the next read or write
through this module finishes the replacement before anything else. So a stop
loses nothing, and a rerun adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only if there is nothing at ``path``; a table that can't be read is an error."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _one_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row for each key: the last by the natural order of the other columns."""
    others = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key).agg(F.max(F.struct(*others)).alias("_last"))
            .select(*key, "_last.*").select(*rows.columns))


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _next(path: str, mode: str) -> str:
    return f"{path.rstrip('/')}_next/{mode}"


def gathered(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows with those of each table partition together, so that its folder gets few files.

    Otherwise every task adds a file to every folder, and opening them takes longer than writing
    the rows. Spark splits partitions that are too large for one task.
    """
    return rows.hint("rebalance", *partition_by)


def _apply(spark: SparkSession, path: str, mode: str, partition_by: list[str] | None) -> None:
    """Replace the table (mode ``static``) or the touched partitions (``dynamic``) by the stored rows."""
    rows = spark.read.parquet(_next(path, mode))
    writer = (gathered(rows, partition_by) if partition_by else rows).write.mode("overwrite").option("partitionOverwriteMode", mode)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def finish_write(spark: SparkSession, path: str, partition_by: list[str] | None = None) -> None:
    """Complete a replacement of the table that was stopped half-way, if there is one."""
    for mode in ("static", "dynamic"):
        if _stored(spark, _next(path, mode)):
            _apply(spark, path, mode, partition_by)


def read_stored(spark: SparkSession, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """The table as the last write meant it."""
    finish_write(spark, path, partition_by)
    return spark.read.parquet(path)


def _write(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str] | None,
           mode: str = "static") -> DataFrame:
    waiting = _next(path, mode)
    rows.write.mode("overwrite").parquet(waiting)
    _apply(spark, path, mode, partition_by)
    made = spark._jvm.org.apache.hadoop.fs.Path(waiting)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of columns, with NULL equal to NULL."""
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[c])
    return same


def _touched(old: DataFrame, rows: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """The stored rows in the partitions of the new ones; all of a table without partitions."""
    if not partition_by:
        return old
    parts = rows.select(*partition_by).distinct()
    return old.join(parts, _same(old, parts, partition_by), "left_semi")


def _merge_into(spark: SparkSession, path: str, rows: DataFrame, key: list[str], merge: Callable,
                partition_by: list[str] | None) -> DataFrame:
    """Write ``merge`` of the stored rows and the new ones, which are computed once."""
    finish_write(spark, path, partition_by)
    rows = _one_per_key(rows, key).persist()
    try:
        if not table_exists(spark, path):
            return _write(spark, rows, path, partition_by)
        old = _touched(spark.read.parquet(path), rows, partition_by)
        return _write(spark, merge(old, rows), path, partition_by, "dynamic" if partition_by else "static")
    finally:
        rows.unpersist()


def replace_table(spark: SparkSession, path: str, rows: DataFrame,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table with ``rows``, which may be computed from the table itself."""
    return _write(spark, rows, path, partition_by)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Replace the partitions that ``rows`` touch, which may be computed from them; returns the table."""
    finish_write(spark, path, partition_by)
    return _write(spark, rows, path, partition_by, "dynamic")


def upsert(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
           update: list[str] | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Insert rows with new keys; for existing keys replace only the ``update`` columns.

    ``update`` defaults to every non-key column. ``rows`` should hold one row
    per key; when it holds several, the last one by the columns' natural order
    wins. ``partition_by`` must be part of the key. Returns the new table.
    """
    def merge(old: DataFrame, rows: DataFrame) -> DataFrame:
        cols = old.columns
        changed = update or [c for c in cols if c not in key]
        kept = [c for c in cols if c not in key and c not in changed]
        new = rows.select(*cols)
        both = old.withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1)))
        aggs = [F.max_by(F.struct(*changed), "_src").alias("_u")]
        if kept:
            # Columns outside ``update`` keep the stored value when there is one.
            aggs.append(F.min_by(F.struct(*kept), "_src").alias("_k"))
        merged = both.groupBy(*key).agg(*aggs)
        return merged.select(*key, "_u.*", *(["_k.*"] if kept else [])).select(*cols)

    return _merge_into(spark, path, rows, key, merge, partition_by)


def insert_if_absent(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
                     partition_by: list[str] | None = None) -> DataFrame:
    """Append rows whose key is not yet stored; stored rows never change."""
    def merge(old: DataFrame, rows: DataFrame) -> DataFrame:
        keys = old.select(*(F.col(k).alias(f"_{k}") for k in key))
        stored = F.lit(True)
        for k in key:
            stored = stored & F.col(k).eqNullSafe(F.col(f"_{k}"))
        return old.unionByName(rows.select(*old.columns).join(keys, stored, "left_anti"))

    return _merge_into(spark, path, rows, key, merge, partition_by)
