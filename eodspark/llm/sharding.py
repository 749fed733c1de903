"""Shards by jump consistent hashing of a stable key.

The key and the number of shards alone decide a row's shard; no ring table is
kept. With one more shard, a row either stays or moves into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodspark.session import shared_dir


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of every unsigned 64-bit key (Lamping and Veach, 2014)."""
    keys = keys.astype(np.uint64)
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard


def assign_shards(rows: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    Slots number the rows of a shard from 0 without gaps. Rows are ranked where they are
    read and shifted by the counts of the earlier partitions, so no shard is gathered in a
    task, however many rows share a key. Equal keys share a shard; a NULL key is a key of its
    own. Columns of the input named as the three new ones are replaced.
    """
    shared_dir(rows.sparkSession)
    rows = rows.drop("shard", "grown_shard", "slot", "_part", "_rank", "_key")
    keyed = rows.withColumn("_key", F.xxhash64(F.col(key_col).cast("string")))
    schema = T.StructType([*rows.schema.fields, *(T.StructField(name, T.IntegerType()) for name in
                                                  ("shard", "grown_shard", "_part")), T.StructField("_rank", T.LongType())])

    def place(batches):
        seen = np.zeros(n_shards, np.int64)
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            shard, grown = jump_hash(keys, n_shards), jump_hash(keys, n_shards + 1)
            order = np.argsort(shard, kind="stable")
            sizes = np.bincount(shard, minlength=n_shards)
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rank += seen[shard]
            seen += sizes
            part = np.full(len(keys), TaskContext.get().partitionId(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(shard.astype(np.int32)), pa.array(grown.astype(np.int32)),
                 pa.array(part), pa.array(rank)], names=schema.names)

    # A rank holds for one reading of the partition, so it is stored before it is used.
    placed = keyed.mapInArrow(place, schema).checkpoint()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "_part").count()
             .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    return (placed.join(first, ["shard", "_part"])
            .select(*rows.columns, "shard", "grown_shard", (F.col("_first") + F.col("_rank")).alias("slot")))
