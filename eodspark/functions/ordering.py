"""Global row positions without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows
are range-partitioned and sorted on the ordering key (so hot values of a
leading column are split across partitions by the later columns), each row is
tagged with its partition and its offset inside it, the tagged rows are
checkpointed (so the tags are fixed even if a task is retried), and a
partition-level running count, one row per partition, gives every row its
1-based global position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.session import shared_dir


def ordered_positions(spark: SparkSession, df: DataFrame, order_cols: list[str],
                      num_partitions: int | None = None, position_col: str = "_pos") -> DataFrame:
    """``df`` with ``position_col`` = 1-based rank in the order of ``order_cols``.

    ``order_cols`` must identify rows uniquely, or ties get arbitrary but
    distinct positions.
    """
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_mono").alias("_mono0"))
    # One row per partition: a running sum over it is tiny and safe to broadcast.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "_before", "_mono0")), "_part")
            .withColumn(position_col, F.col("_before") + F.col("_mono") - F.col("_mono0") + 1)
            .drop("_part", "_mono", "_before", "_mono0"))
