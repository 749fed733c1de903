"""Keyed reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One whole row per key value, for tables whose rows sharing a key are copies.

    An aggregation by the key (with map-side partial aggregation, and no extra
    shuffle when ``df`` is already partitioned by a subset of the key) that
    keeps the other columns of one row together.
    """
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.distinct()
    return (df.groupBy(*key).agg(F.first(F.struct(*others)).alias("_row"))
            .select(*key, "_row.*").select(*df.columns))
