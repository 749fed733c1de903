"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints are linked when they differ in few bits. The masks of a
covering family guarantee that any two fingerprints within the radius agree
completely under at least one mask (Pagh, 2016): with a binary code of
radius + 1 digits on every bit, some combination of digits is even on all the
differing bits. So links are searched only among equal masked fingerprints,
and none is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.llm.columns import broadcast_up_to, join_hot_keys, kept_rows
from eodspark.llm.components import connected_components
from eodspark.session import shared_dir

BITS = 64
#: Buckets with more members are split by further masks.
BUCKET_MEMBERS = 512
#: Largest tables that are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated shingles
    count as often as they occur. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(42))), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, kept: int = 0) -> list[int]:
    """Masks of which one hides any ``radius`` differing bits; all keep the bits ``kept``."""
    free = [bit for bit in range(BITS) if not kept >> bit & 1]
    codes = 1 << (radius + 1)
    return [kept | sum(1 << bit for i, bit in enumerate(free) if (i % codes & v).bit_count() % 2)
            for v in range(1, codes)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near(a: str | Column, b: str | Column, radius: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius


def _bucket_links(radius: int):
    """Links that join the members of each bucket as all its close pairs would; fewer than members."""

    def link(batches):
        for frame in batches:
            found = []
            for members in frame["members"]:
                rest = np.sort(np.asarray(members, np.int64))
                while len(rest):
                    tree, rest = [rest[0]], rest[1:]
                    for node in tree:
                        near = np.bitwise_count((rest ^ node).view(np.uint64)) <= radius
                        found.extend((node, other) for other in rest[near].tolist())
                        tree.extend(rest[near].tolist())
                        rest = rest[~near]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def fingerprint_links(fingerprints: DataFrame, radius: int, bucket_members: int = BUCKET_MEMBERS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct ``fp`` values exactly as all pairs within ``radius`` do.

    A bucket over the limit is dealt into smaller ones by covering masks over its free bits.
    Each round halves the free bits, so buckets soon hold few distinct values by construction.
    """
    spark = fingerprints.sparkSession
    table = {0: covering_masks(radius)}
    rows = fingerprints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in table[0]])).alias("mask"))
    links = None
    while True:
        rows = rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        buckets = (rows.groupBy("mask", "key")
                   .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                   .where("n > 1").checkpoint())
        # 2^8 values at most share a mask of 56 bits, so such a bucket is final.
        small = (F.col("n") <= bucket_members) | (F.bit_count("mask") >= BITS - 8)
        busy = rows.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"])
        new = (buckets.where("n = 2").where(_near("a", "b", radius)).select("a", "b")
               .unionByName(busy.where(small).groupBy("mask", "key")
                            .agg(F.collect_list("fp").alias("members")).select("members")
                            .mapInPandas(_bucket_links(radius), "a long, b long")))
        links = new if links is None else links.unionByName(new)
        masks = [row.mask for row in buckets.where(~small).select("mask").distinct().collect()]
        if not masks:
            return links.distinct()
        # At most (2^(radius+1) - 1)^3 masks, whatever the input.
        finer = spark.createDataFrame([(m, [_signed(x) for x in covering_masks(radius, m % (1 << BITS))]) for m in masks],
                                      "mask long, finer array<long>")
        rows = (busy.where(~small).select("mask", "fp").join(F.broadcast(finer), "mask")
                .select("fp", F.explode("finer").alias("mask")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row for each document: the id, ``text_hash``, ``fp`` (signed), ``component`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component`` is the
    smallest fingerprint reachable and ``component_id`` the smallest id, which other components
    share if ids are repeated or NULL. A NULL text is empty; empty texts share the fingerprint 0 and
    are linked like others. Repeated rows stay repeated. A NULL id never names a component
    unless all its ids are NULL.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(text, width) for text in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values)],
                                             names=["id", "text_hash", "fp"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    signed = (docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
              .mapInArrow(sign, f"id {id_type}, text_hash long, fp long").checkpoint())
    # All copies of a text meet here, as one row.
    nodes = signed.groupBy("fp").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    parts = connected_components(fingerprint_links(nodes.select("fp"), radius))
    linked = parts.unionByName(parts.select(F.col("component").alias("node"), "component").distinct())
    linked = linked.withColumnRenamed("node", "fp").join(nodes, "fp")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "component").select("fp", "component", "component_id")
    names = nodes.join(moved, "fp", "left").select(
        "fp", "n", F.coalesce("component", "fp").alias("component"),
        F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return join_hot_keys(signed, names, "fp").select(F.col("id").alias(id_col), "text_hash", "fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest doc_id stays.

    Of rows that share that id the one with the smallest text hash stays, and of exact copies
    of a row one. Columns are unchanged.
    """
    found = near_duplicates(docs, width=width, radius=radius).select("component", "doc_id", "text_hash").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = (found.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
             .checkpoint())
    shared = join_hot_keys(found, first, "component").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), (order == F.col("first")).alias("_first"))
    # Only rows of shared components are looked up; all others stay as they are.
    listed = shared.groupBy("_id", "_hash", "_first").agg(F.count("*").alias("_copies")).checkpoint()

    def keep(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
        gone = listed.where("not _first or _copies > 1")
        single = rows.join(broadcast_up_to(gone, BROADCAST_ROWS), same, "left_anti")
        copies = rows.join(broadcast_up_to(listed.where("_first and _copies > 1"), BROADCAST_ROWS), same, "left_semi")
        once = Window.partitionBy("doc_id", "_text_hash").orderBy(F.lit(0))
        copies = copies.withColumn("_copy", F.row_number().over(once)).where("_copy = 1").drop("_copy")
        return single.unionByName(copies)

    return kept_rows(docs, ["doc_id", "text"], keep)
