"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers over all vectors. Vectors are stored once in
chunks; for each part position a chunk keeps its points in the order of a Hilbert curve, cut into
flat blocks with the box that holds them and their sum. In each round the distances between boxes
and entries leave a short list of entries for each block. A block with one entry left counts by
its sum alone; the points of the others are compared with their short list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.llm.columns import broadcast_up_to
from eodspark.session import new_run_dir, shared_dir

SCALE = 4096
CHUNK, BLOCK = 16_384, 32
#: Beyond this size squared distances could leave 64 bits, and exact Python numbers are used.
_SAFE = 1 << 26
_MOST = (1 << 63) - 1
_LARGEST = float(1 << 80)
#: Totals by label up to this number go to every executor.
MAX_LABELS = 200_000


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """``floor(4096 * x)`` of finite numbers, exactly; beyond 2^80 they count as that."""
    scaled = np.clip(np.floor(values.astype(np.float64) * SCALE), -_LARGEST, _LARGEST)
    if not scaled.size or np.abs(scaled).max() < _SAFE:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.ravel()], object).reshape(scaled.shape)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their bounding box (Skilling, 2004)."""
    dims = min(points.shape[1], 60)
    bits = min(16, 60 // dims)
    low = points[:, :dims].min(axis=0).astype(np.float64)
    span = np.maximum(points[:, :dims].max(axis=0).astype(np.float64) - low, 1)
    x = ((points[:, :dims].astype(np.float64) - low) / span * ((1 << bits) - 1)).astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of each level
        below = bit - 1
        for axis in x:
            turned = (axis & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flips ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flips) >> level & 1
    return np.argsort(key, kind="stable")


class Blocks:
    """The points of one part position of a chunk, in blocks along the curve."""

    def __init__(self, points: np.ndarray):
        self.starts = np.arange(0, len(points), BLOCK)
        self.sizes = np.diff(np.append(self.starts, len(points)))
        self.points = points
        self.low, self.high = (f.reduceat(points, self.starts) for f in (np.minimum, np.maximum))
        self.sums = np.add.reduceat(points, self.starts)

    def short_lists(self, entries: np.ndarray) -> np.ndarray:
        """Per block and entry, whether the entry can be nearest to some point of the block."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1)[:, None]

    def assign(self, entries: np.ndarray, open_to: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rows of the points of ``blocks``, their nearest entries (the first of equals) and squared distances."""
        sizes = self.sizes[blocks]
        rows = np.arange(sizes.sum()) + np.repeat(self.starts[blocks] - np.cumsum(sizes) + sizes, sizes)
        block = np.repeat(blocks, sizes)
        best = np.full(len(rows), -1, np.int64)
        error = np.zeros(len(rows), self.points.dtype)
        for k, entry in enumerate(entries):
            near = np.flatnonzero(open_to[block, k])
            found = ((self.points[rows[near]] - entry) ** 2).sum(axis=1)
            better = (best[near] < 0) | (found < error[near])
            best[near[better]], error[near[better]] = k, found[better]
        return rows, best, error

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the sum of the points nearest to each entry."""
        open_to = self.short_lists(entries)
        alone = open_to.sum(axis=1) == 1
        only = open_to[alone].argmax(axis=1)
        rows, best, _ = self.assign(entries, open_to, np.flatnonzero(~alone))
        counts = np.zeros(len(entries), np.int64)
        np.add.at(counts, only, self.sizes[alone])
        counts += np.bincount(best, minlength=len(entries))
        sums = np.zeros(entries.shape, self.points.dtype)
        np.add.at(sums, only, self.sums[alone])
        np.add.at(sums, best, self.points[rows])
        return counts, sums


def _kept(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of vectors without a missing or non-finite number, and those vectors."""
    lists = vectors.to_pylist() if vectors.null_count or vectors.flatten().null_count else None
    if lists is None:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        if len(sizes) and (sizes == sizes[0]).all():
            table = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1)
            rows = np.flatnonzero(np.isfinite(table).all(axis=1))
            return rows, table[rows]
        lists = vectors.to_pylist()
    rows = [i for i, v in enumerate(lists) if v is not None and None not in v and np.isfinite(v).all()]
    if len({len(lists[i]) for i in rows}) > 1:
        raise ValueError("vectors have different numbers of components")
    return np.array(rows, np.int64), np.array([lists[i] for i in rows], np.float64).reshape(len(rows), -1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Kept rows and their vectors, up to ``CHUNK`` at a time."""
    held, n = [], 0
    for batch in batches:
        for i in range(0, batch.num_rows, 2048):
            rows, vectors = _kept(batch.column("vector").slice(i, 2048))
            if len(rows):
                held.append((pa.Table.from_batches([batch.slice(i, 2048)]).drop_columns("vector").take(rows), vectors))
                n += len(rows)
            if n >= CHUNK:
                yield pa.concat_tables(t for t, _ in held), np.concatenate([v for _, v in held])
                held, n = [], 0
    if held:
        yield pa.concat_tables(t for t, _ in held), np.concatenate([v for _, v in held])


def _stored(numbers: np.ndarray) -> bytes:
    """Whole numbers as doubles, which hold them exactly, or as 32-bit integers where they fit."""
    return b"d" + numbers.astype("<f8").tobytes() if numbers.dtype == object else b"i" + numbers.astype("<i4").tobytes()


def _restored(data: bytes, width: int) -> np.ndarray:
    flat = np.frombuffer(data, "<f8" if data[:1] == b"d" else "<i4", offset=1)
    flat = flat.astype(np.int64) if data[:1] == b"i" else np.array([int(x) for x in flat], object)
    return flat.reshape(-1, width)


def _entries(codebook: list[list[int]]) -> np.ndarray:
    small = all(abs(x) < _SAFE for entry in codebook for x in entry)
    return np.array(codebook, np.int64 if small else object)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 8, size: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all vectors that have only finite numbers; the others are left out.

    Components become ``floor(4096 * x)``. Every part position has a codebook of ``size`` entries,
    which begins with that part of the smallest ids (ties: the smaller vector first) and moves to
    the floored mean of its nearest parts in each of ``rounds`` rounds; an entry without parts
    stays. Returns ``id, label, code`` (two hex digits for each part), ``error`` (squared distances
    to the entries, summed), ``label_error`` (its sum over equal labels; NULLs are equal) and
    ``codebooks_sha256`` of all entries' numbers joined by commas. Fewer vectors than ``size`` give
    shorter codebooks, none give no rows. Errors beyond 64 bits are given as the largest long. All
    vectors must have one length, a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    id_type, label_type = (given.schema[c].dataType.simpleString() for c in ("id", "label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    first = given.where(finite).orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).collect()
    schema = f"id {id_type}, label {label_type}, code string, error long, label_error long, codebooks_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    seeds = whole_numbers(np.array([row.vector for row in first], np.float64))
    width, left = divmod(seeds.shape[1], parts)
    if left or not width:
        raise ValueError(f"vectors of {seeds.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = [[list(map(int, entry)) for entry in seeds[:, p * width:(p + 1) * width]] for p in range(parts)]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _chunks(batches):
            numbers = whole_numbers(values)
            points, orders = [], []
            for p in range(parts):
                own = numbers[:, p * width:(p + 1) * width]
                order = hilbert_order(own)
                points.append(_stored(own[order]))
                orders.append(order.astype("<u4").tobytes())
            lists = [pa.ListArray.from_arrays([0, len(rows)], rows[c].combine_chunks()) for c in ("id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([points], pa.list_(pa.binary())),
                                              pa.array([orders], pa.list_(pa.binary()))], ["ids", "labels", "points", "orders"])

    folder = f"{new_run_dir(spark, 'vectors')}/chunks"
    stored = f"ids array<{id_type}>, labels array<{label_type}>, points array<binary>, orders array<binary>"
    given.mapInArrow(store, stored).write.option("compression", "zstd").parquet(folder)
    chunks = spark.read.schema(stored).parquet(folder)

    def improved(now: list[list[list[int]]]) -> list[list[list[int]]]:
        """The codebooks after one round; only a sum for each entry reaches the driver."""

        def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros((parts, len(now[0])), object)
            sums = np.zeros((parts, len(now[0]), width), object)
            for frame in frames:
                for points in frame["points"]:
                    for p, data in enumerate(points):
                        n, s = Blocks(_restored(data, width)).totals(_entries(now[p]))
                        counts[p] += n
                        sums[p] += s
            yield pd.DataFrame([(p, k, i, int(counts[p, k]), str(sums[p, k, i])) for p, k, i in np.ndindex(sums.shape)
                                if counts[p, k]], columns=["part", "entry", "at", "n", "total"])

        found = (chunks.select("points").mapInPandas(total, "part int, entry int, at int, n long, total string")
                 .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")))
        after = [[list(entry) for entry in codebook] for codebook in now]
        for row in found.collect():
            after[row.part][row.entry][row.at] = int(row.total) // row.n
        return after

    for _ in range(rounds):
        codebooks = improved(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in ("ids", "labels"))
                codes, errors = np.empty((len(ids), parts), np.uint8), 0
                for p in range(parts):
                    blocks = Blocks(_restored(batch.column("points")[i][p].as_py(), width))
                    order = np.frombuffer(batch.column("orders")[i][p].as_py(), "<u4")
                    entries = _entries(codebooks[p])
                    _, best, error = blocks.assign(entries, blocks.short_lists(entries), np.arange(len(blocks.starts)))
                    codes[order, p] = best
                    own = np.empty(len(ids), error.dtype)
                    own[order] = error
                    errors = errors + own
                text = codes.tobytes().hex()
                step = 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([text[k:k + step] for k in range(0, len(text), step)], pa.string()),
                     pa.array(np.minimum(errors, _MOST).astype(np.int64))], ["id", "label", "code", "error"])

    coded = chunks.mapInArrow(code, f"id {id_type}, label {label_type}, code string, error long").checkpoint()
    summed = F.least(F.sum(F.col("error").cast("decimal(38, 0)")), F.lit(_MOST)).cast("long")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(summed.alias("label_error")).checkpoint()
    written = ",".join(str(x) for codebook in codebooks for entry in codebook for x in entry)
    return (coded.join(broadcast_up_to(by_label, MAX_LABELS), F.col("label").eqNullSafe(F.col("_label")))
            .select("id", "label", "code", "error", "label_error",
                    F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256")))
