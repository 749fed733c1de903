"""Packing of tokenised documents into as few fixed-length sequences as possible.

Pieces are placed by best fit, longest first. A local search then works on the
bins that are not full: it moves a piece, exchanges one for one, or gives one
piece for two smaller ones, whenever that makes full bins fuller and the
emptiest bin emptier (the sum of squared fills grows), until bins run empty
and no such step is left.
"""

from __future__ import annotations

import heapq
import math
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.llm.byte_tokens import encoder
from eodspark.session import new_run_dir

PIECES = "_part int, _row long, doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
#: Pieces placed together in one task.
GROUP_PIECES = 50_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every piece: longest first, each into the fullest bin that has room."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    room: dict[int, list[int]] = {}
    rooms = 0  # bit r: some bin has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, at, n_bins = capacity, n_bins, n_bins + 1
        bins[i] = at
        left -= size
        if left:
            room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins


class _Offers:
    """What open bins can give back: for each size, the roomiest bin with one piece or two that make up that size.

    Every bin also offers size 0, which is to take a piece and give nothing back.
    """

    def __init__(self, capacity: int):
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.room = np.full(capacity + 1, -1)
        self.sizes = np.arange(capacity + 1)
        self.state: dict[int, tuple[int, list[int]]] = {}
        self.version = 0

    def remove(self, at: int) -> None:
        """Withdraw all that a bin offers."""
        for size in self.state.pop(at, (0, []))[1]:
            heap = self.heaps[size]
            while heap and self.state.get(heap[0][2], (0,))[0] != -heap[0][1]:
                heapq.heappop(heap)
            self.room[size] = -heap[0][0] if heap else -1

    def put(self, at: int, gap: int, pieces: list[int]) -> None:
        """Offer a bin with ``gap`` free places and pieces of these sizes."""
        self.remove(at)
        self.version += 1
        kinds = sorted(set(pieces))
        twice = [a + b for i, a in enumerate(kinds) for b in kinds[i + 1:]] + [2 * a for a in kinds if pieces.count(a) > 1]
        offered = [0, *set(kinds + twice)]
        self.state[at] = self.version, offered
        for size in offered:
            heapq.heappush(self.heaps[size], (-gap, -self.version, at))
            self.room[size] = -self.heaps[size][0][0]

    def best(self, size: int) -> tuple[int, int] | None:
        """The bin that takes a piece of ``size`` for the least in return, and what it returns."""
        fits = self.room[:size] >= size - self.sizes[:size]
        back = int(fits.argmax())
        return (self.heaps[back][0][2], back) if fits[back] else None


def _returned(pieces: list[int], lengths: list[int], size: int) -> list[int]:
    """No piece, one or two of a bin that have ``size`` together."""
    seen: dict[int, int] = {}
    for piece in pieces if size else []:
        if lengths[piece] == size:
            return [piece]
    for piece in pieces if size else []:
        if size - lengths[piece] in seen:
            return [seen[size - lengths[piece]], piece]
        seen[lengths[piece]] = piece
    return []


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty underfull bins by moves and exchanges, until the fewest bins are reached or no exchange is left.

    The emptiest bin gives a piece to a fuller one and takes back nothing, one smaller piece or two,
    so the sum of squared fills grows with every step.
    """
    fewest, sizes, bins = math.ceil(int(lengths.sum()) / capacity), lengths.tolist(), bins.copy()
    contents: dict[int, list[int]] = {}
    gaps = (capacity - np.bincount(bins, weights=lengths)).astype(int).tolist()
    for piece, at in enumerate(bins.tolist()):
        if gaps[at]:
            contents.setdefault(at, []).append(piece)
    used, exchanged = len(gaps), True
    while used > fewest and exchanged:
        exchanged, offers = False, _Offers(capacity)
        waiting = [(-gaps[at], at) for at in contents if gaps[at]]
        heapq.heapify(waiting)
        for gap, at in waiting:
            offers.put(at, -gap, [sizes[i] for i in contents[at]])
        while waiting and used > fewest:
            gap, source = heapq.heappop(waiting)
            if gaps[source] != -gap or source not in offers.state:
                continue
            offers.remove(source)
            own = contents[source]
            while own:
                own.sort(key=sizes.__getitem__, reverse=True)
                piece, found = next(((i, found) for i in own if (found := offers.best(sizes[i]))), (0, None))
                if not found:
                    break
                target, size = found
                back = _returned(contents[target], sizes, size)
                own.remove(piece)
                own += back
                contents[target] = [i for i in contents[target] if i not in back] + [piece]
                gaps[target] -= sizes[piece] - size
                gaps[source] += sizes[piece] - size
                exchanged = True
                if gaps[target]:
                    offers.put(target, gaps[target], [sizes[i] for i in contents[target]])
                    heapq.heappush(waiting, (-gaps[target], target))
                else:
                    offers.remove(target)
            if not own:
                del contents[source]
                used -= 1
    for at, pieces in contents.items():
        bins[pieces] = at
    return bins


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """The pieces of every document with ``end_id``; only longer ones are cut, the first piece being the short one."""
    end, id_type = struct.pack("<I", end_id), docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            names = batch.column(0)
            for first in range(0, batch.num_rows, 500):
                texts = encoder(tokenizer_path).encode(batch.column(1).slice(first, 500).to_pylist())
                out, of = [], []
                for i, ids in enumerate(texts, first):
                    ids += end
                    total, start = len(ids) // 4, 0
                    size = total % capacity or capacity
                    while start < total:
                        data = ids[4 * start:4 * (start + size)]
                        piece = (start + capacity - 1) // capacity
                        out.append((part, row, piece, start, size, data, zlib.crc32(data)))
                        of.append(i)
                        row, start, size = row + 1, start + size, capacity
                p, r, piece, start, size, data, crc = zip(*out)
                columns = {"_part": pa.array(p, pa.int32()), "_row": pa.array(r, pa.int64()), "doc_id": names.take(pa.array(of)),
                           "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                           "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(data, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select("doc_id", F.coalesce("text", F.lit("")))
            .mapInArrow(cut, PIECES.format(id_type=id_type) + ", ids binary" * with_ids))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   group_pieces: int = GROUP_PIECES, with_ids: bool = True) -> DataFrame:
    """Place all documents into sequences of at most ``capacity`` token ids.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and
    its ``ids`` unless ``with_ids`` is false. A NULL text is empty and still takes its end id; rows that share a doc_id are
    separate documents; no documents give no rows. Pieces are stored once; only lengths are
    shuffled for the placement, in groups of about ``group_pieces`` pieces, each of which
    leaves about one sequence partly filled.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'pieces')}/pieces"
    tokenised_pieces(docs, tokenizer_path, capacity, end_id, with_ids).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    n_groups = math.ceil(pieces.count() / group_pieces) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_part", "_row"], ignore_index=True)
        lengths = group["length"].to_numpy()
        group["bin"] = improve(lengths, best_fit(lengths, capacity), capacity)
        group["offset"] = group.groupby("bin")["length"].cumsum() - group["length"]
        group["sequence_id"] = group["_group"] * (1 << 32) + group["bin"]
        return group[["_part", "_row", "sequence_id", "offset"]]

    placed = (pieces.select("_part", "_row", "length",
                            F.pmod(F.xxhash64("_part", "_row"), F.lit(n_groups)).alias("_group"))
              .groupBy("_group").applyInPandas(place, "_part int, _row long, sequence_id long, offset long"))
    return pieces.join(placed, ["_part", "_row"]).drop("_part", "_row")
