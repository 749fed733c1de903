"""Which tokens of two tokenizers cover the same text, and how often each pair meets in the corpus.

The bytes at which tokens of both vocabularies end cut a text into groups; tokens that share a
group are linked. Counting in how many documents a pair is linked works like an external sort:

1. Each task aligns its texts and closes a run whenever it holds many different pieces. A run
   keeps its linked pairs, sorted and with the number of documents of each, in zstandard-compressed
   parts by a radix of the first token.
2. All runs' parts of one radix meet. A heap merge passes each pair once with its counts from all
   runs. Pairs come in order of their first token, so its highest count is known when the next
   one begins; the counts and maxima go back to every run that has the pair, in the run's order.
3. Each run adds them up over its documents.

A token in every document is one entry in each run, so no task gets more for it.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.llm.spaced_pieces import JsonTokenizer, ModelTokenizer, split_text, token_bytes, tokenizer
from eodspark.session import new_run_dir

RADIXES = 1024
#: A run is closed at so many different pieces, pieces in all or documents.
RUN_PIECES, RUN_WORDS, RUN_TEXTS = 200_000, 6_000_000, 50_000
_DOCUMENT, _PIECES = -2, -1  # kinds of rows beside the radixes
_SHIFT = 32  # a pair is one number: first token, then second token


def vocabulary_bytes(encoder: JsonTokenizer | ModelTokenizer) -> list[bytes]:
    """The text bytes of every token id."""
    if isinstance(encoder, JsonTokenizer):
        vocabulary = encoder.tokenizer.get_vocab()
        data, out = token_bytes(vocabulary), [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            out[i] = data.get(entry, b"")
        return out
    model = encoder.model
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


class Side:
    """One vocabulary: its encoder and, by token id, the bytes and their number."""

    def __init__(self, path: str):
        self.encoder = tokenizer(path, plain=True)
        self.bytes = vocabulary_bytes(self.encoder)
        self.sizes = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def both_sides(a_path: str, b_path: str) -> tuple[Side, Side, list[str]]:
    """Both vocabularies of this process, and how their tokens are written inside and at the end of a group's side."""
    a, b = Side(a_path), Side(b_path)
    return a, b, [f"{i}{mark}" for side, last in ((a, "|"), (b, ";")) for i in range(len(side.bytes)) for mark in (",", last)]


class Run:
    """The aligned texts of a task since its last run was closed."""

    def __init__(self, a: Side, b: Side, written: list[str]):
        self.a, self.b, self.written = a, b, written
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # four for each piece: tokens of either side, groups, links
        self.pairs, self.times, self.n_pairs = array("q"), array("q"), array("q")
        self.words: list[np.ndarray] = []
        self.n_words = 0

    def _align(self, pieces: list[str]) -> None:
        """Add new pieces: cut both sides' tokens at the bytes where both end, and link what shares a group."""
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))
        ids = [side.encoder.encode_later(pieces) for side in (self.a, self.b)]
        texts = [b" " + piece.encode() for piece in pieces]
        for i, (text, x, y) in enumerate(zip(texts, *ids)):
            if self.a.joined(x) != text or self.b.joined(y) != text:
                ids[0][i] = ids[1][i] = []  # such a piece leaves its whole text without tokens
        (a, n_a), (b, n_b) = map(_flat, ids)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        of_piece = np.searchsorted(np.cumsum(n_a), np.cumsum(in_a))  # the piece of each group

        tokens = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.append(np.diff(group_a) > 0, True)[:len(a)], np.append(np.diff(group_b) > 0, True)[:len(b)]
        tokens[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 2 * a + last_a
        tokens[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * (len(self.a.bytes) + b) + last_b
        marks, ends = list(map(self.written.__getitem__, tokens.tolist())), np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(marks[i:j]) for i, j in zip([0, *ends], ends)]

        # Ids that repeat in a group are linked once, with their number of occurrences.
        (key_a, m), (key_b, n) = (np.unique(group << _SHIFT | side, return_counts=True)
                                  for group, side in ((group_a, a), (group_b, b)))
        own_a, own_b = key_a >> _SHIFT, key_b >> _SHIFT
        partners = np.bincount(own_b, minlength=len(cuts))
        repeat_a = partners[own_a]
        at_b = np.arange(repeat_a.sum()) + np.repeat((np.cumsum(partners) - partners)[own_a] - np.cumsum(repeat_a) + repeat_a, repeat_a)
        ids_only = (1 << _SHIFT) - 1
        self.pairs.frombytes((np.repeat((key_a & ids_only) << _SHIFT, repeat_a) | key_b[at_b] & ids_only).tobytes())
        self.times.frombytes((np.repeat(m, repeat_a) * n[at_b]).tobytes())
        linked = np.bincount(of_piece[own_a], repeat_a, len(pieces)).astype(np.int64)
        self.n_pairs.frombytes(linked.tobytes())
        links = np.bincount(of_piece, in_a * in_b, len(pieces)).astype(np.int64)
        self.sizes.frombytes(np.stack([n_a, n_b, np.bincount(of_piece, minlength=len(pieces)), links], axis=1).tobytes())

    def add(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """The sizes, the digest of the groups and the pieces of each text."""
        split = [split_text(text) if text else [] for text in texts]
        if new := list(set().union(*split).difference(self.places)):
            self._align(new)
        sizes, digests, data = np.zeros((len(texts), 4), np.int64), [], []
        known = np.frombuffer(self.sizes, np.int64).reshape(-1, 4)
        for i, pieces in enumerate(split):
            found = np.fromiter(map(self.places.__getitem__, pieces), np.uint32, len(pieces))
            each = known[found]
            if not len(found) or not each[:, 0].all():
                found, digest = found[:0], ""
            else:
                sizes[i] = each.sum(axis=0)
                digest = hashlib.sha256("".join(map(self.groups.__getitem__, found.tolist()))[:-1].encode()).hexdigest()
            self.words.append(found)
            self.n_words += len(found)
            digests.append(digest)
            data.append(found.tobytes())
        del known, each  # arrays that are looked at can't grow
        return sizes, digests, data

    def full(self) -> bool:
        return len(self.places) > RUN_PIECES or self.n_words > RUN_WORDS or len(self.words) > RUN_TEXTS

    def close(self, radixes: int) -> Iterator[tuple[int, bytes]]:
        """The run's pieces and, for each radix, its pairs with their numbers of documents."""
        codes, at = np.unique(np.frombuffer(self.pairs, np.int64), return_inverse=True)
        n_pairs = np.frombuffer(self.n_pairs, np.int64)
        starts, documents = np.cumsum(n_pairs) - n_pairs, np.zeros(len(codes), np.int64)
        step = max(1, (1 << 24) // max(1, len(codes)))
        for i in range(0, len(self.words), step):
            words = self.words[i:i + step]
            piece, text = np.concatenate(words), np.repeat(np.arange(len(words)), [len(found) for found in words])
            n = n_pairs[piece]
            link = np.arange(n.sum()) + np.repeat(starts[piece] - np.cumsum(n) + n, n)
            met = np.zeros((len(words), len(codes)), bool)
            met[np.repeat(text, n), at[link]] = True
            documents += met.sum(axis=0)
        # Pairs by radix and, within each, by first and second token.
        radix = _radix(codes, radixes)
        order = np.argsort(radix, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield _PIECES, _packed(n_pairs, place[at], np.frombuffer(self.times, np.int64))
        codes, documents = codes[order], documents[order]
        ends = np.searchsorted(radix[order], np.arange(radixes + 1))
        for r, (first, last) in enumerate(zip(ends[:-1], ends[1:])):
            if last > first:
                yield r, _packed(codes[first:last], documents[first:last])


def _radix(codes: np.ndarray, radixes: int) -> np.ndarray:
    """The part that a pair belongs to, by a hash of its first token."""
    return ((codes >> _SHIFT) * 0x9E3779B1 & 0xFFFFFFFF) % radixes


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of integers, each as its differences' bytes, in one compressed block."""
    heads = np.array([len(column) for column in columns], "<i8").tobytes()
    planes = [np.diff(column, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns]
    return len(columns).to_bytes(1, "little") + zstandard.compress(heads + b"".join(planes), 1)


def _unpacked(data: bytes) -> list[np.ndarray]:
    flat, n = zstandard.decompress(data[1:]), data[0]
    out, at = [], 8 * n
    for size in np.frombuffer(flat[:at], "<i8").tolist():
        planes = np.frombuffer(flat, np.uint8, 8 * size, at).reshape(8, size)
        out.append(np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel()))
        at += 8 * size
    return out


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[array, array]]:
    """For each run, the count over all runs of each of its pairs, and the highest count of each of its first tokens.

    ``runs`` have sorted pairs and their counts. Both lists of a run are in its own order.
    """
    def stream(i: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        return zip(memoryview(pairs), repeat(i), memoryview(counts))

    out = [(array("q"), array("q")) for _ in runs]
    merged = heapq.merge(*(stream(i, *run) for i, run in enumerate(runs)))
    for _, of_token in groupby(merged, lambda entry: entry[0] >> _SHIFT):
        highest, having = 0, set()
        for _, entries in groupby(of_token, lambda entry: entry[0]):
            members, total = [], 0
            for _, i, n in entries:
                members.append(i)
                total += n
            highest = max(highest, total)
            having.update(members)
            for i in members:
                out[i][0].append(total)
        for i in having:
            out[i][1].append(highest)
    return out


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, schema.types)],
                                      schema=schema)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                     radixes: int = RADIXES) -> DataFrame:
    """How each document's tokens in two vocabularies correspond, weighed by the whole corpus.

    Texts are encoded after one space. Returns a row for each document: the id as ``doc_id``; ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``, the numbers of tokens, groups and linked occurrences;
    ``n_best``, the links whose pair is linked in the most documents among those of its first token
    (ties included); ``count_sum``, those numbers of documents summed over the links; and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``. NULL and empty texts, and texts
    that a vocabulary can't write back byte for byte, have no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    kind = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    stored = f"run string, kind int, doc_id {kind}, sizes array<long>, digest string, data binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sides = both_sides(a_path, b_path)
        part, number, run, schema = TaskContext.get().partitionId(), 0, Run(*sides), None

        def closed() -> Iterator[pa.RecordBatch]:
            for radix, data in run.close(radixes):
                yield _batch(schema, [[f"{part}-{number}"], [radix], pa.nulls(1, schema.types[2]), [None], [None], [data]])

        for batch in batches:
            schema = schema or pa.schema([("run", pa.string()), ("kind", pa.int32()), ("doc_id", batch.column(0).type),
                                          ("sizes", pa.list_(pa.int64())), ("digest", pa.string()), ("data", pa.binary())])
            for i in range(0, batch.num_rows, 200):
                some = batch.slice(i, 200)
                sizes, digests, data = run.add(some.column(1).to_pylist())
                n = some.num_rows
                yield _batch(schema, [[f"{part}-{number}"] * n, [_DOCUMENT] * n, some.column(0), sizes.tolist(), digests, data])
                if run.full():
                    yield from closed()
                    run, number = Run(*sides), number + 1
        if run.words:
            yield from closed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for radix, parts in groupby(rows, lambda row: row[0]):
            names, runs = zip(*((name, _unpacked(data)) for _, name, data in parts))
            found = []
            for (pairs, _), (counts, highest) in zip(runs, merge_runs(runs)):
                token = np.unique(pairs >> _SHIFT, return_inverse=True)[1]
                found.append(_packed(np.frombuffer(counts, np.int64), np.frombuffer(highest, np.int64)[token]))
            for i in range(0, len(names), 1000):
                some = names[i:i + 1000]
                yield pa.RecordBatch.from_pydict({"run": pa.array(some), "kind": pa.array([radix] * len(some), pa.int32()),
                                                  "data": pa.array(found[i:i + 1000], pa.binary())})

    def weigh(texts: pa.Table, returned: pa.Table) -> pa.Table:
        by_kind = dict(sorted(zip(returned["kind"].to_pylist(), returned["data"].to_pylist())))
        n_pairs, place, times = _unpacked(by_kind.pop(_PIECES))
        columns = [_unpacked(data) for data in by_kind.values()]
        counts, highest = (np.concatenate([c[k] for c in columns]) if columns else np.zeros(0, np.int64) for k in (0, 1))
        ends = np.cumsum(n_pairs)
        of_piece = []
        for weight in (counts == highest, counts):
            total = np.append(0, np.cumsum(times * weight[place]))
            of_piece.append(total[ends] - total[ends - n_pairs])
        sums = [[int(weight[np.frombuffer(data, np.uint32)].sum()) for data in texts["data"].to_pylist()]
                for weight in of_piece]
        sizes = np.array(texts["sizes"].to_pylist(), np.int64).reshape(-1, 4).T
        return pa.table([texts["doc_id"], *map(pa.array, sizes), *(pa.array(s, pa.int64()) for s in sums), texts["digest"]],
                        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    folder = f"{new_run_dir(spark, 'alignment')}/runs"
    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(align, stored)
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.schema(stored).parquet(folder)
    # The parts of a radix are read one after the other; only compressed pairs are moved here.
    counted = (rows.where(F.col("kind") >= 0).select("kind", "run", "data").repartition("kind")
               .sortWithinPartitions("kind", "run").mapInArrow(merge, "run string, kind int, data binary"))
    returned = counted.unionByName(rows.where(F.col("kind") == _PIECES).select("run", "kind", "data"))
    texts = rows.where(F.col("kind") == _DOCUMENT).select("run", "doc_id", "sizes", "digest", "data")
    return texts.groupBy("run").cogroup(returned.groupBy("run")).applyInArrow(
        weigh, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
