"""Masked pseudo-likelihood of documents by a bidirectional window network.

Every token is hidden in turn and predicted from its neighbours on both sides;
the log-probabilities add up to the document's score. The network predicts the
token itself, among all of the tokenizer's vocabulary: first its group, then a
branch at each fork of the group's binary tree, whose leaves are the tokens. So
the chances of all tokens add up to 1, and a prediction costs little.

The corpus is cut into parts of equal size. A copy of the network learns all
tokens of each part, and every part sends what it changed; the means make the
common network. So the result doesn't depend on how tasks are scheduled, and a
lost task repeats exactly.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eodspark.llm.byte_tokens import encoder
from eodspark.session import new_run_dir

#: Neighbours on each side that the network sees, and the width of its hidden layer.
REACH = 3
WIDTH = 16
#: Groups of tokens that are about equally frequent together.
GROUPS = 128
#: Tokens in each step of the training, and the fewest steps for a corpus; a small one is repeated for them.
STEP_TOKENS = 4096
STEPS = 150
RATE = 0.2
#: Each place of a neighbour: its number, its side (0 is left), and where the neighbour of the first token stands.
PLACES = [(side * REACH + i, side, side * (REACH + 1) + i) for side in range(2) for i in range(REACH)]
#: Tokens that are scored at once.
SCORED_TOKENS = 1 << 15
#: Rows whose products stay in the cache, and rows that are multiplied as one long one, which is faster.
FEW, RUN = 512, 64
#: Bytes of token ids in a part of the corpus.
PART_BYTES = 4 << 20
#: Rows of the network that are averaged together, and how many parts' changes meet in one task.
RANGE_ROWS, MERGED_PARTS = 1 << 14, 64


@functools.lru_cache(maxsize=2)
def spelling_order(tokenizer_path: str) -> np.ndarray:
    """The rank of each token id by spelling: tokens with a common beginning stand together."""
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
    ranks = np.zeros(max(vocabulary.values()) + 1, np.int64)
    ranks[[vocabulary[token] for token in sorted(vocabulary)]] = np.arange(len(vocabulary))
    return ranks


class Tree:
    """Groups of tokens that follow each other in their order, and a binary tree over each group.

    A fork halves the occurrences as well as it can and is named by the first token of its right
    branch. ``forks[d]`` has each token's fork at depth ``d``, or 0 below its leaf; ``odds`` has the
    log-odds of each fork's right branch and ``group_logs`` the log-share of each group.
    """

    def __init__(self, counts: np.ndarray) -> None:
        size = len(counts)
        # A tenth is spread over all tokens, which bounds the depth and leaves no token without a chance.
        shares = 0.9 * counts / max(counts.sum(), 1) + 0.1 / size
        ends = np.concatenate([[0], np.cumsum(shares)])
        starts, self.group = np.unique((ends[:-1] * GROUPS).astype(int), return_index=True, return_inverse=True)[1:]
        bounds = np.append(starts, size)
        self.group_logs = np.log(np.diff(ends[bounds])).astype(np.float32)
        every, first, last = np.arange(size), bounds[self.group], bounds[self.group + 1]
        levels, self.odds = [], np.zeros(size, np.float32)
        while (is_open := last - first > 1).any():
            fork = np.clip(np.searchsorted(ends, (ends[first] + ends[last]) / 2), first + 1, np.maximum(last - 1, first + 1))
            fork[~is_open] = 0
            at = fork[is_open]
            self.odds[at] = np.log((ends[last[is_open]] - ends[at]) / (ends[at] - ends[first[is_open]]))
            levels.append(fork)
            right = every >= fork
            first, last = np.where(is_open & right, fork, first), np.where(is_open & ~right, fork, last)
        self.forks = np.stack(levels) if levels else np.zeros((0, size), np.int64)
        self.depth = (self.forks > 0).sum(axis=0).astype(np.uint8)


class Network:
    """Rows of weights: two for each token as a neighbour (left, right), then forks, groups and places of neighbours.

    The token after the last one is the edge of a text, which is never predicted. The last hidden
    unit is always 1, so the last weight of a fork or a group is its own log-odds.
    """

    def __init__(self, tree: Tree, values: np.ndarray | None = None) -> None:
        self.tree, self.edge = tree, len(tree.depth)
        sizes = [2 * (self.edge + 1), self.edge, len(tree.group_logs), 2 * REACH]
        self.starts = np.cumsum([0, *sizes])
        if values is None:
            values = np.zeros((self.starts[-1], WIDTH), np.float32)
            values[:sizes[0]] = np.random.default_rng(7).normal(0, 0.3, (sizes[0], WIDTH))
            values[self.starts[1]:self.starts[3], -1] = np.concatenate([tree.odds, tree.group_logs])
            values[self.starts[3]:] = 1
        self.values, self.slopes, self.seen = values, np.ones(len(values), np.float32), np.zeros(len(values), np.float32)
        near, self.forks, self.groups, self.places = np.split(values, self.starts[1:-1])
        self.near = near.reshape(-1, 2 * WIDTH)

    def _hidden(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer for all ``tokens`` but ``REACH`` at each end, and the weights of all as left and right neighbours.

        Rows up to a whole ``RUN`` follow both; they mean nothing.
        """
        n = -(-(len(tokens) - 2 * REACH) // RUN) * RUN
        rows = np.zeros((2, n + 2 * REACH), np.int64)
        np.multiply(tokens, 2, out=rows[0, :len(tokens)])
        np.add(rows[0], 1, out=rows[1])
        near, places = self.values.take(rows, axis=0), np.tile(self.places, RUN)
        hidden = np.zeros((n // RUN, RUN * WIDTH), np.float32)
        held = np.empty_like(hidden)
        for place, side, start in PLACES:
            hidden += np.multiply(near[side, start:start + n].reshape(hidden.shape), places[place], out=held)
        hidden = np.tanh(hidden, out=hidden).reshape(n, WIDTH)
        hidden[:, -1] = 1
        return hidden, near

    def _group_weights(self, hidden: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """The weight of each group, for a few rows at a time; the next ones take the place of the last."""
        # Powers of 2 are faster than those of e.
        across, held = np.ascontiguousarray(self.groups.T) * np.float32(math.log2(math.e)), np.empty((FEW, len(self.groups)), np.float32)
        may_overflow = np.abs(self.groups).sum(axis=1).max() > 60
        for start in range(0, len(hidden), FEW):
            some = slice(start, min(start + FEW, len(hidden)))
            weights = np.matmul(hidden[some], across, out=held[:some.stop - start])
            if may_overflow:
                weights -= weights.max(axis=1, keepdims=True)
            yield some, np.exp2(weights, out=weights)

    def _branches(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice], np.ndarray, np.ndarray]:
        """Where tokens stand that are no edges, from the deepest on, and these.

        Then the forks above them: which are of one depth, the number of each one's token, and the forks.
        """
        at = np.flatnonzero(tokens != self.edge)
        depth = self.tree.depth.take(tokens.take(at))
        at = at.take(np.argsort(255 - depth, kind="stable"))
        own, above = tokens.take(at), (len(at) - np.cumsum(np.bincount(depth))[:-1]).tolist()
        levels = [slice(end - n, end) for n, end in zip(above, itertools.accumulate(above))]
        below, forks, every = np.empty(sum(above), np.int64), np.empty(sum(above), np.int64), np.arange(len(own))
        for level, some in enumerate(levels):
            n = some.stop - some.start
            below[some] = every[:n]
            self.tree.forks[level].take(own[:n], out=forks[some], mode="clip")
        return at, own, levels, below, forks

    def log_chances(self, tokens: np.ndarray) -> np.ndarray:
        """The log-probability of each token but ``REACH`` at each end, given its neighbours; 0 for edges."""
        at, own, levels, below, forks = self._branches(tokens[REACH:-REACH])
        hidden = self._hidden(tokens)[0].take(at, axis=0)
        group, first = self.tree.group.take(own), np.arange(FEW) * len(self.groups)
        chances, ones = np.empty(len(own), np.float32), np.ones(len(self.groups), np.float32)
        for some, weights in self._group_weights(hidden):
            np.divide(weights.reshape(-1).take(first[:len(weights)] + group[some]), weights @ ones, out=chances[some])
        logs = np.log(np.maximum(chances, 1e-30))
        odds = np.einsum("ij,ij->i", hidden.take(below, axis=0), self.forks.take(forks, axis=0))
        odds *= 1 - 2 * (own.take(below) >= forks).astype(np.float32)
        odds = np.log1p(np.exp(np.minimum(odds, 80)))
        for some in levels:
            logs[:some.stop - some.start] -= odds[some]
        out = np.zeros(len(tokens) - 2 * REACH, np.float32)
        out[at] = logs
        return out

    def learn(self, tokens: np.ndarray) -> None:
        """One step towards all ``tokens`` but ``REACH`` at each end, from their neighbours."""
        at, own, levels, below, forks = self._branches(tokens[REACH:-REACH])
        every, near = self._hidden(tokens)
        hidden = every.take(at, axis=0)
        # Nothing is passed back to the last hidden unit, so its column can hold the sum of the weights.
        summing = self.groups.copy()
        summing[:, -1] = 1
        group, first = self.tree.group.take(own), np.arange(FEW) * len(self.groups)
        back, groups = np.empty_like(hidden), np.zeros_like(self.groups.T)
        for some, weights in self._group_weights(hidden):
            total = np.matmul(weights, summing, out=back[some])[:, -1].copy()
            weights.reshape(-1)[first[:len(weights)] + group[some]] -= total
            total = (-1 / total)[:, None]
            back[some] *= total
            groups += (hidden[some] * total).T @ weights
        back += self.groups.take(group, axis=0)
        slopes, weights = hidden.take(below, axis=0), self.forks.take(forks, axis=0)
        miss = (own.take(below) >= forks) - np.float32(0.5) - np.tanh(np.einsum("ij,ij->i", slopes, weights) / 2) / 2
        miss = np.repeat(miss, WIDTH).reshape(-1, WIDTH)
        slopes *= miss
        weights *= miss
        for some in levels:
            back[:some.stop - some.start] += weights[some]
        back *= 1 - hidden * hidden
        turned, beside = np.zeros_like(every), np.zeros_like(near)
        turned[at] = back
        runs, places, by_place = turned.reshape(-1, RUN * WIDTH), np.tile(self.places, RUN), np.empty_like(self.places)
        held = np.empty_like(runs)
        for place, side, start in PLACES:
            some = slice(start, start + len(turned))
            by_place[place] = np.einsum("ij,ij->j", near[side, some].reshape(runs.shape), runs).reshape(RUN, WIDTH).sum(axis=0)
            beside[side, some].reshape(runs.shape)[:] += np.multiply(runs, places[place], out=held)
        which, order, first, times = _sorted(tokens)
        moves = [(2 * which + side, _sums(beside[side].take(order, axis=0), first), times) for side in range(2)]
        if len(forks):
            which, order, first, times = _sorted(forks)
            moves.append((self.starts[1] + which, _sums(slopes.take(order, axis=0), first), times))
        moves.append((np.arange(self.starts[2], self.starts[4]), np.concatenate([groups.T, by_place]),
                      np.full(self.starts[4] - self.starts[2], len(own))))
        self._move(*map(np.concatenate, zip(*moves)))

    def _move(self, rows: np.ndarray, slopes: np.ndarray, times: np.ndarray) -> None:
        """Adagrad with one rate for each row."""
        self.seen[rows] = self.seen.take(rows) + times
        self.slopes[rows] = total = self.slopes.take(rows) + np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        slopes *= (RATE / np.sqrt(total))[:, None]
        slopes += self.values.take(rows, axis=0)
        self.values[rows] = slopes


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows, the order that brings equal ones together, where each begins in it, and how many they are."""
    short = rows.astype(np.min_scalar_type(rows.max()))
    order = np.argsort(short, kind="stable")  # fast for 16 bits
    short = short.take(order)
    ends = np.concatenate([[0], np.flatnonzero(short[1:] != short[:-1]) + 1, [len(rows)]])
    first = ends[:-1]
    return rows.take(order.take(first)), order, first, ends[1:] - first


def _sums(slopes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; adding complex numbers adds two columns at once."""
    return np.add.reduceat(slopes.view(np.complex64), first, axis=0).view(np.float32)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, tokens``: the tokens of each text by their ranks in spelling."""
    ranks = spelling_order(tokenizer_path)
    ranks = ranks.astype(np.min_scalar_type(len(ranks)))
    for batch in batches:
        for first in range(0, len(batch), 200):
            some = batch.slice(first, 200)
            ids = encoder(tokenizer_path).encode(some.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([ranks[np.frombuffer(x, "<u4")].tobytes() for x in ids], pa.large_binary())],
                names=["doc_id", "tokens"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of about ``PART_BYTES`` of tokens, each a compressed table in one row."""
    task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def part() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([(task << 32) + number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                          names=["part", "rows"])

    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        start = before = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES - size, "right")))
            held.append(batch.slice(start, stop - start))
            size, start, before = size + int(ends[stop - 1]) - before, stop, int(ends[stop - 1])
            if size >= PART_BYTES or start < len(ends):
                yield part()
                number, held, size = number + 1, [], 0
    if held:
        yield part()


def unpacked(batches: Iterator[pa.RecordBatch], edge: int) -> Iterator[tuple[int, pa.ChunkedArray, np.ndarray, np.ndarray]]:
    """Each part's number and ids, the length of each document, and all tokens with edges around each document."""
    for batch in batches:
        for part, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
            table = pa.ipc.open_stream(rows.as_buffer()).read_all()
            texts = [np.frombuffer(x, np.min_scalar_type(edge)) for x in table["tokens"].to_pylist()]
            sizes, tokens = np.array([len(x) for x in texts]), [np.full(REACH, edge)]
            for text in texts:
                tokens += [text, tokens[0]]
            yield part, table["doc_id"], sizes, np.concatenate(tokens).astype(np.int64)


def _steps(tokens: np.ndarray, size: int = STEP_TOKENS) -> Iterator[np.ndarray]:
    """Runs of ``size`` tokens with ``REACH`` more on each side."""
    for start in range(0, len(tokens) - 2 * REACH, size):
        yield tokens[start:start + size + 2 * REACH]


def count_tokens(parts: DataFrame, size: int) -> np.ndarray:
    """How often each token occurs in all documents."""

    def count(batches):
        total = np.zeros(size + 1, np.int64)
        for *_, tokens in unpacked(batches, size):
            total += np.bincount(tokens, minlength=size + 1)
        found = np.flatnonzero(total[:size])
        yield pa.RecordBatch.from_pydict({"token": found, "n": total[found]})

    rows = parts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


#: What a part changed in one range of the network's rows: which rows, how often it saw them, and their weights.
CHANGES = "part long, range int, rows binary, seen binary, weights binary"
_CHANGES = pa.schema([("part", pa.int64()), ("range", pa.int32()), ("rows", pa.binary()), ("seen", pa.binary()), ("weights", pa.binary())])


def _changes(part: int, at: int, rows: np.ndarray, seen: np.ndarray, weights: np.ndarray) -> dict:
    return {"part": part, "range": at, "rows": rows.astype(np.uint16).tobytes(), "seen": seen.astype(np.float64).tobytes(),
            "weights": weights.astype(np.float16).tobytes()}


def _read_changes(change: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(change["rows"], np.uint16), np.frombuffer(change["seen"]),
            np.frombuffer(change["weights"], np.float16).reshape(-1, WIDTH))


def _merged(changes: pa.Table) -> pa.Table:
    """The mean of each row of weights over the parts that changed it, by how often each part saw it."""
    total, seen = np.zeros((RANGE_ROWS, WIDTH)), np.zeros(RANGE_ROWS)
    for batch in changes.to_batches(max_chunksize=1):
        rows, times, weights = _read_changes(batch.to_pylist()[0])
        total[rows] += times[:, None] * weights
        seen[rows] += times
    rows = np.flatnonzero(seen)
    return pa.Table.from_pylist([_changes(changes["part"][0].as_py(), changes["range"][0].as_py(), rows, seen[rows],
                                          total[rows] / seen[rows, None])],
                                _CHANGES)


def train(parts: DataFrame, tree: Tree, turns: int = 1) -> np.ndarray:
    """The weights of a network that has learnt all tokens of all parts, ``turns`` times over.

    A first turn over a tenth of the parts gives all of them a common start. The changes of many
    parts are merged in levels, so no task receives more than about ``MERGED_PARTS`` of them.
    """
    values = Network(tree).values
    first = parts.agg(F.min("part")).first()[0]
    for turn in (parts.where((F.col("part") == first) | (F.pmod(F.xxhash64("part"), F.lit(10)) == 0)), parts):
        sent = parts.sparkSession.sparkContext.broadcast((tree, values))

        def learn(batches, sent=sent):
            tree, values = sent.value
            for part, _, _, tokens in unpacked(batches, len(tree.depth)):
                net, runs = Network(tree, values.copy()), list(_steps(tokens))
                draw = np.random.default_rng(part)
                for _ in range(turns):
                    for i in draw.permutation(len(runs)):
                        net.learn(runs[i])
                for at in range(0, len(values), RANGE_ROWS):
                    rows = np.flatnonzero(net.seen[at:at + RANGE_ROWS])
                    if len(rows):
                        yield pa.RecordBatch.from_pylist([_changes(part, at // RANGE_ROWS, rows, net.seen[at + rows], net.values[at + rows])],
                                                         _CHANGES)

        changes, n = turn.mapInArrow(learn, CHANGES), turn.count()
        while n > 1:
            n = math.ceil(n / MERGED_PARTS)
            changes = (changes.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(n)))
                       .groupBy("range", "part").applyInArrow(_merged, CHANGES))
        values = values.copy()
        for change in changes.collect():  # one for each range of the network's rows
            rows, _, weights = _read_changes(change.asDict())
            values[change.range * RANGE_ROWS + rows.astype(np.int64)] = weights
    return values


def score_documents(docs: DataFrame, tokenizer_path: str, steps: int = STEPS) -> DataFrame:
    """Train on all of ``docs`` and return ``doc_id, n_tokens, log_likelihood, per_token`` for each.

    ``log_likelihood`` is the sum over the tokens and ``per_token`` its mean. NULL and empty texts
    have 0 tokens, the sum 0 and no mean. Repeated documents stay repeated.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    folder = f"{new_run_dir(spark, 'likelihood')}/parts"
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .mapInArrow(lambda batches: _packed(_encoded(batches, tokenizer_path)), "part long, rows binary")
     .write.option("compression", "none").parquet(folder))
    parts = spark.read.parquet(folder)
    counts = count_tokens(parts, len(spelling_order(tokenizer_path)))
    tree, turns = Tree(counts), min(steps, math.ceil(steps * STEP_TOKENS / max(counts.sum(), 1)))
    sent = spark.sparkContext.broadcast((tree, train(parts, tree, turns)))

    def score(batches):
        net = Network(*sent.value)
        for _, ids, sizes, tokens in unpacked(batches, net.edge):
            logs = np.concatenate([[0.0], *map(net.log_chances, _steps(tokens, SCORED_TOKENS))]).cumsum(dtype=np.float64)
            ends = np.cumsum(sizes + REACH)
            starts = ends - sizes - REACH
            yield from pa.table({"doc_id": ids, "n_tokens": sizes, "log_likelihood": logs[starts + sizes] - logs[starts]}).to_batches()

    return (parts.mapInArrow(score, f"doc_id {id_type}, n_tokens long, log_likelihood double")
            .withColumn("per_token", F.expr("try_divide(log_likelihood, n_tokens)")))
