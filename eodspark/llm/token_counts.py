"""Token counts of whole texts, by a two-tier lookup of piece lengths.

The pieces that are frequent in the corpus have their numbers of tokens in a small table that
every worker gets. Other pieces are encoded where they occur, once for each worker as long as its
memory of them lasts. No piece is shuffled: each text is counted by the task that reads it.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.llm.spaced_pieces import split_text, tokenizer
from eodspark.llm.worker_words import remembered

#: Pieces in the table of frequent ones.
FREQUENT = 50_000
#: Other pieces that a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 600_000, 64


def _most(counts: Counter, size: int) -> Counter:
    return Counter(dict(heapq.nlargest(size, counts.items(), key=lambda item: (item[1], item[0]))))


def frequent_pieces(docs: DataFrame, text_col: str = "text", size: int = FREQUENT) -> list[str]:
    """About the ``size`` most frequent pieces of all texts.

    Each task reduces its texts to a summary of its most frequent pieces. Summaries are merged in
    two steps, so one task or the driver never holds more than a few of them. They only choose
    which lengths are sent ahead; a piece that is missed costs time, not correctness.
    """

    def summary(counted: Iterable[dict[str, int]]) -> Counter:
        total = Counter()
        for counts in counted:
            total.update(counts)
            if len(total) > 8 * size:
                total = _most(total, 2 * size)
        return _most(total, size)

    def row(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"piece": [list(total)], "n": [list(total.values())]})

    def of_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield row(summary(Counter(split_text(text)) for frame in frames for text in frame["text"]))

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield row(summary(dict(zip(*counts)) for frame in frames for counts in zip(frame["piece"], frame["n"])))

    schema = "piece array<string>, n array<long>"
    by_task = docs.select(F.col(text_col).alias("text")).where("text is not null").mapInPandas(of_texts, schema)
    groups = math.isqrt(by_task.rdd.getNumPartitions()) or 1
    found = by_task.repartition(groups).mapInPandas(merged, schema)
    return list(summary(dict(zip(r.piece, r.n)) for r in found.toLocalIterator()))


class PieceLengths(dict):
    """Numbers of tokens by piece: the frequent ones here, the others in what this worker remembers."""

    def __init__(self, frequent: dict[str, int], path: str):
        super().__init__(frequent)
        self.tokenizer, self.name, self.others = tokenizer(path), uuid.uuid4().hex, {}

    def __missing__(self, piece: str) -> int:
        return self.others[piece]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        whole = [i for i, text in enumerate(texts) if not self.tokenizer.by_piece or self.tokenizer.whole.search(text)]
        split = [split_text(text) for text in texts]
        for i in whole:
            split[i] = [""]
        self.others = remembered(self.name, REMEMBERED)
        new = list(set().union(*(pieces[1:] for pieces in split)).difference(self).difference(self.others))
        lengths = dict(zip(new, map(len, self.tokenizer.encode_later(new))))
        long = {piece: n for piece, n in lengths.items() if len(piece) > REMEMBERED_CHARS}
        self.others.update(lengths)
        first = self.tokenizer.encode([pieces[0] for pieces in split])
        counts = [len(head) + sum(map(self.__getitem__, pieces[1:])) for head, pieces in zip(first, split)]
        for piece in long:
            del self.others[piece]
        for i, ids in zip(whole, self.tokenizer.encode([texts[i] for i in whole])):
            counts[i] = len(ids)
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = FREQUENT) -> DataFrame:
    """One row for each document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Tokens are counted as the library of the file (``.json``: tokenizers, ``.model``: sentencepiece)
    gives them, without tokens that it would add at the ends. NULL and empty texts have none.
    Repeated rows stay repeated; other columns play no part.
    """
    pieces, encoder = frequent_pieces(docs, text_col, frequent), tokenizer(tokenizer_path)
    table = dict(zip(pieces, map(len, encoder.encode_later(pieces))))
    sent = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = PieceLengths(sent.value, tokenizer_path)
        for texts in batches:
            texts, counts = texts.tolist(), []
            for i in range(0, len(texts), 500):
                counts += lengths.count(texts[i:i + 500])
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
