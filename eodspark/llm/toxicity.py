"""Toxicity by class-conditional Kneser-Ney models.

One letter model is learnt from toxic texts and one from ordinary texts. A
word's evidence is the difference of its log-likelihoods under the two; a
text is judged by the mean over all its words and over its strongest ones.
Letters let inflected and compounded forms of rare expressions share counts,
and both models back off to one distribution that they share.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.llm.columns import kept_rows
from eodspark.llm.worker_words import remembered
from eodspark.session import shared_dir

ORDER = 5
#: The models are fitted on at most about this many labelled texts of each class.
MAX_TEXTS = 10_000
#: Strongest words that count beside the whole text.
STRONGEST = 3
DISCOUNT = 0.75
#: Letters' worth of the shared distribution in each class: evidence needs more counts than this.
SHARED_WEIGHT = 20.0
MAX_CACHED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")
_START, _END = "\x02", "\x03"


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall(text.lower())


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words with their marks in one array; the places that a model predicts."""
    joined = "".join([_START * (ORDER - 1) + word + _END for word in words])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    return points, np.flatnonzero(points != ord(_START))


def _codes(grams: np.ndarray) -> np.ndarray:
    """One number for each row of code points."""
    codes = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        codes = (codes ^ column) * np.uint64(0x100000001B3F) + (codes >> np.uint64(29))
    return codes


@dataclass
class Lookup:
    """Values by code; the default where a code is unknown."""

    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, values: np.ndarray, default: float) -> Lookup:
        order = np.argsort(codes)
        last = np.full((1, values.shape[1]), default)
        return cls(codes[order], np.concatenate([values[order], last]).astype(np.float32))

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(place, len(self.codes) - 1)] == codes
        return self.values[np.where(known, place, len(self.codes))]


@dataclass
class LetterModels:
    """Discounted shares by gram and backoff weights by context.

    ``shared`` has a pair for each order from 1, ``by_class`` one for the longest, with a
    column for each class (ordinary, toxic).
    """

    shared: list[tuple[Lookup, Lookup]]
    by_class: tuple[Lookup, Lookup]
    letters: dict[int, float]
    unseen: float
    slope: np.ndarray | None = None

    def evidence(self, words: list[str]) -> np.ndarray:
        """Per word, the log-likelihood under the toxic model less that under the ordinary one."""
        points, at = _letters(words)
        known, place = np.unique(points[at], return_inverse=True)
        chance = np.array([self.letters.get(int(p), self.unseen) for p in known])[place, None]
        for n, (share, weight) in enumerate(self.shared, 1):
            grams = points[at[:, None] + np.arange(1 - n, 1)]
            gram, context = _codes(grams), _codes(grams[:, :-1])
            chance = share[gram] + weight[context] * chance
        share, weight = self.by_class
        both = np.log(share[gram] + weight[context] * chance)
        ends = np.flatnonzero(points[at] == ord(_END))
        return np.diff(np.cumsum(both[:, 1] - both[:, 0])[ends], prepend=0.0)


def _discounted(table: np.ndarray, counts: np.ndarray, prior: float) -> tuple[Lookup, Lookup]:
    """Shares of the last letter after its context, and what is left of each context for backoff."""
    context, place = np.unique(_codes(table[:, :-1]), return_inverse=True)
    total = np.stack([np.bincount(place, c, len(context)) for c in counts.T], axis=1) + prior
    kinds = np.stack([np.bincount(place, c > 0, len(context)) for c in counts.T], axis=1)
    total = np.maximum(total, 1e-9)
    left = np.where(total > 1e-9, (DISCOUNT * kinds + prior) / total, 1)
    return (Lookup.of(_codes(table), np.maximum(counts - DISCOUNT, 0) / total[place], 0.0),
            Lookup.of(context, left, 1.0))


def fit_letters(grams: list[str], counts: np.ndarray) -> LetterModels:
    """Kneser-Ney models from the longest grams and their counts (ordinary, toxic)."""
    table = np.frombuffer("".join(grams).encode("utf-32-le"), "<u4").astype(np.uint64).reshape(-1, ORDER)
    by_class = _discounted(table, counts.astype(np.float64), SHARED_WEIGHT)
    pooled, shared = counts.sum(axis=1, dtype=np.float64), []
    for n in range(ORDER, 0, -1):
        shared.insert(0, _discounted(table, pooled[:, None], 0.0))
        if n > 1:
            # A shorter gram counts the different letters that precede it.
            _, first, kinds = np.unique(_codes(table[:, 1:]), return_index=True, return_counts=True)
            table, pooled = table[first, 1:], kinds.astype(np.float64)
    size = pooled.sum() + 0.5 * (len(pooled) + 1)
    letters = dict(zip(table[:, 0].astype(int).tolist(), ((pooled + 0.5) / size).tolist()))
    return LetterModels(shared, by_class, letters, 0.5 / size)


def text_features(models: LetterModels, name: str, texts: list[str]) -> np.ndarray:
    """Mean evidence of all words, of the strongest one and of the three strongest; zeros without words."""
    out = np.zeros((len(texts), 3))
    for first in range(0, len(texts), 100):  # the words of a few texts at a time take little memory
        evidence = remembered(name, MAX_CACHED_WORDS)
        split = [words_of(text) for text in texts[first:first + 100]]
        new = list(set().union(*split).difference(evidence))
        for i in range(0, len(new), 4_000):
            evidence.update(zip(new[i:i + 4_000], models.evidence(new[i:i + 4_000]).tolist()))
        for i, words in enumerate(split, first):
            if words:
                found = np.fromiter(map(evidence.__getitem__, words), np.float64, len(words))
                top = np.sort(np.partition(np.append(found, [0.0] * STRONGEST), -STRONGEST)[-STRONGEST:])
                out[i] = found.mean(), top[-1], top.mean()
    return out


def fit_slope(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of weighted rows with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0, *[1e-2] * features.shape[1]])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty + 1e-9 * np.eye(len(w)),
                               x.T @ (weight * (toxic - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(slope: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope[0] + features @ slope[1:], -30, 30)))


def _gram_counts(frames):
    """Counts of the longest letter grams, by class, of the words in ``text``."""
    words: tuple[Counter, Counter] = (Counter(), Counter())
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words[int(toxic)].update(words_of(text))
    grams: tuple[Counter, Counter] = (Counter(), Counter())
    for seen, of_words in zip(grams, words):
        for word, n in of_words.items():
            marked = _START * (ORDER - 1) + word + _END
            for i in range(len(marked) - ORDER + 1):
                seen[marked[i:i + ORDER]] += n
    if keys := list(grams[0].keys() | grams[1].keys()):
        yield pd.DataFrame({"gram": keys, "ordinary": [grams[0][k] for k in keys], "toxic": [grams[1][k] for k in keys]})


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_texts: int = MAX_TEXTS) -> LetterModels | None:
    """Learn from the labelled documents that are ``usable`` for training; None without both classes.

    At most about ``max_texts`` texts of each class are taken, chosen by a hash, so the models
    stay small enough for every executor. A quarter of them only calibrates the probability.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shared_dir(docs.sparkSession)
    known = docs.where(usable).select("doc_id").join(marked, "doc_id").distinct().checkpoint()
    sizes = dict(known.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return None
    share = F.when(F.col("toxic") == 1, max_texts / sizes[1]).otherwise(max_texts / sizes[0])
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000 < share)
    # About 2 * max_texts ids at most, whatever the size of the corpus.
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4)) == 0
    grams = (rows.where(~aside).select("text", "toxic")
             .mapInPandas(_gram_counts, "gram string, ordinary long, toxic long")
             .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas())
    if grams.empty:
        return None
    models = fit_letters(grams["gram"].tolist(), grams[["ordinary", "toxic"]].to_numpy())
    name, sent = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(models)

    def measure(frames):
        for frame in frames:
            found = text_features(sent.value, name, frame["text"].tolist())
            yield pd.DataFrame(found, columns=["all", "top", "tops"]).assign(toxic=frame["toxic"].to_numpy())

    held = (rows.where(aside).select("text", "toxic")
            .mapInPandas(measure, "all double, top double, tops double, toxic int").toPandas())
    if held["toxic"].nunique() < 2:  # too few labels to set some aside
        held = (rows.select("text", "toxic")
                .mapInPandas(measure, "all double, top double, tops double, toxic int").toPandas())
    # Each text stands for all that its class had before the draw, so the share of toxic texts stays true.
    toxic = held["toxic"].to_numpy()
    weight = np.maximum(1, np.array([sizes[0], sizes[1]]) / max_texts)[toxic]
    models.slope = fit_slope(held[["all", "top", "tops"]].to_numpy(), toxic, weight)
    return models


def score(docs: DataFrame, models: LetterModels | None) -> DataFrame:
    """``docs`` with ``toxicity``, the probability of being toxic by the text alone.

    NULL, empty and wordless texts get the probability of a text without evidence; without
    models every text gets 0. An input column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    if models is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    name, sent = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(probability(sent.value.slope, text_features(sent.value, name, texts.tolist())))

    return docs.withColumn("toxicity", toxicity(F.coalesce("text", F.lit(""))))


def training_part(id_col: str = "doc_id") -> Column:
    """True for the four fifths of all ids that may train; the rest is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5, F.lit(0)) != 0


def drop_toxic(docs: DataFrame, all_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are less likely toxic than not, by models learnt on ``all_docs``; columns unchanged."""
    models = fit(all_docs, labels, training_part())
    return kept_rows(docs, ["text"], lambda rows: score(rows, models).where("toxicity < 0.5"))
