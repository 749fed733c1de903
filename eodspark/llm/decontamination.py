"""Benchmark passages in training documents, found by winnowed fingerprints.

Every run of ``span`` words is represented by the smallest hash among the
word k-grams inside it (winnowing: Schleimer, Wilkerson and Aiken, 2003).
Equal runs have equal minima, so joining the distinct minima of both sides
misses no shared run. Around the shared minima the matches are then extended:
each candidate run is compared word by word with the runs of the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.llm.columns import broadcast_up_to, kept_rows, let, plain_words, windows
from eodspark.session import shared_dir

SPAN = 13
GRAM = 5
#: Largest tables that are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def _runs(words: Column, span: int, short: list[int]) -> Column:
    """Every run of ``span`` words, or of a short length, as (start, length, print)."""

    def run(start: Column, length: int, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(length).alias("length"), value.alias("print"))

    grams = windows(words, GRAM, lambda i: F.xxhash64(F.slice(words, i, GRAM)))
    long_runs = let(grams, lambda g: windows(
        g, span - GRAM + 1, lambda i: run(i, span, F.array_min(F.slice(g, i, span - GRAM + 1)))))

    def whole(n: int) -> Column:
        return windows(words, n, lambda i: run(i, n, F.xxhash64(F.lit(n), F.slice(words, i, n))))

    return F.concat(long_runs, *map(whole, short))


def _text_of(words: Column, run: Column) -> Column:
    return F.array_join(F.slice(words, run["start"], run["length"]), " ")


def contaminated_words(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """Per document, how much of it stands in the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A run of
    ``span`` consecutive words of an item, or a whole item of fewer words, that stands in a
    document hits its words there. Returns ``doc_id, text_hash, n_words, n_hit, items``: the
    words hit, and the distinct ids of the items with hits as sorted strings. NULL and empty
    texts have no words and no hits; an item with a NULL id hits words but is not listed;
    repeated documents stay repeated, and an empty benchmark hits nothing.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    lengths = items.where((F.size("words") > 0) & (F.size("words") < span)).select(F.size("words").alias("n")).distinct()
    short = sorted(row.n for row in lengths.collect())  # at most span - 1 lengths

    item_runs = let(F.col("words"), lambda w: F.transform(
        F.filter(_runs(w, span, short), lambda r: (r["length"] == span) | (F.size(w) == r["length"])),
        lambda r: F.struct(r["length"].alias("length"), r["print"].alias("print"), _text_of(w, r).alias("run"))))
    known = (items.select("item", F.explode(item_runs).alias("r")).groupBy("r.length", "r.run", "r.print")
             .agg(F.collect_set("item").alias("items")).checkpoint())
    prints = broadcast_up_to(known.select("print").distinct(), BROADCAST_ROWS)

    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    signed = docs.select("doc_id", text_hash, let(plain_words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.array_distinct(F.transform(_runs(w, span, short), lambda r: r["print"])).alias("prints"))).alias("s"))
    signed = signed.select("doc_id", "text_hash", "s.*").checkpoint()
    shared = (signed.select("doc_id", "text_hash", F.explode("prints").alias("print")).join(prints, "print")
              .groupBy("doc_id", "text_hash").agg(F.collect_set("print").alias("shared"))
              .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}).checkpoint())

    text = docs.select("doc_id", text_hash, "text")
    same = text["doc_id"].eqNullSafe(F.col("_id")) & (text["text_hash"] == F.col("_hash"))
    doc_runs = let(plain_words(F.col("text")), lambda w: F.transform(
        F.filter(_runs(w, span, short), lambda r: F.array_contains("shared", r["print"])),
        lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), _text_of(w, r).alias("run"))))
    found = (text.join(broadcast_up_to(shared, BROADCAST_ROWS), same)
             .select("_id", "_hash", F.explode(doc_runs).alias("r")).select("_id", "_hash", "r.*")
             .join(broadcast_up_to(known.drop("print"), BROADCAST_ROWS), ["length", "run"])
             .groupBy("_id", "_hash").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("runs"),
                                          F.collect_set("items").alias("items")))
    # Runs in order of their starts: each adds the words beyond the end of those before it.
    covered = F.aggregate(
        "runs", F.struct(F.lit(1).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda seen, r: F.struct(
            F.greatest(seen["to"], r["start"] + r["length"]).alias("to"),
            (seen["n"] + F.greatest(F.lit(0), r["start"] + r["length"] - F.greatest(seen["to"], r["start"]))).alias("n")),
        lambda seen: seen["n"])
    hits = found.select("_id", "_hash", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).checkpoint()
    same = signed["doc_id"].eqNullSafe(F.col("_id")) & (signed["text_hash"] == F.col("_hash"))
    return (signed.join(broadcast_up_to(hits, BROADCAST_ROWS), same, "left")
            .select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated() -> Column:
    """At least a twentieth of the words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth stands in the benchmark; columns unchanged."""
    found = (contaminated_words(docs, benchmark).where(is_contaminated())
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct().checkpoint())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    return kept_rows(docs, ["doc_id", "text"],
                     lambda rows: rows.join(broadcast_up_to(found, BROADCAST_ROWS), same, "left_anti"))
