"""Quality rules whose limits follow the text of each language and source.

Fixed rules reject texts that are too short or repeat themselves. Beyond them,
a text is rejected when a measure lies far outside its group: the limits come
from quantile sketches for each language and source. Sketches merge, so a
small group borrows the limits of its language, or of all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.llm.columns import broadcast_up_to, kept_rows, let, white_space_words, windows
from eodspark.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A group with fewer texts uses the limits of the next larger one.
GROUP_TEXTS = 200
#: Quartile distances above the upper quartile that a measure may reach, and the least distance that counts.
FENCE, LEAST_SPREAD = 4.0, 0.01
BROADCAST_ROWS = 100_000
_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
MEASURES = ["punctuation", "capitals"]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more."""
    hashes = windows(words, 3, lambda i: F.xxhash64(F.slice(words, i, 3)))

    def covered(h: Column) -> Column:
        placed = let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), lambda s: F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        starts = F.transform(placed, lambda x: x["i"])
        return let(starts, lambda p: F.size(F.array_distinct(F.concat(
            p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_counts(text: Column) -> Column:
    """Struct of counts over a whole text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(white_space_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _measured(docs: DataFrame) -> DataFrame:
    text, size = F.coalesce("text", F.lit("")), F.greatest(F.length("text"), F.lit(1))
    return docs.withColumns({
        "_punctuation": (F.length(text) - F.length(F.translate(text, _PUNCTUATION, ""))) / size,
        "_capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))) / size})


def group_limits(docs: DataFrame) -> DataFrame:
    """The highest ``punctuation`` and ``capitals`` share that each ``lang`` and ``source`` allows."""
    sketches = (_measured(docs).where(F.length("text") > 0).groupBy("lang", "source")
                .agg(*(F.kll_sketch_agg_double(f"_{m}").alias(m) for m in MEASURES)).checkpoint())
    levels = {"own": ["lang", "source"], "of_lang": ["lang"], "of_all": []}
    limits = sketches.select("lang", "source")
    for level, keys in levels.items():
        merged = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

        def fence(m: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            return high + FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD))

        enough = F.kll_sketch_get_n_double(MEASURES[0]) >= (GROUP_TEXTS if keys else 1)
        merged = merged.where(enough).select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct(
            *(fence(m).alias(m) for m in MEASURES)).alias(level))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        limits = limits.join(merged, same, "left").drop(*(f"_{k}" for k in keys))
    return limits.select("lang", "source", F.coalesce(*levels).alias("limit")).select("lang", "source", "limit.*")


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed`` and ``kept``.

    The fixed rules reject texts with fewer than 50 words, or with more than half of their words
    in repeated 3-word windows. NULL and empty texts have no words and fail. NULL languages and
    sources are groups of their own; repeated rows are judged alike. Input columns named as the
    three new ones are replaced.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("counts", "base_failed", "kept")
    limits = group_limits(docs).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                       *(F.col(m).alias(f"_max_{m}") for m in MEASURES)).checkpoint()
    rows = _measured(docs).withColumn("counts", text_counts(F.col("text")))
    same = rows["lang"].eqNullSafe(F.col("_lang")) & rows["source"].eqNullSafe(F.col("_source"))
    failed = ((F.col("counts.n_words") < MIN_WORDS)
              | (F.col("counts.n_repeat_words") > MAX_REPEATED * F.col("counts.n_words")))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(f"_{m}") <= F.coalesce(f"_max_{m}", F.lit(1.0)))
    return (rows.join(broadcast_up_to(limits, BROADCAST_ROWS), same, "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & usual)
            .select(*docs.columns, "counts", "base_failed", "kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the fixed and the adaptive rules keep; columns unchanged."""
    return kept_rows(docs, ["text", "lang", "source"], lambda rows: judge(rows).where("kept"))
