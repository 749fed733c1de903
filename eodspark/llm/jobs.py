"""The text operators over a folder of tables, each with its production settings.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns a row for each input row
(packing: for each piece). The folder of tokenizer files is named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm import (decontamination, html_text, licenses, packing, pseudo_likelihood, quality, sharding,
                          simhash, token_alignment, token_counts, token_files, toxicity, vector_codes)
from eodspark.session import new_run_dir
from eodspark.tables import read_table

SHARDS = 16
MAX_TOKENS = 512


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksum(data: Column) -> Column:
    return F.crc32(data).cast("long")


def pseudo_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's tokens are predicted from both sides."""
    return pseudo_likelihood.score_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and texts in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, tokenizer_path())
    found = token_files.read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        _checksum(F.col("ids")).alias("ids_crc32"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.contaminated_words(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        _checksum(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return (sharding.assign_shards(rows, "doc_id", SHARDS)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels of the ids that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    models = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), toxicity.training_part())
    return toxicity.score(docs, models).select(
        "doc_id", (~toxicity.training_part()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether the fixed and the adaptive rules keep it."""
    return (quality.judge(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "counts.*", "base_failed", "kept"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens in a byte-level and a sentence-piece vocabulary correspond."""
    return token_alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_path(),
                                            tokenizer_path("piece_bpe_32k.model"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document and whether they exceed one context."""
    return (token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with what the code loses."""
    found = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")
