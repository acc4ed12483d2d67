"""The operators over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``embeddings``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpool.llm.decontamination import find_benchmark_text
from docpool.llm.labels import held_out, labelled_sample
from docpool.llm.mixing import mix_to_targets, text_kind
from docpool.llm.near_duplicates import near_duplicate_components
from docpool.llm.nearest import nearest_vectors
from docpool.llm.pseudonyms import pseudonymize
from docpool.llm.quality import fit_quality, score_quality
from docpool.llm.repeated_bytes import remove_repeated_bytes
from docpool.llm.repeated_words import remove_repeated_words
from docpool.llm.sharding import shard_rows
from docpool.llm.token_alignment import score_links, token_groups
from docpool.llm.toxicity import fit_toxicity, score_toxicity
from docpool.llm.web_archive import read_archives, row_id, write_archives
from docpool.runtime import fresh_path

TOXIC_FROM = 0.7
GOOD_FROM = 0.5
N_SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic"))
    return _verdicts(score_toxicity(docs.select("doc_id", "text"), model), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(labelled_sample(docs, table(spark, data_dir, "labels"), "quality"))
    return _verdicts(score_quality(docs.select("doc_id", "text"), model), GOOD_FROM)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(docs, ["doc_id", "size", "text_crc32"], N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the byte strings that earlier documents have."""
    left = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the word sequences that earlier documents have."""
    left = remove_repeated_words(table(spark, data_dir, "documents"))
    kept = F.sha2(F.col("kept_text").cast("binary"), 256)
    return left.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def personal_data_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms.

    Pass the same secret ``key`` to link several runs; by default each run draws a new one.
    """
    return pseudonymize(table(spark, data_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(16))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, judged on runs of four words, and whether it is kept."""
    groups = near_duplicate_components(table(spark, data_dir, "documents"), shingle=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = find_benchmark_text(table(spark, data_dir, "documents").select("doc_id", "text"),
                                table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.col("items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under the target mix of sources, languages and kinds, and its draw."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    mixed = mix(docs)
    return mixed.select("doc_id", "source", "lang", "keep_probability", "kept")


def mix(docs: DataFrame) -> DataFrame:
    """Keep probabilities and draws for the three marginals of the corpus."""
    dims = {"source": F.col("source"), "lang": F.col("lang"), "kind": text_kind(F.col("text"))}
    return mix_to_targets(docs, "text", "doc_id", dims)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as it comes back from the archives it was written to, equal payloads stored once."""
    pages = table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, fresh_path(spark, "web-archives")), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(row_id(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", row_id(F.col("refers_to")).cast(kind).alias("refers_to"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document.

    ``tokenizers`` is the folder of their files, by default that of ``TOKENIZER_DIR``.
    """
    docs = table(spark, data_dir, "documents")
    scored = score_links(token_groups(docs, tokenizers or os.environ["TOKENIZER_DIR"], digest=True))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))
