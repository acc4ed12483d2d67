"""Preparation of a training corpus: from the raw ``documents`` table to shuffled shards.

Each stage takes all documents that the one before it kept. Stages write their
result before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpool.llm import queries
from docpool.llm.decontamination import find_benchmark_text
from docpool.llm.labels import labelled_sample
from docpool.llm.near_duplicates import near_duplicate_components
from docpool.llm.rows import stored, unused
from docpool.llm.sharding import shard_rows
from docpool.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject.

    Documents without text stay. Repeated rows get one verdict. Without labelled
    documents of both kinds nothing is rejected.
    """
    labels = queries.table(spark, data_dir, "labels")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic"))
    score = unused(docs, "_toxicity")
    scored = score_toxicity(docs, model, out=score)
    return scored.where(F.col(score) < queries.TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Texts are compared by runs of five words. A document without an id takes
    part, but any document with an id is preferred to it. Of rows with equal ids,
    or without an id and with equal texts, the one whose JSON form is smallest
    stays. Documents without words are no copies of each other.
    """
    key = unused(docs, "_key")
    # Keys made from texts lie above all usual ids, so they lose when the smallest one is chosen.
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), made))
    groups = near_duplicate_components(keyed, key)
    # Stored tables have a known size, so Spark can tell whether to broadcast them.
    copies = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "copies")
    repeated = stored(
        keyed.groupBy(key).count().where("count > 1").select(key).join(copies, key, "left_anti"), "repeated-ids")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    chosen = keyed.join(repeated, key, "left_semi").groupBy(key).agg(F.min_by(row, F.to_json(row)).alias(key + "row"))
    single = keyed.join(copies.unionByName(repeated), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    return single.unionByName(chosen.select(f"{key}row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of which less than a twentieth is benchmark text.

    Documents without words stay, and so does everything if the benchmark is empty.
    """
    found = find_benchmark_text(docs, queries.table(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and kinds reach their target weights.

    A null source or language is a value of its own.
    """
    return queries.mix(docs).where("kept").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, repeated rows included, with their shard and their slot in it."""
    return shard_rows(docs, ["doc_id", "text"], queries.N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
