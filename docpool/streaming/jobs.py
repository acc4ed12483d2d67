"""Streaming jobs over Parquet sources.

Every job applies the batch operator to each micro-batch inside
``foreachBatch`` and writes the batch's output to its own folder,
``<output>/batch=b<query id>-<epoch>``, in overwrite mode. The query id is
stored in the checkpoint. After a stop, Structured Streaming replays the last
uncommitted epoch under the same ids, which rewrites the same folder, so no
row is lost or repeated. A stream with a new checkpoint has a new id and adds
to what is there. Stateful jobs keep
their state in Spark's state store under the checkpoint location, or write
per-batch partial aggregates that readers combine.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docpool.functions.arrays import with_value_counts
from docpool.functions.time import utc_day
from docpool.operators import pooling as P
from docpool.operators import preprocess as PP
from docpool.operators import terms as TM
from docpool.operators.versions import VersionedTable
from docpool.runtime import read_if_present
from docpool.sources import json_dump as J


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _query_id(batch: DataFrame) -> str:
    """Id of the stream that ``batch`` belongs to; it outlives restarts from the same checkpoint."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("not called from a running stream")
    return found


def _batch_folder(path: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/batch=b{batch_id}"


def run_per_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, str], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
):
    """Start ``fn(batch_df, batch_id)`` for every micro-batch; wait for the input to drain."""

    def body(batch: DataFrame, epoch_id: int) -> None:
        fn(batch, f"{_query_id(batch)}-{epoch_id}")

    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint).queryName(name)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def append_per_batch(transform: Callable[[DataFrame], DataFrame], output: str) -> Callable[[DataFrame, str], None]:
    """A body for :func:`run_per_batch` that writes ``transform(batch)`` to the batch's own folder."""

    def body(batch: DataFrame, batch_id: str) -> None:
        transform(batch).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return body


def read_output(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All rows appended by a per-batch stream (without the batch column)."""
    return read_if_present(spark, output, schema).select(*[f.name for f in schema.fields])


# --- stateless streams ----------------------------------------------------


def stream_preprocess(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append ``(ad_id, tokens, words)`` for every arriving ad."""

    def clean(batch: DataFrame) -> DataFrame:
        return PP.preprocess(batch, remove_stop_words=True).select("ad_id", "tokens", "words")

    run_per_batch(stream, append_per_batch(clean, output), checkpoint, "stream_preprocess")


def stream_term_counts_hashed(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append per-bucket counts of every arriving ad; hashing needs no fitted state."""
    run_per_batch(
        stream,
        append_per_batch(lambda b: TM.term_counts_hashed(PP.scoring_words(b)), output),
        checkpoint,
        "stream_term_counts_hashed",
    )


def stream_embed_mean(stream: DataFrame, dictionary: P.Dictionary, output: str, checkpoint: str) -> None:
    """Append the dictionary-mean vector of every arriving ad; the dictionary is read once."""
    run_per_batch(
        stream,
        append_per_batch(lambda b: P.embed_mean(PP.scoring_words(b), dictionary), output),
        checkpoint,
        "stream_embed_mean",
    )


def stream_embed_with_weights(stream: DataFrame, dictionary: P.Dictionary, output: str, checkpoint: str) -> None:
    """Append the weight-pooled vector of every arriving weighted ad."""
    run_per_batch(
        stream,
        append_per_batch(lambda b: P.embed_with_weights(b, dictionary), output),
        checkpoint,
        "stream_embed_with_weights",
    )


def stream_tfidf_hashed_fixed_idf(stream: DataFrame, idf: TM.HashedIdf, output: str, checkpoint: str) -> None:
    """Append hashed TF-IDF of arriving tokenized ads with an IDF fitted once, before the stream."""
    run_per_batch(
        stream,
        append_per_batch(lambda b: TM.tfidf_hashed(b.select("ad_id", "words"), idf, keep_words=False), output),
        checkpoint,
        "stream_tfidf_hashed_fixed_idf",
    )


def stream_embed_vocab(stream: DataFrame, dictionary: P.Dictionary, vocab: TM.Vocabulary, output: str, checkpoint: str) -> None:
    """Append vectors of arriving dump lines, weighted by a vocabulary that the stream never changes.

    Take ``vocab`` from :func:`docpool.sources.models.frozen_vocabulary`, so that
    a stream that is started again keeps the terms and weights it began with.
    """
    def embed(batch: DataFrame) -> DataFrame:
        return P.embed_tfidf_vocab(PP.scoring_words(J.read_json_corpus(batch)), dictionary, vocab)

    run_per_batch(stream, append_per_batch(embed, output), checkpoint, "stream_embed_vocab")


def stream_convert_json_corpus(stream: DataFrame, corpus: str, quarantine: str, checkpoint: str) -> None:
    """Append parsed ``(ad_id, body)`` rows to the corpus and bad lines to the quarantine."""

    def body(batch: DataFrame, batch_id: str) -> None:
        batch = batch.persist()
        J.read_json_corpus(batch).write.mode("overwrite").parquet(_batch_folder(corpus, batch_id))
        J.bad_json_lines(batch).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        batch.unpersist()

    run_per_batch(stream, body, checkpoint, "stream_convert_json_corpus")


# --- stateful streams -----------------------------------------------------


def stream_term_totals(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep running ``(term, total, df)`` in the state store; each epoch writes its updated terms.

    Readers take, per term and query, the row of the latest epoch and add up the
    queries, each of which counted its own input (:func:`read_term_totals`).
    """
    words = PP.scoring_words(stream)
    counted = with_value_counts(words, "words", "_tc", "term")
    totals = (
        counted.select(F.inline_outer("_tc"))
        .where(F.col("count").isNotNull())
        .groupBy("term")
        .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    )

    def body(batch: DataFrame, epoch_id: int) -> None:
        query = _query_id(batch)
        marked = batch.select("*", F.lit(query).alias("query"), F.lit(epoch_id).cast("bigint").alias("epoch"))
        marked.write.mode("overwrite").parquet(_batch_folder(output, f"{query}-{epoch_id}"))

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(body)
        .option("checkpointLocation", checkpoint)
        .queryName("stream_term_totals")
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def read_term_totals(spark: SparkSession, output: str) -> DataFrame:
    latest = spark.read.parquet(output).groupBy("query", "term").agg(
        F.max_by("total", "epoch").alias("total"), F.max_by("df", "epoch").alias("df")
    )
    return latest.groupBy("term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))


def stream_daily_posting_counts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Write, per epoch, the batch's ``(day, ad_id, advertiser_id, n)`` partial counts.

    Late rows simply land in a later epoch; :func:`read_daily_posting_counts`
    combines all epochs, so earlier days are updated without keeping state
    for every day in the stream.
    """

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_day(F.col("posted_at")).alias("day"), "ad_id", "advertiser_id").agg(
            F.count(F.lit(1)).alias("n")
        )

    run_per_batch(stream, append_per_batch(partial, output), checkpoint, "stream_daily_posting_counts")


def read_daily_posting_counts(spark: SparkSession, output: str) -> DataFrame:
    parts = spark.read.parquet(output)
    return parts.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_distinct("ad_id").alias("n_ads"),
        F.count_distinct("advertiser_id").alias("n_advertisers"),
    )


def stream_upsert_ad_embeddings(stream: DataFrame, table: VersionedTable, dictionary: P.Dictionary, checkpoint: str) -> None:
    """Merge every micro-batch into the keyed embeddings table; older crawls never win."""

    def body(batch: DataFrame, batch_id: str) -> None:
        merge_ad_embeddings(table, batch, dictionary, batch_id)

    run_per_batch(stream, body, checkpoint, "stream_upsert_ad_embeddings")


def merge_ad_embeddings(table: VersionedTable, batch: DataFrame, dictionary: P.Dictionary, batch_id) -> None:
    """Embed only the batch rows that are newer than the stored crawl of their ad, and store them."""
    newer = table.newer_rows(batch.select("ad_id", "crawled_at", "body"), batch_id)
    words = PP.scoring_words(newer, "ad_id", "body", keep=("crawled_at",))
    table.write_batch(P.embed_mean(words, dictionary, "ad_id", "words", carry=("crawled_at",)), batch_id)
