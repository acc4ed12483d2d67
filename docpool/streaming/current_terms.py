"""Document frequencies of current ads, kept up to date while ads are crawled and posted again.

Each batch stores the terms of the ads that it brings up to date, and by how much
each term's frequency changes: up for the new version, down for the one it
replaces. Frequencies are the sums of these changes. A batch that is repeated after
a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampType

from docpool.operators.counts import smoothed_idf
from docpool.operators.preprocess import scoring_words
from docpool.operators.versions import VersionedTable
from docpool.streaming.jobs import append_per_batch, read_output, run_per_batch

VERSIONS = StructType().add("ad_id", LongType()).add("crawled_at", TimestampType()).add("terms", ArrayType(StringType()))
# The row without a term says how many ads are new.
CHANGES = StructType().add("term", StringType()).add("change", LongType())


def _terms(versions: DataFrame, sign: int) -> DataFrame:
    terms = F.concat(F.array(F.lit(None).cast("string")), "terms")
    return versions.select(F.explode(terms).alias("term"), F.lit(sign).alias("change"))


def stream_document_frequencies(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Keep the frequencies in ``folder`` current with a stream of ``(ad_id, crawled_at, body)``."""
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{folder}/versions", "ad_id", "crawled_at", VERSIONS)

    def merge(batch: DataFrame, batch_id: str) -> None:
        newer = table.newer_rows(batch.select("ad_id", "crawled_at", "body"), batch_id)
        words = scoring_words(newer, keep=("crawled_at",))
        table.write_batch(words.withColumn("terms", F.array_distinct("words")), batch_id)
        written = table.read_batch(batch_id)
        replaced = table.read(without=batch_id).join(written.select("ad_id"), "ad_id", "left_semi")

        def changes(_: DataFrame) -> DataFrame:
            both = _terms(written, 1).unionByName(_terms(replaced, -1))
            return both.groupBy("term").agg(F.sum("change").alias("change")).where("change != 0")

        append_per_batch(changes, f"{folder}/changes")(batch, batch_id)

    run_per_batch(stream, merge, checkpoint, "stream_document_frequencies")


def current_idf(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, idf)`` over the current ads; terms that only replaced versions had are gone."""
    sums = read_output(spark, f"{folder}/changes", CHANGES).groupBy("term").agg(F.sum("change").alias("df"))
    ads = sums.where("term IS NULL").first()
    return sums.where("term IS NOT NULL AND df > 0").withColumn("idf", smoothed_idf(F.col("df"), ads.df if ads else 0))
