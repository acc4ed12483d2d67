"""Current versions of re-crawled ads, and a keyed table kept current by merging batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docpool.runtime import read_if_present


def latest_by_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``; all columns unchanged.

    An aggregation with ``max_by``, so partial aggregation combines copies and
    older versions on the map side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def latest_ad_versions(posts: DataFrame) -> DataFrame:
    """The current version of each ad: the row with the latest ``crawled_at`` per ``ad_id``."""
    return latest_by_key(posts, "ad_id", "crawled_at").select(*posts.columns)


class VersionedTable:
    """A table keyed by ``key`` that batches keep current; a later ``version`` wins.

    Each merged batch is written once, to ``<path>/batch=b<batch_id>``, with
    only the rows that beat what other batches already hold. Readers take,
    per key, the row with the greatest version. Merging the same batch again
    rewrites its own folder with the same rows, so a retried or replayed
    batch changes nothing, and the final table does not depend on how rows
    were split into batches or in which order they came. Different batches
    need different ids for as long as the table exists.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version_col: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version_col = version_col
        self.schema = schema

    def _stored(self, exclude_batch: str | None = None) -> DataFrame:
        with_batch = StructType(self.schema.fields + [StructField("batch", StringType(), True)])
        df = read_if_present(self.spark, self.path, with_batch)
        if exclude_batch is not None:
            df = df.where(F.col("batch") != F.lit(self._folder(exclude_batch)))
        return df

    @staticmethod
    def _folder(batch_id) -> str:
        return f"b{batch_id}"

    def read(self, without: str | None = None) -> DataFrame:
        """The current rows: one per key; ``without`` names a batch to leave out."""
        cols = [f.name for f in self.schema.fields]
        stored = self._stored(without).select(*cols)
        return latest_by_key(stored, self.key, self.version_col)

    def read_batch(self, batch_id) -> DataFrame:
        """The rows that one batch brought up to date."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={self._folder(batch_id)}")

    def newer_rows(self, batch: DataFrame, batch_id) -> DataFrame:
        """Rows of ``batch`` (latest per key) whose version beats every other batch's row."""
        latest = latest_by_key(batch, self.key, self.version_col)
        stored = (
            self._stored(exclude_batch=str(batch_id))
            .groupBy(self.key)
            .agg(F.max(self.version_col).alias("_stored"))
        )
        return latest.join(stored, self.key, "left").where(
            F.col("_stored").isNull() | (F.col(self.version_col) > F.col("_stored"))
        ).drop("_stored")

    def write_batch(self, rows: DataFrame, batch_id) -> None:
        cols = [f.name for f in self.schema.fields]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch={self._folder(batch_id)}")
