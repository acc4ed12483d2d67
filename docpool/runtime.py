"""Session-level helpers: the shared work folder, lineage cuts and sized joins."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest lookup table, in bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Scans with fewer partitions are small: at the usual 128 MB each, less than 8 GB.
SMALL_SCAN = 64


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, so every executor can read
    them back after a restart. The setting must name storage the whole cluster
    sees; the library never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{work_dir(spark)}/docpool/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and read it back.

    Used where a plan forks or where partition order must stay fixed between
    two jobs, so recomputation on a lost executor reads the same rows.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows at ``path``, or no rows if nothing was ever written there.

    Any other problem, such as a missing permission, is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str,
    small_bytes: int | None,
    limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only when its size is known to be small.

    ``small_bytes`` is a measured or proven upper bound of the lookup table's
    size. Beyond ``limit`` (or when unknown) the join is left to a shuffle,
    where adaptive execution splits skewed keys.
    """
    if small_bytes is not None and small_bytes <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a surrogate key that tells apart rows with equal ids.

    The key numbers the rows of each partition. After a shuffle, rows arrive in
    another order each time, and a task that is repeated on a lost executor would
    give them other keys than its first run did. So each partition is first sorted
    by a hash of its rows; rows with equal hashes are equal and may change places.
    """
    hashed = [f"`{f.name}`" for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return df.sortWithinPartitions(F.xxhash64(*hashed)).withColumn(name, F.monotonically_increasing_id())


def where_computed(df: DataFrame, condition) -> DataFrame:
    """Filter on columns that earlier projections computed, without recomputing them.

    Spark pushes a filter below the projections it follows by substituting
    their column definitions, which evaluates array-heavy expressions twice
    (or, for nested definitions, multiplies the plan). A projection with a
    non-deterministic column is never pushed through, so the filter stays
    above the computed columns.
    """
    barrier = df.withColumn("_computed", F.monotonically_increasing_id())
    # The condition must use the barrier column, or column pruning removes it.
    return barrier.where(condition & (F.col("_computed") >= 0)).drop("_computed")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a small scan that has fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task,
    which then runs all the text work alone. Such a scan is redistributed
    round-robin. A scan of ``SMALL_SCAN`` partitions or more is returned
    unchanged on a cluster of any size, so no large table is shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN):
        return df.repartition(min(cores, SMALL_SCAN))
    return df
