"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docpool.runtime import spread_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, spread over all cores when its scan is small."""
    return spread_small_scan(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
