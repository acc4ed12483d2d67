"""Parquet ad corpora and result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docpool.runtime import spread_small_scan


def select_corpus(df: DataFrame, id_col: str = "ad_id", text_col: str = "body") -> DataFrame:
    """Project the id and text columns; a column the table lacks is an error."""
    missing = [c for c in (id_col, text_col) if c not in df.columns]
    if missing:
        raise ValueError(f"corpus has no column(s) {missing}; columns are {df.columns}")
    return df.select(id_col, text_col)


def read_parquet_corpus(
    spark: SparkSession, path: str, id_col: str = "ad_id", text_col: str = "body"
) -> DataFrame:
    """Scan a Parquet corpus, reading only the id and text columns."""
    return spread_small_scan(select_corpus(spark.read.parquet(path), id_col, text_col))


def write_result(df: DataFrame, path: str | None) -> DataFrame:
    """Replace the folder at ``path`` with ``df`` and return the rows as read back.

    Without a path nothing is written and ``df`` is returned as it is.
    """
    if path is None:
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def require_new_column(df: DataFrame, name: str) -> None:
    """Reject an output column name that already exists in the input."""
    if name in df.columns:
        raise ValueError(f"output column {name!r} already exists in the input")
