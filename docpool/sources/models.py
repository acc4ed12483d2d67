"""Fitted tables kept in a folder, for jobs that only use them.

A version is written to a folder of its own and then published by adding one row
to the list of versions. Readers look at that list alone, so a fit that stops half-way
is never seen, a version never changes, and a job that has begun with one can go on
while a newer one is published.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from docpool.operators.pooling import Dictionary, load_dictionary
from docpool.operators.terms import Vocabulary
from docpool.runtime import read_if_present

_VERSIONS = "version string, published_at bigint, info map<string,bigint>"


def publish(table: DataFrame, folder: str, info: dict[str, int]) -> str:
    """Store ``table`` as a new version of the model in ``folder`` and return the version's name."""
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{folder}/version={version}")
    row = spark.createDataFrame([(version, time.time_ns() // 1000, info)], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return version


def published(spark: SparkSession, folder: str, first: bool = False) -> tuple[DataFrame, dict[str, int]] | None:
    """The newest (or first) published table of ``folder`` with its figures; None if there is none."""
    versions = read_if_present(spark, f"{folder}/versions", _parse_datatype_string(_VERSIONS))
    order = F.asc if first else F.desc
    found = versions.orderBy(order("published_at"), "version").first()
    return found and (spark.read.parquet(f"{folder}/version={found.version}"), found["info"])


def save_word_vectors(vectors: DataFrame, folder: str) -> None:
    """Publish trained word vectors ``(word, vector)``; missing or unequal vectors are an error."""
    checked = load_dictionary(vectors)
    publish(checked.table, folder, {"dim": checked.dim, "size_bytes": checked.size_bytes})


def load_word_vectors(spark: SparkSession, folder: str) -> Dictionary:
    """The newest word vectors saved in ``folder``."""
    found = published(spark, folder)
    if found is None:
        raise FileNotFoundError(f"no word vectors have been saved in {folder}")
    table, info = found
    return Dictionary(table, info["dim"], info["size_bytes"])


def frozen_vocabulary(spark: SparkSession, folder: str, fit) -> Vocabulary:
    """The vocabulary that was saved first in ``folder``; if there is none yet, that of ``fit()``.

    A job that is started again, even over a changed corpus, goes on with the
    terms and weights it began with.
    """
    found = published(spark, folder, first=True)
    if found is None:
        fitted = fit()
        publish(fitted.table, folder, {"n_docs": fitted.n_docs, "size_bytes": fitted.size_bytes})
        found = published(spark, folder, first=True)
    table, info = found
    return Vocabulary(table, info["n_docs"], info["size_bytes"])
