"""Document vectors with smooth inverse frequency weights, without their common direction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.operators.pooling import Dictionary, embed_mean
from docpool.operators.terms import term_totals
from docpool.runtime import cut_lineage


def smoothed_dictionary(dictionary: Dictionary, totals: DataFrame, a: float = 1e-3) -> Dictionary:
    """Every word vector times ``a / (a + p)``, with ``p`` the word's part of all words in ``(term, total)``.

    Raises ``ValueError`` if a vector holds a null or non-finite value.
    """
    if not dictionary.table.where(~V.all_finite(F.col("vector"))).isEmpty():
        raise ValueError("dictionary vectors must hold finite numbers only")
    n_words = totals.agg(F.sum("total")).first()[0] or 1
    share = F.coalesce("total", F.lit(0)) / F.lit(n_words)
    table = dictionary.table.join(totals.select(F.col("term").alias("word"), "total"), "word", "left").select(
        "word", V.scale(F.col("vector"), F.lit(a) / (F.lit(a) + share)).alias("vector"))
    return Dictionary(cut_lineage(table), dictionary.dim, dictionary.size_bytes)


def _products(dim: int):
    """The sum of ``v v^T`` over a partition, one row for each row of that matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(dim), pa.int32()), pa.array(list(total))], names=["i", "row"])

    return run


def common_direction(vectors: DataFrame, dim: int, vec_col: str = "vec") -> list[float]:
    """The unit vector ``u`` with the greatest sum of ``(u . v)^2``; only ``dim * dim`` sums reach the driver."""
    parts = vectors.select(vec_col).mapInArrow(_products(dim), "i int, row array<double>")
    sums = parts.groupBy("i").agg(*V.element_sums(F.col("row"), dim)).orderBy("i").collect()
    if not sums:
        return [1.0] + [0.0] * (dim - 1)
    return np.linalg.eigh(np.array([row[1:] for row in sums]))[1][:, -1].tolist()


def embed_smoothed(words: DataFrame, dictionary: Dictionary, a: float = 1e-3, id_col: str = "ad_id") -> DataFrame:
    """``(id, vec)`` for every row of ``(id, words)``.

    Frequent words count less: each word vector is weighted by ``a / (a + p)``, the
    sum is divided by the number of the row's words, and the direction that all
    rows share most is taken out. Rows without known words keep zeros.
    """
    smooth = smoothed_dictionary(dictionary, cut_lineage(term_totals(words)), a)
    vectors = cut_lineage(embed_mean(words, smooth, id_col))
    u = F.array(*[F.lit(x) for x in common_direction(vectors, dictionary.dim)])
    along = vectors.withColumn("_along", V.dot(F.col("vec"), u))
    return along.select(id_col, F.zip_with("vec", u, lambda x, y: x - F.col("_along") * y).alias("vec"))
