"""TF, IDF and TF-IDF over any table of term counts.

The counts are the caller's: plain occurrences, occurrences that count more in a
headline, or numbers from another system. Two layouts are used:

* long, one row for each term of a document: ``(<document>, <term>, count)``;
* packed, one row for each document with ``counts array<struct<term, count>>``.

``tf`` is a count divided by the sum of its document's counts, so multiplying all
counts of a document by one number changes nothing. ``idf`` is
``ln((N + 1) / (df + 1))`` with ``df`` the documents in which the term's count is
above zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpool.operators import lookups as L
from docpool.runtime import cut_lineage


def smoothed_idf(df: Column, n_docs: Column | int) -> Column:
    """``ln((N + 1) / (df + 1))``; a term of every document has 0."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.log((n + 1) / (df + 1))


def term_share(count: Column, total: Column) -> Column:
    """A term's part of its document: its count over the sum of counts, 0 where that sum is 0."""
    return F.when(total != 0, count / total).otherwise(0.0)


def normalize_tf(counts: DataFrame, document: str, count: str = "count", out: str = "tf") -> DataFrame:
    """A long count table with ``out``: each count divided by the sum of its document's counts."""
    return counts.withColumn(out, term_share(F.col(count), F.sum(count).over(Window.partitionBy(document))))


def inverse_doc_freq(counts: DataFrame, n_docs: int, term: str = "term", count: str | None = "count") -> DataFrame:
    """``(term, df, idf)`` of a long count table in which a document names each term once.

    ``n_docs`` counts all documents, those without terms included. Entries that
    count nothing don't make a document contain a term; without a ``count`` column
    every row does.
    """
    used = counts if count is None else counts.where(F.col(count) > 0)
    return used.groupBy(term).agg(F.count(F.lit(1)).alias("df")).withColumn("idf", smoothed_idf(F.col("df"), n_docs))


@dataclass
class TermIndex:
    """Every term of a corpus with a number of its own: ``term, idx bigint, df bigint, idf double``.

    Numbers are unique but neither dense nor in any order.
    """

    table: DataFrame
    n_docs: int
    size_bytes: int


def _exploded(counted: DataFrame, counts: str) -> DataFrame:
    # An outer generator keeps Spark from computing the counts a second time for a filter below it.
    return counted.select(F.inline_outer(counts)).where(F.col("term").isNotNull())


def fit_term_index(counted: DataFrame, counts: str = "counts") -> TermIndex:
    """Number the terms of a packed count table and give each its IDF; no term is cut."""
    n_docs = counted.count()
    fitted = inverse_doc_freq(_exploded(counted, counts), n_docs)
    # The numbers must not change when a lost task is repeated, so they are given to stored rows.
    table = cut_lineage(fitted).select("term", F.monotonically_increasing_id().alias("idx"), "df", "idf")
    size = table.agg(F.sum(F.octet_length("term") + 48)).first()[0] or 0
    return TermIndex(table, n_docs, int(size))


def tfidf_of_counts(
    counted: DataFrame,
    index: TermIndex,
    key: str = "term",
    id_col: str = "ad_id",
    counts: str = "counts",
    carry: tuple[str, ...] = (),
    out: str = "tfidf",
) -> DataFrame:
    """``(id, *carry, out)``: each document's weights as ``array<struct<key, weight>>``, sorted by key.

    ``key`` is ``term`` or ``idx``. Zero weights are kept; documents without terms
    get ``[]``. Terms that the index lacks are left out, but count in the total.
    """
    kind = {"term": "string", "idx": "bigint"}[key]
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x["count"])

    def held(table: pa.Table):
        return L.column(table, "key"), L.column(table, "idx"), L.numbers(L.column(table, "idf"))

    def run(known, entries: pa.Array, totals: pa.Array) -> pa.Array:
        terms, idx, idf = known
        rows, flat = L.rows_of(entries), entries.flatten()
        found = L.numbers(L.pc.index_in(flat.field("term"), terms, skip_nulls=True), -1)
        at = np.flatnonzero(found >= 0)
        of_row = L.numbers(totals, 0.0)[rows[at]]
        share = np.where(of_row != 0, L.numbers(flat.field("count"), 0.0)[at] / np.where(of_row != 0, of_row, 1.0), 0.0)
        names = flat.field("term").take(pa.array(at)) if key == "term" else idx.take(pa.array(found[at]))
        return L.as_lists(rows[at], len(entries), **{key: names, "weight": share * idf[found[at]]})

    rows = L.look_up(
        counted.select(id_col, *carry, counts, total.alias("_total")), out, f"array<struct<{key}:{kind},weight:double>>",
        [F.col(counts), F.col("_total")], F.col(counts)["term"], index.table.select(F.col("term").alias("key"), "idx", "idf"),
        index.size_bytes, held, run)
    return rows.select(id_col, *carry, F.sort_array(out).alias(out))
