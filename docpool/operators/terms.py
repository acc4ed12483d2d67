"""Term statistics and TF-IDF, over an exact vocabulary or over hash buckets.

Definitions, for a document ``d`` with ``n(d)`` words:

* ``C(d, i)``: occurrences of the terms with index ``i`` in ``d``;
* ``tf(d, i) = C(d, i) / sum_j C(d, j)``;
* ``idf(i) = ln((N + 1) / (df(i) + 1))`` with ``N`` all input rows (empty
  ones included) and ``df(i)`` the rows where ``C(d, i) > 0``;
* ``w(d, i) = tf(d, i) * idf(i)``, with zero weights kept and no final
  normalization.

Layout of the work:

* per-document counts are computed inside the row (sort, then runs of equal
  terms), so they need no shuffle;
* document frequencies are a ``groupBy(term)`` whose partial aggregation
  combines each partition's counts before the shuffle, so a term found in a
  third of all rows costs one row per partition;
* the IDF table is bounded (by the bucket count or the vocabulary cap) and held by
  every task, which weights the terms of whole batches of documents; no
  document is shuffled, unless many groups of rows have vocabularies of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpool.config import DEFAULT_VOCAB_SIZE
from docpool.functions.arrays import with_value_counts
from docpool.functions.hashing import DEFAULT_NUM_FEATURES, term_bucket
from docpool.operators import lookups as L
from docpool.operators.counts import inverse_doc_freq, smoothed_idf, term_share
from docpool.runtime import cut_lineage, where_computed


def _words(df: DataFrame, words_col: str) -> Column:
    return F.coalesce(F.col(words_col), F.array().cast("array<string>"))


# ---------------------------------------------------------------------------
# Corpus-wide term statistics
# ---------------------------------------------------------------------------


def term_totals(words_df: DataFrame, words_col: str = "words", by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, term, total, df)``: occurrences of each term and the rows that contain it, in each group."""
    words = words_df.select(*by, _words(words_df, words_col).alias("_w"))
    # Each row's words are followed by its distinct ones, so that one pass counts both.
    listed = words.select(*by, F.size("_w").alias("_n"), F.concat("_w", F.array_distinct("_w")).alias("_t"))
    # Outer generators keep Spark from inferring a filter that would clean the text
    # again below the generator; the null rows they add are dropped here.
    return (
        listed.select(*by, "_n", F.posexplode_outer("_t").alias("_at", "term"))
        .where(F.col("_at").isNotNull())
        .groupBy(*by, "term")
        .agg(F.count_if(F.col("_at") < F.col("_n")).alias("total"), F.count_if(F.col("_at") >= F.col("_n")).alias("df"))
    )


def index_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of ``df`` from 0 in a global order, without one task seeing them all.

    Rows are range-partitioned and sorted, the result is checkpointed so its
    partitions stay fixed, and each row's number is the row count of the
    partitions before it plus its place in its own partition.
    """
    spark = df.sparkSession
    ordered = cut_lineage(df.orderBy(*order))
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_mid"), 33).cast("int")
    )
    sizes = sorted(
        (r["_pid"], r["count"]) for r in with_id.groupBy("_pid").count().collect()
    )
    offsets, acc = [], 0
    for pid, cnt in sizes:
        offsets.append((pid, acc))
        acc += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        with_id.join(F.broadcast(off_df), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_mid", "_pid", "_off")
    )


def ranked_terms(words_df: DataFrame, words_col: str = "words") -> DataFrame:
    """``(term, total, df, position)`` for every term, by total descending, ties by term."""
    return index_in_order(
        term_totals(words_df, words_col), [F.desc("total"), F.asc("term")], "position"
    )


def commonest_terms(totals: DataFrame, cap: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``cap`` commonest terms of each group with their place from 0 in ``position``, ties by term.

    The terms are first counted by their total, which gives few rows, to find
    the total at which the cap falls. Only terms at or above it are sorted,
    all groups in one global order, so that a large group is spread over tasks.
    """
    by = list(by)
    totals = cut_lineage(totals)
    levels = totals.groupBy(*by, "total").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*by).orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    least = (
        levels.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
        .where(F.col("_above") < cap).groupBy(*by).agg(F.min("total").alias("_least"))
    )
    if not by:
        kept = totals.where(F.col("total") >= (least.first()["_least"] or 0))
        return index_in_order(kept, [F.desc("total"), F.asc("term")]).where(F.col("position") < cap)
    kept = totals.join(least, by).where(F.col("total") >= F.col("_least")).drop("_least")
    placed = index_in_order(kept, [*map(F.asc, by), F.desc("total"), F.asc("term")])
    starts = placed.groupBy(*by).agg(F.min("position").alias("_start"))
    placed = placed.join(starts, by).withColumn("position", F.col("position") - F.col("_start")).drop("_start")
    return placed.where(F.col("position") < cap)


@dataclass
class Vocabulary:
    """An exact vocabulary fitted on a corpus, or one for each group of its rows.

    ``table`` has ``term, idx int, total bigint, df bigint, idf double`` (after the
    columns that name the group) for the kept terms; ``n_docs`` is the number of rows it was fitted on and
    ``size_bytes`` the measured size used to decide on broadcasting.
    """

    table: DataFrame
    n_docs: int
    size_bytes: int


def fit_vocabulary(
    words_df: DataFrame, words_col: str = "words", vocab_size: int = DEFAULT_VOCAB_SIZE, by: tuple[str, ...] = ()
) -> Vocabulary:
    """Index terms from 0 by falling total count (ties by term), keep the first ``vocab_size``.

    With ``by``, columns without nulls, each group of rows gets a vocabulary of its own that no
    other group's rows influence.
    """
    n_docs = words_df.count()
    ranked, n = commonest_terms(term_totals(words_df, words_col, by), vocab_size, by), F.lit(n_docs)
    if by:
        ranked, n = ranked.join(words_df.groupBy(*by).agg(F.count(F.lit(1)).alias("_docs")), list(by)), F.col("_docs")
    table = ranked.select(
        *by,
        "term",
        F.col("position").cast("int").alias("idx"),
        "total",
        "df",
        smoothed_idf(F.col("df"), n).alias("idf"),
    )
    table = cut_lineage(table)
    size = table.agg(F.sum(F.length("term") + 40)).first()[0] or 0
    return Vocabulary(table, n_docs, int(size))


@dataclass
class HashedIdf:
    """IDF of the non-empty hash buckets: ``table`` has ``idx int, df bigint, idf double``."""

    table: DataFrame
    n_docs: int
    num_features: int

    @property
    def size_bytes(self) -> int:
        # At most one row per bucket.
        return self.num_features * 24

    def shared(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function for tasks that gives the IDF of an array of buckets, also of those that no fitted row uses."""
        fitted = self.table.select("idx", "idf").toArrow()
        weights = np.full(self.num_features, np.log(self.n_docs + 1.0))
        weights[L.numbers(L.column(fitted, "idx"))] = L.numbers(L.column(fitted, "idf"), 0.0)
        shared = self.table.sparkSession.sparkContext.broadcast(weights)
        return lambda buckets: shared.value[buckets]


def fit_hashed_idf(
    words_df: DataFrame, words_col: str = "words", num_features: int = DEFAULT_NUM_FEATURES
) -> HashedIdf:
    n_docs = words_df.count()
    buckets = F.array_distinct(F.transform(_words(words_df, words_col), lambda w: term_bucket(w, num_features)))
    used = words_df.select(F.explode_outer(buckets).alias("idx")).where(F.col("idx").isNotNull())
    return HashedIdf(inverse_doc_freq(used, n_docs, "idx", None), n_docs, num_features)


def hashed_term_index(
    words_df: DataFrame, words_col: str = "words", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """``(term, idx)``: each distinct term with its bucket."""
    terms = (
        words_df.select(F.explode_outer(F.array_distinct(_words(words_df, words_col))).alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )
    return terms.select("term", term_bucket(F.col("term"), num_features).alias("idx"))


def hashed_bucket_collisions(index: DataFrame) -> DataFrame:
    """``(idx, n_terms, terms)``: buckets shared by two or more distinct terms."""
    return (
        index.groupBy("idx")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms"))
        .where(F.col("n_terms") >= 2)
    )


# ---------------------------------------------------------------------------
# Per-document counts and weights
# ---------------------------------------------------------------------------


def term_counts_hashed(
    words_df: DataFrame,
    id_col: str = "ad_id",
    words_col: str = "words",
    num_features: int = DEFAULT_NUM_FEATURES,
    keep_words: bool = False,
) -> DataFrame:
    """``(id, [words], counts)``: per-bucket token counts, sorted by bucket, computed in the row."""
    b = F.transform(_words(words_df, words_col), lambda w: term_bucket(w, num_features))
    extra = [F.col(words_col)] if keep_words else []
    df = words_df.select(F.col(id_col), *extra, b.alias("_b"))
    return with_value_counts(df, "_b", "counts", "idx").drop("_b")


def tfidf_hashed(
    words_df: DataFrame,
    idf: HashedIdf,
    id_col: str = "ad_id",
    words_col: str = "words",
    out_col: str = "tfidf",
    keep_words: bool = True,
) -> DataFrame:
    """``(id, [words], out_col)``: sorted ``(idx, weight)`` per bucket of the row's words.

    Buckets the IDF table lacks get the IDF of a bucket that no row uses (only
    possible when scoring rows the IDF was not fitted on).
    """
    weight_of, nf = idf.shared(), idf.num_features

    def run(buckets: pa.Array) -> pa.Array:
        n = L.sizes_of(buckets)
        keys, counts = np.unique(L.rows_of(buckets) * nf + L.numbers(buckets.flatten()), return_counts=True)
        rows, idx = np.divmod(keys, nf)
        return L.as_lists(rows, len(n), idx=idx.astype(np.int32), weight=counts / n[rows] * weight_of(idx))

    buckets = F.transform(_words(words_df, words_col), lambda w: term_bucket(w, nf))
    weights = F.arrow_udf(run, "array<struct<idx:int,weight:double>>")(buckets)
    return words_df.select(id_col, *([words_col] if keep_words else []), weights.alias(out_col))


def _look_up_terms(df: DataFrame, vocab: Vocabulary, words_col: str, out_col: str, kind: str, by: tuple[str, ...], make) -> DataFrame:
    """``df`` with ``out_col``: ``make(terms, found, idx, idf)``, ``found`` being each term's place in the vocabulary or -1."""
    def held(table: pa.Table):
        return L.column(table, "key"), L.numbers(L.column(table, "idx")), L.numbers(L.column(table, "idf"))

    def run(known, words: pa.Array, *group: pa.Array) -> pa.Array:
        terms = L.RowTerms(words, *group)
        keys, idx, idf = known
        return make(terms, terms.find(keys), idx, idf)

    columns = [words_col, *([L.group_key(by[:-1], by[-1])] if by else [])]
    table = vocab.table.select(L.group_key(by, "term").alias("key"), "idx", "idf")
    return L.look_up(df, out_col, kind, columns, L.row_keys(F.col(words_col), by), table, vocab.size_bytes, held, run)


def scored_terms(df: DataFrame, vocab: Vocabulary, words_col: str, out_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``out_col``: the row's vocabulary terms as ``array<struct<idx, term, count, idf>>``, sorted by idx."""
    def make(terms: L.RowTerms, found: np.ndarray, idx: np.ndarray, idf: np.ndarray) -> pa.Array:
        at = np.flatnonzero(found >= 0)
        at = at[np.lexsort((idx[found[at]], terms.row[at]))]
        return L.as_lists(
            terms.row[at], len(terms.n_words), idx=idx[found[at]].astype(np.int32), term=terms.terms.take(pa.array(terms.code[at])),
            count=terms.count[at].astype(np.int64), idf=idf[found[at]])

    return _look_up_terms(df, vocab, words_col, out_col, "array<struct<idx:int,term:string,count:bigint,idf:double>>", by, make)


def idf_of_terms(df: DataFrame, vocab: Vocabulary, words_col: str, out_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``out_col``: the IDF of each distinct word of the row in the order of ``RowTerms``; 0 outside the vocabulary."""
    def make(terms: L.RowTerms, found: np.ndarray, idx: np.ndarray, idf: np.ndarray) -> pa.Array:
        return L.per_term(terms, np.append(idf, 0.0)[found])

    return _look_up_terms(df, vocab, words_col, out_col, "array<double>", by, make)


def vocab_term_counts(
    words_df: DataFrame,
    vocab: Vocabulary,
    id_col: str = "ad_id",
    words_col: str = "words",
    keep_words: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *by, [words], vocab_total, entries)``: per vocabulary term of the row, sorted by idx.

    ``entries`` is ``array<struct<idx, term, count, idf>>``; terms cut from the
    vocabulary are left out of it and of ``vocab_total``.
    """
    df = words_df.select(id_col, *by, _words(words_df, words_col).alias(words_col))
    df = scored_terms(df, vocab, words_col, "entries", by)
    total = F.aggregate("entries", F.lit(0).cast("bigint"), lambda a, e: a + e["count"])
    return df.select(id_col, *by, *([words_col] if keep_words else []), total.alias("vocab_total"), "entries")


def tfidf_vocab(
    words_df: DataFrame,
    vocab: Vocabulary,
    id_col: str = "ad_id",
    words_col: str = "words",
    out_col: str = "tfidf",
    keep_words: bool = True,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *by, [words], out_col)``: sorted ``(idx, term, weight)`` per vocabulary term of the row."""
    counted = vocab_term_counts(words_df, vocab, id_col, words_col, keep_words, by)
    total = F.col("vocab_total")
    weights = F.transform(
        "entries",
        lambda e: F.struct(
            e["idx"].alias("idx"), e["term"].alias("term"), (term_share(e["count"], total) * e["idf"]).alias("weight")
        ),
    )
    carry = [words_col] if keep_words else []
    return counted.select(id_col, *by, *carry, weights.alias(out_col))


def stale_weight_indices(
    weighted: DataFrame,
    id_col: str = "ad_id",
    words_col: str = "words",
    weights_col: str = "tfidf",
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """``(id, stale, stale_weight)`` for rows with weight entries that match none of their words.

    The row's word buckets and its weight entries are sorted together by
    index; a run of one index with no word in it is stale.
    """
    from docpool.functions.arrays import with_runs

    item = "struct<b:int,kind:int,wt:double>"
    word_items = F.transform(
        _words(weighted, words_col),
        lambda w: F.struct(term_bucket(w, num_features).alias("b"), F.lit(0).alias("kind"), F.lit(0.0).alias("wt")),
    ).cast(f"array<{item}>")
    entries = F.filter(F.coalesce(F.col(weights_col), F.array()), lambda e: e["idx"].isNotNull())
    entry_items = F.transform(
        entries,
        lambda e: F.struct(e["idx"].cast("int").alias("b"), F.lit(1).alias("kind"), F.coalesce(e["weight"].cast("double"), F.lit(0.0)).alias("wt")),
    ).cast(f"array<{item}>")
    df = weighted.select(F.col(id_col), F.array_sort(F.concat(word_items, entry_items)).alias("_p"))
    df = with_runs(df, "_p", "_r", key=lambda x: x["b"])
    p = F.col("_p")
    info = F.transform(
        "_r",
        lambda r: F.struct(
            F.get(p, r["start"] - 1)["b"].alias("b"),
            F.exists(F.slice(p, r["start"], r["stop"] - r["start"]), lambda x: x["kind"] == 0).alias("has_word"),
            F.aggregate(F.slice(p, r["start"], r["stop"] - r["start"]), F.lit(0.0), lambda a, x: a + x["wt"]).alias("w"),
        ),
    )
    df = df.select(id_col, F.filter(info, lambda r: ~r["has_word"]).alias("_s"))
    out = df.select(
        id_col,
        F.transform("_s", lambda r: r["b"]).alias("stale"),
        F.aggregate("_s", F.lit(0.0), lambda a, r: a + r["w"]).alias("stale_weight"),
    )
    return where_computed(out, F.size("stale") > 0)
