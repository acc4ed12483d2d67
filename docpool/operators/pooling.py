"""Pooling word vectors into document vectors, and summing vectors per group.

For a document ``d`` with ``n(d)`` words, ``c(d, t)`` occurrences of term
``t``, word vectors ``v(t)`` and term weights ``w(d, i)``:

* plain mean: ``sum_t c(d,t) v(t) / n(d)``, unknown words counting in ``n``;
* weighted: ``S(d) = sum_t c(d,t) w(d, ix(t)) v(t)`` and
  ``W(d) = sum_i w(d, i)``; the vector is ``S / W``, or ``S / n`` when
  ``W = 0``, or zeros when ``n = 0``. A repeated word adds once per
  occurrence although its weight already grows with its count, so this is
  deliberately not an average.

Every document keeps its row: documents with no known word get zeros.
Each task holds the dictionary and pools the words of a batch of rows with numpy, so
no document is shuffled. Of a large dictionary it holds the words of its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from docpool.functions.hashing import DEFAULT_NUM_FEATURES, term_bucket
from docpool.operators import lookups as L
from docpool.operators.terms import HashedIdf, Vocabulary, idf_of_terms
from docpool.runtime import join_lookup


@dataclass
class Dictionary:
    """A word-vector dictionary ``(word, vector)`` with checked, common vector length."""

    table: DataFrame
    dim: int
    size_bytes: int


def load_dictionary(df: DataFrame, word_col: str = "word", vector_col: str = "vector") -> Dictionary:
    """Check that every vector is present and of one length; measure the table.

    Raises ``ValueError`` on null or unequal vectors.
    """
    t = df.select(F.col(word_col).alias("word"), F.col(vector_col).cast("array<double>").alias("vector"))
    s = t.agg(
        F.min(F.size("vector")).alias("lo"),
        F.max(F.size("vector")).alias("hi"),
        F.count_if(F.col("vector").isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("word")).alias("chars"),
    ).first()
    if s["n"] == 0:
        raise ValueError("the word-vector dictionary is empty")
    if s["nulls"] or s["lo"] != s["hi"] or s["lo"] is None or s["lo"] < 0:
        raise ValueError(
            f"dictionary vectors must all have one length; found lengths {s['lo']}..{s['hi']} "
            f"and {s['nulls']} null vectors"
        )
    dim = int(s["hi"])
    size = int(s["n"]) * (dim * 8 + 48) + int(s["chars"] or 0)
    return Dictionary(t, dim, size)


# What a weighting gives for a batch: the terms of its rows, a factor for the vector of
# each, and the number that each row's sum is divided by.
Weighed = tuple[L.RowTerms, np.ndarray, np.ndarray]


def _vectors(part: pa.Table, dim: int) -> np.ndarray:
    """The vectors of a collected dictionary; single precision where that loses nothing."""
    flat = L.numbers(L.column(part, "vector").flatten(), 0.0).reshape(len(part), dim)
    single = flat.astype(np.float32)
    return single if np.array_equal(single, flat, equal_nan=True) else flat


def _pool(
    df: DataFrame, dictionary: Dictionary, weigh: Callable[..., Weighed], columns: list[Column | str], by: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with ``vec``: for each row the weighted sum of its words' vectors over the row's divisor.

    The first of ``columns`` names the one with the words.
    """
    dim = dictionary.dim

    def held(table: pa.Table):
        # Equal words of a dictionary act as one with the sum of their vectors.
        table = _one_per_key(table, dim)
        return L.column(table, "key"), _vectors(table, dim)

    def run(known, *batch: pa.Array) -> pa.Array:
        terms, factors, divisor = weigh(*batch)
        keys, vectors = known
        sums = terms.vector_sums(terms.find(keys), factors, vectors)
        usable = (terms.n_words > 0) & (divisor != 0)
        with np.errstate(all="ignore"):
            sums = np.where(usable[:, None], sums / np.where(usable, divisor, 1.0)[:, None], 0.0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1, dtype=np.int32) * dim), pa.array(sums.ravel()))

    table = dictionary.table.select(L.group_key(by, "word").alias("key"), "vector")
    size = dictionary.size_bytes
    if size > L.PART_LIMIT:
        table, saved = _in_single_precision(table, dim)
        size -= saved
    return L.look_up(df, "vec", "array<double>", columns, L.row_keys(F.col(columns[0]), by), table, size, held, run)


def _in_single_precision(table: DataFrame, dim: int) -> tuple[DataFrame, int]:
    """``table`` with half the bytes for each vector, if all its numbers stay the same, and the bytes saved."""
    same = F.forall("vector", lambda x: x.cast("float").cast("double").eqNullSafe(x))
    exact, n = table.agg(F.bool_and(same), F.count(F.lit(1))).first()
    return (table.withColumn("vector", F.col("vector").cast("array<float>")), n * dim * 4) if exact else (table, 0)


def _one_per_key(part: pa.Table, dim: int) -> pa.Table:
    keys = L.column(part, "key").dictionary_encode()
    if len(keys.dictionary) == len(part):
        return part
    sums = np.zeros((len(keys.dictionary), dim))
    np.add.at(sums, L.numbers(keys.indices), L.numbers(L.column(part, "vector").flatten(), 0.0).reshape(len(part), dim))
    return pa.table({"key": keys.dictionary, "vector": pa.array(list(sums), pa.list_(pa.float64()))})


def _with_words(df: DataFrame, words_col: str, *others: str) -> DataFrame:
    """The named columns and the words, which are not copied if they are among them."""
    return df.select(*others, *([] if words_col in others else [words_col]))


def embed_mean(
    words_df: DataFrame,
    dictionary: Dictionary,
    id_col: str = "ad_id",
    words_col: str = "words",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *carry, vec)``: the plain mean of the row's word vectors; unknown words count in ``n``."""
    def weigh(words: pa.Array) -> Weighed:
        terms = L.RowTerms(words)
        return terms, terms.count, terms.n_words

    df = _with_words(words_df, words_col, id_col, *carry)
    return _pool(df, dictionary, weigh, [words_col]).select(id_col, *carry, "vec")


def embed_tfidf_hashed(
    words_df: DataFrame,
    dictionary: Dictionary,
    idf: HashedIdf,
    id_col: str = "ad_id",
    words_col: str = "words",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *carry, vec)`` weighted by hashed TF-IDF; colliding words share a weight, keep their vectors."""
    weight_of = idf.shared()

    def weigh(words: pa.Array, buckets: pa.Array) -> Weighed:
        terms = L.RowTerms(words)
        # Entries of one row and bucket share the count of all their words; division by n cancels out.
        of_entry = np.empty(len(terms.row), dtype=np.int64)
        of_entry[terms.place] = L.numbers(buckets.flatten())
        pairs, pair = np.unique(np.stack([terms.row, of_entry]), axis=1, return_inverse=True)
        weights = np.bincount(pair.ravel(), weights=terms.count, minlength=pairs.shape[1]) * weight_of(pairs[1])
        total = np.bincount(pairs[0], weights=weights, minlength=len(terms.n_words))
        return terms, terms.count * weights[pair.ravel()], np.where(total == 0, terms.n_words, total)

    df = _with_words(words_df, words_col, id_col, *carry)
    buckets = F.transform(words_col, lambda w: term_bucket(w, idf.num_features))
    return _pool(df, dictionary, weigh, [words_col, buckets]).select(id_col, *carry, "vec")


def embed_tfidf_vocab(
    words_df: DataFrame,
    dictionary: Dictionary,
    vocab: Vocabulary,
    id_col: str = "ad_id",
    words_col: str = "words",
    carry: tuple[str, ...] = (),
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *by, *carry, vec)`` weighted by exact-vocabulary TF-IDF.

    Dictionary words outside the vocabulary have no weight and are skipped;
    ``n`` still counts them. With ``by``, each group of rows has its own words in
    the vocabulary and in the dictionary.
    """
    # The weight of a term is its count times its IDF; division by the row's total cancels out.
    df = idf_of_terms(_with_words(words_df, words_col, id_col, *by, *carry), vocab, words_col, "_idf", by)

    def weigh(words: pa.Array, idf: pa.Array, *group: pa.Array) -> Weighed:
        terms = L.RowTerms(words, *group)
        weights = terms.count * L.numbers(idf.flatten(), 0.0)
        total = terms.totals(weights)
        return terms, terms.count * weights, np.where(total == 0, terms.n_words, total)

    columns = [words_col, "_idf", *([L.group_key(by[:-1], by[-1])] if by else [])]
    return _pool(df, dictionary, weigh, columns, by).select(id_col, *by, *carry, "vec")


def _given(terms: L.RowTerms, index: np.ndarray, known: np.ndarray, weights: pa.Array) -> Weighed:
    """Each entry's factor from the row's own ``(idx, weight)`` entries; those of one index add up."""
    entries, rows = weights.flatten(), L.rows_of(weights)
    valid = L.numbers(L.pc.and_(L.pc.is_valid(entries.field("idx")), L.pc.is_valid(entries.field("weight"))), False)
    rows, at = rows[valid], L.numbers(entries.field("idx"))[valid].astype(np.int64)
    values = L.numbers(entries.field("weight"), 0.0)[valid].astype(np.float64)
    numbered, code = np.unique(np.concatenate([at, index]), return_inverse=True)
    keys = np.concatenate([rows, terms.row]) * max(1, len(numbered)) + code
    places, place = np.unique(keys, return_inverse=True)
    summed = np.bincount(place[:len(rows)], weights=values, minlength=len(places))
    total = np.bincount(rows, weights=values, minlength=len(terms.n_words))
    return terms, np.where(known, terms.count * summed[place[len(rows):]], 0.0), np.where(total == 0, terms.n_words, total)


def embed_with_weights(
    weighted_df: DataFrame,
    dictionary: Dictionary,
    id_col: str = "ad_id",
    words_col: str = "words",
    weights_col: str = "tfidf",
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """``(id, vec)`` from the caller's words and sparse ``(idx, weight)`` entries.

    A word's index is its hash bucket. Repeated entries of one index add;
    entries with a null index or weight are ignored; ``W`` sums every valid
    entry, whether or not a word maps to it.
    """
    def weigh(words: pa.Array, buckets: pa.Array, weights: pa.Array) -> Weighed:
        terms = L.RowTerms(words)
        index = np.empty(len(terms.row), dtype=np.int64)
        index[terms.place] = L.numbers(buckets.flatten())
        return _given(terms, index, np.ones(len(index), dtype=bool), weights)

    buckets = F.transform(words_col, lambda w: term_bucket(w, num_features))
    df = weighted_df.select(id_col, words_col, weights_col)
    return _pool(df, dictionary, weigh, [words_col, buckets, weights_col]).select(id_col, "vec")


def embed_with_index(
    weighted_df: DataFrame,
    dictionary: Dictionary,
    index: DataFrame,
    id_col: str = "ad_id",
    words_col: str = "words",
    weights_col: str = "tfidf",
) -> DataFrame:
    """As :func:`embed_with_weights`, with each word's index taken from the caller's table ``(term, idx)``.

    ``index`` names each term once, in any numbering; words that share a number
    share a weight, and words it lacks have none. Only the numbers of dictionary words
    are looked up, so what is sent to the tasks is bounded by the dictionary.
    """
    known = join_lookup(
        index.select(F.col("term").alias("key"), F.col("idx").cast("bigint").alias("idx")),
        dictionary.table.select(F.col("word").alias("key")), "key", "left_semi", dictionary.size_bytes,
    )

    def held(table: pa.Table):
        return L.column(table, "key"), L.numbers(L.column(table, "idx"))

    def numbered(table, words: pa.Array) -> pa.Array:
        terms = L.RowTerms(words)
        keys, idx = table
        found = terms.find(keys)
        at = np.flatnonzero(found >= 0)
        return L.as_lists(terms.row[at], len(words), term=terms.terms.take(pa.array(terms.code[at])), idx=idx[found[at]])

    def weigh(words: pa.Array, places: pa.Array, weights: pa.Array) -> Weighed:
        terms = L.RowTerms(words)
        entries, rows = places.flatten(), L.rows_of(places)
        codes = L.numbers(L.pc.index_in(entries.field("term"), terms.terms[:-1]), -1)
        at = np.searchsorted(terms.row * len(terms.terms) + terms.code, rows * len(terms.terms) + codes)
        idx, has = np.zeros(len(terms.row), dtype=np.int64), np.zeros(len(terms.row), dtype=bool)
        idx[at], has[at] = L.numbers(entries.field("idx")), True
        return _given(terms, idx, has, weights)

    df = L.look_up(weighted_df.select(id_col, words_col, weights_col), "_wi", "array<struct<term:string,idx:bigint>>", [words_col],
                   F.col(words_col), known, dictionary.size_bytes, held, numbered)
    return _pool(df, dictionary, weigh, [words_col, "_wi", weights_col]).select(id_col, "vec")


# ---------------------------------------------------------------------------
# Grouped vector sums
# ---------------------------------------------------------------------------


def weighted_vector_sum(
    df: DataFrame,
    keys: list[str],
    vec_col: str,
    weight: Column | None = None,
    count_name: str = "n_used",
    used: Column | None = None,
) -> DataFrame:
    """Per group: ``count_name`` used rows and ``vec = sum(weight * vec)``, or null if none.

    A row is used when its vector (and weight, if given) is not null. The
    vector length comes from the data: the aggregation first finds each
    group's length and fails when lengths differ within a group, then sums
    element-wise after ``posexplode``, so the plan does not depend on the
    length and every group is split across tasks by partial aggregation.
    """
    v = F.col(vec_col).cast("array<double>")
    is_used = v.isNotNull() if weight is None else (v.isNotNull() & weight.isNotNull())
    if used is not None:
        is_used = is_used & used
    w = F.lit(1.0) if weight is None else weight.cast("double")
    base = df.select(*keys, F.when(is_used, v).alias("_v"), F.when(is_used, w).alias("_wt"))
    # The size of null is -1 when ANSI mode is off.
    length = F.when(F.col("_v").isNotNull(), F.size("_v"))
    stats = base.groupBy(*keys).agg(
        F.count("_v").alias(count_name),
        F.min(length).alias("_lo"),
        F.max(length).alias("_hi"),
    )
    # Referenced by the output, so the check runs for every group.
    stats = stats.withColumn(
        "_len_ok",
        F.when(
            F.col("_lo") != F.col("_hi"),
            F.raise_error(F.lit("vectors of unequal length within one group")),
        ).otherwise(F.lit(True)),
    )
    elems = (
        base.where(F.col("_v").isNotNull())
        .select(*keys, "_wt", F.posexplode("_v").alias("_j", "_x"))
        .groupBy(*keys, "_j")
        .agg(F.sum(F.col("_wt") * F.col("_x")).alias("_x"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("_j", "_x"))).alias("_l"))
    )
    out = stats.join(elems, [stats[k].eqNullSafe(elems[k]) for k in keys], "left").select(
        *[stats[k] for k in keys], count_name, "_len_ok", "_l"
    )
    vec = F.when((F.col(count_name) > 0) & F.coalesce(F.col("_len_ok"), F.lit(True)), F.transform("_l", lambda e: e["_x"]))
    return out.select(*keys, count_name, vec.alias("vec"))


def sparse_vector_sum(df: DataFrame, keys: list[str], entries_col: str = "tfidf") -> DataFrame:
    """Per group: rows with non-null entries and the summed ``(idx, weight)`` profile, sorted by idx.

    Entries with a null index or weight are skipped; sums of zero are kept.
    """
    e = F.col(entries_col)
    counts = df.groupBy(*keys).agg(F.count(e).alias("n_rows"))
    sums = (
        df.select(*keys, F.explode(e).alias("_e"))
        .where(F.col("_e.idx").isNotNull() & F.col("_e.weight").isNotNull())
        .groupBy(*keys, F.col("_e.idx").alias("idx"))
        .agg(F.sum("_e.weight").alias("weight"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("profile"))
    )
    out = counts.join(sums, [counts[k].eqNullSafe(sums[k]) for k in keys], "left")
    return out.select(
        *[counts[k] for k in keys],
        "n_rows",
        F.coalesce("profile", F.array().cast("array<struct<idx:int,weight:double>>")).alias("profile"),
    )
