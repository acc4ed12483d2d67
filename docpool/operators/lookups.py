"""Looking up the words of whole batches of rows in tables that tasks hold.

A row's words, their counts and what a table says about them meet in one task, so
term weights and pooled vectors cost no row for each word. A table of up to
``PART_LIMIT`` bytes is held by every task, and no document moves. Of a larger one, a
block of rows gets only the entries of its own words: rows are stored and moved
once, and both grow with the text, however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from docpool.runtime import fresh_path
from docpool.sources.corpus import write_result

PART_LIMIT = 256 * 1024 * 1024
# Words of the rows that share one block, and the rows of a block that are worked on at once.
WORDS_PER_BLOCK = 1 << 22
ROWS_AT_ONCE = 10_000
# Doubles held at once while vectors are added up.
SUM_BLOCK = 4_000_000
_BETWEEN = "\u0000"


def group_key(by: tuple[str, ...], term: str) -> Column:
    """One text for a term and the group of rows it belongs to."""
    return F.concat_ws(_BETWEEN, *[F.col(c).cast("string") for c in by], F.col(term)) if by else F.col(term)


def row_keys(words: Column, by: tuple[str, ...]) -> Column:
    """The keys of a row's words as :func:`group_key` writes them."""
    if not by:
        return words
    return F.transform(words, lambda w: F.when(w.isNotNull(), F.concat_ws(_BETWEEN, *[F.col(c).cast("string") for c in by], w)))


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a collected table as one array."""
    found = table.column(name).combine_chunks()
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def look_up(
    df: DataFrame, out: str, kind: str, columns: list[Column | str], keys: Column, table: DataFrame, size_bytes: int,
    held: Callable[[pa.Table], object], run: Callable[..., pa.Array],
) -> DataFrame:
    """``df`` with ``out``: ``run(held(entries), *batch)`` for batches of ``columns``.

    ``entries`` are rows of ``table``, whose first column is named ``key``: all of them,
    or at least those that ``keys``, an array of texts, names in some row of the batch.
    Columns that ``df`` has already are given by name, so that they are stored and moved once.
    """
    table = table.where(F.col("key").isNotNull())
    if size_bytes > PART_LIMIT:
        return _look_up_by_block(df, out, kind, columns, keys, table, held, run)
    shared = df.sparkSession.sparkContext.broadcast(held(table.toArrow().combine_chunks()))

    def task(*batch: pa.Array) -> pa.Array:
        return run(shared.value, *batch)

    return df.withColumn(out, F.arrow_udf(task, kind)(*columns))


def _look_up_by_block(df, out, kind, columns, keys, table, held, run) -> DataFrame:
    spark, given = df.sparkSession, df.columns
    # Stored with their numbers, so that a repeated task finds each row in the same block.
    rows = write_result(df.withColumn("_row", F.monotonically_increasing_id()), fresh_path(spark, "rows"))
    n_rows, n_words = rows.agg(F.count(F.lit(1)), F.sum(F.greatest(F.size(keys), F.lit(1)))).first()
    # Neighbours of one partition share a block, so each partition names a block's words only once.
    shift = min(33, max(0, int(math.log2(WORDS_PER_BLOCK * max(1, n_rows) / max(1, n_words or 0)))))
    block = F.shiftright("_row", shift).alias("_block")
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-(n_words or 0) // WORDS_PER_BLOCK))
    asked = rows.select(block, F.explode(keys).alias("key")).where(F.col("key").isNotNull()).distinct()
    entries = asked.join(table, "key").repartition(n_tasks, "_block")
    names = [c if isinstance(c, str) else f"_column{i}" for i, c in enumerate(columns)]
    made = [c.alias(n) for c, n in zip(columns, names) if not isinstance(c, str)]
    blocks = rows.select(*given, block, *made).repartition(n_tasks, "_block")

    def task(batch: pa.Table, found: pa.Table) -> pa.Table:
        known = held(found)
        parts = [batch.slice(start, ROWS_AT_ONCE) for start in range(0, len(batch), ROWS_AT_ONCE)]
        results = [run(known, *[column(part, n) for n in names]) for part in parts]
        return batch.select(given).append_column(out, pa.chunked_array(results))

    schema = StructType([*df.schema.fields, StructField(out, _parse_datatype_string(kind))])
    return blocks.groupBy("_block").cogroup(entries.groupBy("_block")).applyInArrow(task, schema)


def sizes_of(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def rows_of(lists: pa.Array) -> np.ndarray:
    """The row number of each element of ``lists.flatten()``."""
    return np.repeat(np.arange(len(lists)), sizes_of(lists))


def numbers(values: pa.Array, missing=0) -> np.ndarray:
    return pc.fill_null(values, missing).to_numpy(zero_copy_only=False)


def as_lists(rows: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray) -> pa.Array:
    """One list of structs for each row from entries sorted by row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets), entries)


def per_term(terms: "RowTerms", values: np.ndarray) -> pa.Array:
    """One list of numbers for each row: a value for each of its distinct words, in the order of ``terms``."""
    offsets = np.searchsorted(terms.row, np.arange(len(terms.n_words) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class RowTerms:
    """The distinct words of each row of a batch with their counts, by row and then by word.

    ``row``, ``code`` and ``count`` are parallel; ``terms`` has the word of each code.
    ``place`` gives each occurrence its entry. Null words come last in their row.
    """

    def __init__(self, words: pa.Array, group: pa.Array | None = None):
        flat = words.flatten()
        encoded = flat.dictionary_encode()
        order = pc.array_sort_indices(encoded.dictionary)
        self.terms = pa.concat_arrays([encoded.dictionary.take(order), pa.nulls(1, flat.type)])
        rank = np.empty(len(order) + 1, dtype=np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        rank[-1] = len(order)
        codes = rank[numbers(encoded.indices, len(order))]
        keys, self.place, self.count = np.unique(
            rows_of(words) * len(self.terms) + codes, return_inverse=True, return_counts=True)
        self.row, self.code = np.divmod(keys, len(self.terms))
        self.n_words = sizes_of(words)
        self.group = group

    def find(self, keys: pa.Array) -> np.ndarray:
        """For each entry the place of its word in ``keys``, or -1."""
        if self.group is None:
            return numbers(pc.index_in(self.terms, keys, skip_nulls=True), -1)[self.code]
        groups = self.group.dictionary_encode()
        of_row = numbers(groups.indices)
        pairs, entry = np.unique(of_row[self.row] * len(self.terms) + self.code, return_inverse=True)
        of_pair, code = np.divmod(pairs, len(self.terms))
        names = pc.binary_join_element_wise(groups.dictionary.take(pa.array(of_pair)), self.terms.take(pa.array(code)), _BETWEEN)
        return numbers(pc.index_in(names, keys, skip_nulls=True), -1)[entry]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum of one value for each entry, by row."""
        return np.bincount(self.row, weights=values, minlength=len(self.n_words))

    def vector_sums(self, found: np.ndarray, factors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """For each row the sum of ``factors * vectors[found]``; entries without a vector add nothing."""
        out = np.zeros((len(self.n_words), vectors.shape[1]))
        known = np.flatnonzero(found >= 0)
        step = max(1, SUM_BLOCK // max(1, vectors.shape[1]))
        for start in range(0, len(known), step):
            at = known[start:start + step]
            rows, first = np.unique(self.row[at], return_index=True)
            out[rows] += np.add.reduceat(vectors[found[at]] * factors[at, None], first, axis=0)
        return out
