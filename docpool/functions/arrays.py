"""In-row grouping of array elements.

Per-document term counts never need a shuffle: the document's array is sorted
inside its row and cut into runs of equal keys. Each helper adds intermediate
columns, so Spark evaluates the sorted array and the run starts once per row
rather than once per element.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _starts(arr: Column, key: Callable[[Column], Column]) -> Column:
    """1-based positions where the key of a sorted array changes."""
    n = F.size(arr)
    return F.when(
        n > 0,
        F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == 1) | ~key(F.get(arr, i - 1)).eqNullSafe(key(F.get(arr, i - 2))),
        ),
    ).otherwise(F.array().cast("array<int>"))


def with_runs(
    df: DataFrame, sorted_col: str, out_col: str, key: Callable[[Column], Column] = lambda x: x
) -> DataFrame:
    """Add ``out_col``: the runs of equal ``key`` in a sorted array column.

    Each run is ``struct(start int, stop int)`` with a 1-based start and an
    exclusive stop, ready for ``slice(arr, start, stop - start)``.
    """
    tmp = f"_{out_col}_starts"
    arr = F.col(sorted_col)
    df = df.withColumn(tmp, _starts(arr, key))
    starts = F.col(tmp)
    return df.withColumn(
        out_col,
        F.transform(
            starts,
            lambda s, k: F.struct(
                s.alias("start"),
                F.coalesce(F.get(starts, k + 1), F.size(arr) + 1).alias("stop"),
            ),
        ),
    ).drop(tmp)


def with_value_counts(
    df: DataFrame, in_col: str, out_col: str, value_name: str = "value"
) -> DataFrame:
    """Add ``out_col``: distinct values of an array with their counts, sorted by value.

    The result is ``array<struct<value, count bigint>>``; null or empty input
    gives ``[]``. Cost per row is a sort of the row's own array.
    """
    s = f"_{out_col}_sorted"
    runs = f"_{out_col}_runs"
    df = df.withColumn(s, F.array_sort(F.coalesce(F.col(in_col), F.array())))
    df = with_runs(df, s, runs)
    arr = F.col(s)
    return df.withColumn(
        out_col,
        F.transform(
            F.col(runs),
            lambda r: F.struct(
                F.get(arr, r["start"] - 1).alias(value_name),
                (r["stop"] - r["start"]).cast("long").alias("count"),
            ),
        ),
    ).drop(s, runs)


def with_summed_counts(df: DataFrame, in_col: str, out_col: str, value: str = "term", count: str = "count") -> DataFrame:
    """Add ``out_col``: the ``struct<value, count>`` entries of an array with the counts of equal values added up.

    Entries come sorted by value; the counts are doubles.
    """
    s, runs = f"_{out_col}_sorted", f"_{out_col}_runs"
    df = with_runs(df.withColumn(s, F.array_sort(F.col(in_col))), s, runs, key=lambda x: x[value])
    arr = F.col(s)
    summed = F.transform(
        runs,
        lambda r: F.struct(
            F.get(arr, r["start"] - 1)[value].alias(value),
            F.aggregate(F.slice(arr, r["start"], r["stop"] - r["start"]), F.lit(0.0), lambda a, x: a + x[count]).alias(count),
        ),
    )
    return df.withColumn(out_col, summed).drop(s, runs)
