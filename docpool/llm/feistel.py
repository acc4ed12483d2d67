"""Keyed permutations of number ranges as column expressions.

A number below ``a * b`` is split into a part below ``a`` and a part below
``b``; each round adds a keyed hash of one part to the other. Every round can
be undone, so the whole maps the range one to one onto itself.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4


def permute(x: Column, a: int, b: int, key: str, rounds: int = ROUNDS) -> Column:
    """The place of ``x`` (0 to a*b - 1) under the permutation chosen by ``key``."""
    low, high = x % F.lit(a), F.call_function("div", x, F.lit(a))
    for i in range(rounds):
        if i % 2:
            high = (high + F.pmod(F.xxhash64(F.lit(key), F.lit(i), low), F.lit(b))) % F.lit(b)
        else:
            low = (low + F.pmod(F.xxhash64(F.lit(key), F.lit(i), high), F.lit(a))) % F.lit(a)
    return high * F.lit(a) + low


def shuffle_below(spark: SparkSession, x: Column, n: int, key: str) -> Column:
    """The place of ``x`` under a keyed permutation of the numbers below ``n``.

    The nearest rectangle ``a * b`` holds fewer than sqrt(n) numbers beyond
    ``n``. A number that lands there is permuted again until it leaves (cycle
    walking); ``_longest_walk`` finds how many steps that can take.
    """
    a = max(1, isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))
    first = permute(x, a, b, key)
    steps = _longest_walk(spark, a, b, n, key)
    if not steps:
        return first
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        first,
        lambda at, _: F.when(at < n, at).otherwise(permute(at, a, b, key)),
    )


def _longest_walk(spark: SparkSession, a: int, b: int, n: int, key: str) -> int:
    """Most steps that a number from ``n`` to ``a * b - 1`` needs to come below ``n``.

    Numbers that never do so form cycles of their own, which no number below
    ``n`` enters; once a step frees none, only those are left.
    """
    left, steps = a * b - n, 0
    outside = spark.range(n, a * b).select(F.col("id").alias("at"))
    while left:
        outside = outside.select(permute(F.col("at"), a, b, key).alias("at")).where(F.col("at") >= n)
        if steps % 4 == 3:
            outside = outside.checkpoint()
        still = outside.count()
        if still == left:
            break
        left, steps = still, steps + 1
    return steps
