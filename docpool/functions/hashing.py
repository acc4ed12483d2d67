"""Feature hashing of terms.

A term's bucket is Spark's Murmur3 x86 32-bit hash of its UTF-8 bytes with
seed 42 (each trailing byte mixed as its own sign-extended block), taken
modulo the number of buckets as a non-negative number. It is the SQL
``hash`` function, so counting and lookup agree everywhere, including in
DuckDB or any engine that reimplements it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default size of the hashed term space: 2^18 buckets.
DEFAULT_NUM_FEATURES = 1 << 18


def term_bucket(term: Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Bucket of a term out of ``num_features``, as ``int``."""
    return F.pmod(F.hash(term), F.lit(num_features)).cast("int")
