"""Shards of equal row counts in a reproducible random order.

Rows get global numbers from 0 without a global sort: a hash of the row puts it
in one of ``GROUPS`` groups, each group is numbered by itself, and the groups'
sizes give the offsets. A keyed permutation of all numbers then gives the place
in the shuffled order, from which shard and slot are computed: shard sizes
differ by one row at most and slots have no gaps. The result depends on the
rows, the key and the shard count, never on file order or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docpool.llm.feistel import shuffle_below
from docpool.llm.rows import replace_column, unused
from docpool.runtime import work_dir

GROUPS = 4096


def shard_rows(df: DataFrame, by: list[str], n_shards: int, key: str = "shards") -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long), both from 0, in place of older ones.

    ``by`` names the columns that tell rows apart; nulls are values like any
    other. Rows equal in all of them are interchangeable: each gets its own
    place. An empty table stays empty.
    """
    work_dir(df.sparkSession)
    group, number, place = (unused(df, n) for n in ("_group", "_number", "_place"))
    names = [F.col(f"`{c}`") for c in by]
    grouped = df.withColumn(group, F.pmod(F.xxhash64(F.lit(key), *names), F.lit(GROUPS)).cast("int"))
    sizes = grouped.groupBy(group).count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    # At most GROUPS rows: small enough for one task and for broadcasting.
    before = sizes.select(
        group,
        (F.sum("count").over(Window.orderBy(group)) - F.col("count")).alias(number),
    )
    ranked = grouped.join(F.broadcast(before), group)
    within = Window.partitionBy(group).orderBy(*names)
    numbered = ranked.withColumn(number, F.col(number) + F.row_number().over(within) - 1)
    placed = numbered.withColumn(place, shuffle_below(df.sparkSession, F.col(number), total, key))
    out = replace_column(placed, "shard", (F.col(place) % n_shards).cast("int"))
    out = replace_column(out, "slot", F.call_function("div", F.col(place), F.lit(n_shards)))
    return out.drop(group, number, place)
