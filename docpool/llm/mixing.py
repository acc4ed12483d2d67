"""Mixing of sources, languages and topics to target weights within a token budget.

Token counts are summed per combination of source, language and topic (a
cell). The budget, a share of all tokens, is dealt to the values of each
marginal by their target weights. A value that holds fewer tokens than it is
due is kept whole, and the others share what it leaves, so a tiny value never
thins a large one. Iterative proportional fitting then finds the probability of
keeping a document of each cell, at most 1, that meets these amounts.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docpool.llm.rows import replace_column, unused
from docpool.runtime import cut_lineage, join_lookup

TOLERANCE = 1e-4
SWEEPS = 4
ROW_BYTES = 1000
BUDGET = 0.6
# Up to so many cells are fitted in one task, which spares a shuffle per marginal and sweep.
FEW_CELLS = 50_000
# Bounds of a cell's factor, for amounts that contradict each other.
LEAST, MOST = 1e-12, 1e12

log = logging.getLogger(__name__)


def token_count(text: Column) -> Column:
    """Number of stretches without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_kind(text: Column) -> Column:
    """A coarse topic for corpora that carry none: notice, contact, table or prose."""
    return (
        F.when(text.rlike(r"(?i)licen[sc]e|copyright"), "notice")
        .when(text.rlike(r"@\w+[.]|[+]\d+ [(]?\d"), "contact")
        .when(text.contains(" | "), "table")
        .otherwise("prose")
    )


def _gathered(cells: DataFrame, n_cells: int) -> DataFrame:
    return cells.coalesce(1) if n_cells <= FEW_CELLS else cells


def _per_value(cells: DataFrame, dims: list[str], amount: str) -> DataFrame:
    """Sum of ``amount`` per ``dimension`` and ``value``."""
    rows = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
    return (
        cells.select(rows.alias("_v"), amount)
        .groupBy("_v.dimension", "_v.value").agg(F.sum(amount).alias(amount))
    )


def deal_budget(cells: DataFrame, dims: list[str], exponent: float = 0.7, budget: float = BUDGET) -> DataFrame:
    """``cells`` with ``due_`` columns: the tokens to keep of the cell's value in each marginal.

    A value's weight is its token count to the power ``exponent``, which lifts
    small values. Those that hold less than they are due are logged in sum.
    """
    n_cells = cells.count()
    values = _gathered(cut_lineage(_per_value(_gathered(cells, n_cells), dims, "tokens")), n_cells)
    power = F.pow("tokens", F.lit(exponent))
    total = values.where(F.col("dimension") == dims[0]).agg(F.sum("tokens")).first()[0] or 0
    factors = dict.fromkeys(dims, 0.0)
    open_dims = set(dims) if total else set()
    while open_dims:
        factor = F.create_map(*[F.lit(x) for pair in factors.items() for x in pair])[F.col("dimension")]
        whole = F.col("tokens") <= factor * power
        sums = values.groupBy("dimension").agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("whole"),
            F.sum(F.when(whole, 0.0).otherwise(power)).alias("shared"),
            F.count_if(whole).alias("n"), F.sum(power).alias("all"),
            F.sum(F.when(whole, power).otherwise(0.0)).alias("small"),
        ).collect()
        for r in sums:
            d = r["dimension"]
            # Values kept whole leave more to the others, so the factor only grows.
            new = (budget * total - r["whole"]) / r["shared"] if r["shared"] else factors[d]
            if new > factors[d] * (1 + 1e-9):
                factors[d] = new
            elif d in open_dims:
                open_dims.remove(d)
                short = budget * total * r["small"] / r["all"] - r["whole"]
                if r["n"]:
                    log.warning("%s: %d values are kept whole and stay %.0f tokens below their target",
                                d, r["n"], short)
    for d in dims:
        held = F.sum("tokens").over(Window.partitionBy(d))
        cells = cells.withColumn(f"due_{d}", F.least(held, F.lit(factors[d]) * F.pow(held, F.lit(exponent))))
    return cells


def rake(cells: DataFrame, dims: list[str]) -> DataFrame:
    """``cells`` with ``chance``, from 0 to 1, so that each value keeps the tokens in its ``due_`` column.

    A chance is the product of one factor per marginal, cut at 1; what a full
    cell can't give, the other cells of its value do. If the amounts contradict
    each other, no chances can meet them; the fit then stops when the tokens out
    of place no longer fall and returns that best fit.
    """
    n_cells = cells.count()
    fitted = _gathered(cells, n_cells).withColumn("factor", F.lit(1.0))
    chance = F.least(F.lit(1.0), "factor")
    last = float("inf")
    while True:
        for _ in range(SWEEPS):
            for d in dims:
                one = Window.partitionBy(d)
                full = F.sum(F.when(F.col("factor") >= 1, F.col("tokens")).otherwise(0)).over(one)
                free = F.sum(F.when(F.col("factor") < 1, F.col("tokens") * F.col("factor")).otherwise(0.0)).over(one)
                due = F.col(f"due_{d}")
                # Upwards only the free cells can grow; downwards all of them shrink.
                step = F.when(due < full + free, due / (full + free)).when(free > 0, (due - full) / free).otherwise(1.0)
                fitted = fitted.withColumn("factor", F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.col("factor") * step)))
        fitted = _gathered(cut_lineage(fitted), n_cells)
        kept = F.sum(F.col("tokens") * chance)
        errors = [
            fitted.groupBy(d).agg(F.abs(kept - F.first(f"due_{d}")).alias("e"), F.first(f"due_{d}").alias("due"))
            for d in dims
        ]
        error = max(e.agg(F.sum("e") / F.sum("due")).first()[0] or 0.0 for e in errors)
        if error < TOLERANCE or error > 0.99 * last:
            return fitted.withColumn("chance", chance)
        last = error


def mix_to_targets(docs: DataFrame, text: str, id_col: str, dims: dict[str, Column],
                   exponent: float = 0.7, seed: str = "mix", budget: float = BUDGET) -> DataFrame:
    """``docs`` with ``keep_probability`` and ``kept``, in place of older columns of these names.

    ``dims`` names the marginals and how to compute them; null is a value of
    its own. ``budget`` is the share of all tokens to keep, whatever the sizes of
    the values are. Documents without words count as one token, so each cell has a
    weight. The draw is a hash of id and text: repeated rows share one fate,
    and a second run keeps the same documents.
    """
    names = list(dims)
    keys = {d: unused(docs, f"_dim_{d}") for d in names}
    keyed = docs
    for d, value in dims.items():
        # A marker keeps null apart from every text, and equal keys joinable.
        keyed = keyed.withColumn(keys[d], F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")))
    tokens = F.greatest(token_count(F.col(f"`{text}`")), F.lit(1))
    cells = cut_lineage(
        keyed.select(*[F.col(k).alias(d) for d, k in keys.items()], tokens.alias("tokens"))
        .groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    )
    fitted = rake(deal_budget(cells, names, exponent, budget), names)
    chance = unused(docs, "_chance")
    lookup = fitted.select(*[F.col(d).alias(k) for d, k in keys.items()], F.col("chance").alias(chance))
    size = cells.count() * ROW_BYTES
    joined = join_lookup(keyed, lookup, list(keys.values()), "left", size)
    # A hash of the row below 2^52, compared with the same share of that range.
    draw = F.pmod(F.xxhash64(F.lit(seed), f"`{id_col}`", f"`{text}`"), F.lit(1 << 52))
    kept = draw < F.col(chance) * F.lit(float(1 << 52))
    out = replace_column(joined.withColumn(chance + "_kept", kept), "keep_probability", F.col(chance))
    out = replace_column(out, "kept", F.col(chance + "_kept"))
    return out.drop(chance, chance + "_kept", *keys.values())
