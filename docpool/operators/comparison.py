"""Which kind of document vector keeps texts that belong together apart from the rest?

Each ad gives two documents, its title and its body. A good vector puts a title
closer to its own body than to the bodies of other ads. The mean similarity over all
pairs of titles and bodies needs no pairs: for unit vectors, the sum of all dot
products is the dot product of the two sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.runtime import where_computed


def text_parts(ads: DataFrame, id_col: str = "ad_id", parts: tuple[str, str] = ("title", "body")) -> DataFrame:
    """``(id, part, text)``: both texts of every ad as documents of one corpus, nulls included."""
    both = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("text")) for p in parts])
    return ads.select(id_col, F.inline(both))


def own_and_other_similarity(
    vectors: DataFrame, dim: int, id_col: str = "ad_id", parts: tuple[str, str] = ("title", "body")
) -> DataFrame:
    """``(n_ads, own_cosine, other_cosine)`` of a table ``(id, part, vec)`` with two rows for each id.

    Only ads whose two vectors are both non-zero are compared. ``own_cosine`` is
    the mean cosine of an ad's two vectors, ``other_cosine`` that of all pairs of
    one ad's first with another ad's second vector. A mean over nothing is null.
    """
    # Each part is pooled for its own side of the join, so no vector is stored or pooled twice.
    first, second = (
        where_computed(vectors.where(F.col("part") == p), F.exists("vec", lambda x: x != 0.0)).select(
            id_col, F.col("vec").alias(n), V.norm(F.col("vec")).alias(f"{n}_norm"))
        for p, n in zip(parts, ("a", "b"))
    )
    a, b = F.col("a"), F.col("b")
    sums = first.join(second, id_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(V.dot(a, b) / F.col("a_norm") / F.col("b_norm")).alias("own"),
        *V.element_sums(a, dim, 1 / F.col("a_norm"), "_a"), *V.element_sums(b, dim, 1 / F.col("b_norm"), "_b"),
    )
    n = F.col("n")
    every = V.dot(V.assemble(dim, "_a"), V.assemble(dim, "_b"))
    return sums.select(
        n.alias("n_ads"),
        F.when(n > 0, F.col("own") / n).alias("own_cosine"),
        F.when(n > 1, (every - F.col("own")) / (n * (n - 1))).alias("other_cosine"),
    )
