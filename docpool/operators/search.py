"""Free-text search over ad vectors by cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.operators import preprocess as PP
from docpool.operators.pooling import Dictionary, embed_mean


def query_vector(spark, text: str, dictionary: Dictionary) -> list[float]:
    """The dictionary-mean vector of ``text``, cleaned like an ad body (``dim`` numbers)."""
    one = spark.createDataFrame([(0, text)], "ad_id bigint, body string")
    return list(embed_mean(PP.scoring_words(one), dictionary).first()["vec"])


def search_by_text(ads: DataFrame, dictionary: Dictionary, text: str, k: int = 10) -> DataFrame:
    """``(rank, ad_id, cosine)``: the ``k`` ads closest in cosine to the query text.

    Ads whose vector is all zeros are left out; an all-zero query gives no
    rows. Each partition keeps its own top ``k`` before the final merge.
    """
    spark = ads.sparkSession
    q = query_vector(spark, text, dictionary)
    qnorm = float(sum(x * x for x in q)) ** 0.5
    vecs = embed_mean(PP.scoring_words(ads), dictionary)
    if qnorm == 0.0:
        return spark.createDataFrame([], "rank int, ad_id bigint, cosine double")
    qv = F.array(*[F.lit(float(x)) for x in q])
    scored = vecs.where(~V.is_all_zero(F.col("vec"))).select(
        "ad_id", (V.dot(F.col("vec"), qv) / (V.norm(F.col("vec")) * F.lit(qnorm))).alias("cosine")
    )
    top = scored.orderBy(F.desc("cosine"), F.asc("ad_id")).limit(k)
    w = Window.orderBy(F.desc("cosine"), F.asc("ad_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ad_id", "cosine")
