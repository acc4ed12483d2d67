"""Term profiles of advertisers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpool.functions.arrays import with_value_counts
from docpool.functions.time import utc_month
from docpool.operators.counts import smoothed_idf
from docpool.runtime import cut_lineage, join_lookup


def term_drift(ads: DataFrame, owner: str = "advertiser_id", posted: str = "posted_at") -> DataFrame:
    """``(owner, month, n_ads, prev_month, cosine_prev)`` of ads with their ``words``.

    A month's profile weighs each term by its occurrences and its IDF over all
    ads; it is compared with the owner's latest earlier profile that isn't empty.
    Empty words count nowhere.

    A profile is never gathered in one place. Each term looks back at the month in
    which its owner used it last, which puts one owner's terms in many tasks, and
    only sums for pairs of months remain.
    """
    month = utc_month(F.col(posted)).alias("month")
    counted = with_value_counts(ads.select(owner, month, "words"), "words", "counts", "term")
    # One row for each ad counts the ads; it has no term.
    entries = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).cast("long").alias("count"))),
                       F.filter("counts", lambda c: c["term"] != ""))
    used = cut_lineage(counted.select(owner, "month", F.inline_outer(entries)).groupBy(owner, "month", "term").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("in_ads")))
    months = used.where(F.col("term").isNull()).select(owner, "month", F.col("count").alias("n_ads"))
    terms = used.where(F.col("term").isNotNull())

    n_ads = months.agg(F.sum("n_ads")).first()[0] or 0
    idf = cut_lineage(terms.groupBy("term").agg(smoothed_idf(F.sum("in_ads"), n_ads).alias("idf")))
    size = idf.agg(F.sum(F.octet_length("term") + 40)).first()[0] or 0
    weights = join_lookup(terms, idf, "term", "inner", size).select(
        owner, "term", "month", (F.col("count") * F.col("idf")).alias("weight")).where("weight != 0")

    back = Window.partitionBy(owner, "term").orderBy("month")
    pairs = cut_lineage(
        weights.withColumn("last_month", F.lag("month").over(back)).withColumn("last_weight", F.lag("weight").over(back))
        .groupBy(owner, "month", "last_month")
        .agg(F.sum(F.col("weight") * F.col("weight")).alias("square"), F.sum(F.col("weight") * F.col("last_weight")).alias("shared")))
    squares = pairs.groupBy(owner, "month").agg(F.sum("square").alias("square"))
    earlier = Window.partitionBy(owner).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = months.join(squares, [owner, "month"], "left").select(
        owner, "month", "n_ads", "square",
        F.last(F.when(F.col("square").isNotNull(), F.col("month")), ignorenulls=True).over(earlier).alias("prev_month"),
        F.last("square", ignorenulls=True).over(earlier).alias("prev_square"))
    shared = pairs.where("last_month IS NOT NULL").select(owner, "month", F.col("last_month").alias("prev_month"), "shared")
    cosine = F.coalesce("shared", F.lit(0.0)) / F.sqrt("square") / F.sqrt("prev_square")
    return compared.join(shared, [owner, "month", "prev_month"], "left").select(
        owner, "month", "n_ads", "prev_month", cosine.alias("cosine_prev"))
