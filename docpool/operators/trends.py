"""Keyword, trend and drift reports, and one-pass sketches of the term distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.functions.arrays import with_value_counts
from docpool.functions.time import utc_month

TOP_K_SALTS = 16


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, salt_of: Column, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, in two stages.

    Each group is first split by a salt and cut to its top ``k`` per salt, so
    no task sorts a whole hot group; the final ranking sees at most
    ``k * salts`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(TOP_K_SALTS)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    stage = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return stage.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k)


def category_keywords(words_df: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` terms per site section by TF-IDF, each section taken as one document.

    ``words_df`` has ``category`` and ``words``; sections are trimmed and
    lowercased, empty ones dropped, and empty-string words ignored.
    """
    sec = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    base = words_df.where(F.col("category").isNotNull()).select(sec.alias("section"), "words").where(F.col("section") != "")
    n_sections = base.select("section").distinct().count()
    words = F.filter(F.coalesce("words", F.array().cast("array<string>")), lambda w: w != "")
    tc = with_value_counts(base.select("section", words.alias("_w")), "_w", "_tc", "term")
    occ = (
        tc.select("section", F.inline_outer("_tc"))
        .where(F.col("count").isNotNull())
        .groupBy("section", "term")
        .agg(F.sum("count").alias("occ"))
    )
    totals = occ.groupBy("section").agg(F.sum("occ").alias("_total"))
    dfs = occ.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    scored = occ.join(totals, "section").join(dfs, "term").withColumn(
        "score", F.col("occ") / F.col("_total") * F.log((F.lit(n_sections) + 1) / (F.col("_df") + 1))
    )
    top = top_k_per_group(scored, ["section"], [F.desc("score"), F.asc("term")], k, F.hash("term"))
    return top.select(F.col("section").alias("category"), "rank", "term", "score")


def rising_terms(ads: DataFrame, k: int = 10) -> DataFrame:
    """Per posting month, the ``k`` terms whose share of ads rose most over the month before.

    ``ads`` has ``posted_at`` and ``words``; months without ads in the
    previous calendar month give no rows.
    """
    month = utc_month(F.col("posted_at"))
    base = ads.select(month.alias("month"), F.array_distinct(F.filter(F.coalesce("words", F.array().cast("array<string>")), lambda w: w != "")).alias("_t"))
    per_month = base.groupBy("month").agg(F.count(F.lit(1)).alias("_ads"))
    counts = (
        base.select("month", F.explode_outer("_t").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("month", "term")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    shares = counts.join(per_month, "month").select("month", "term", (F.col("_n") / F.col("_ads")).alias("share"))
    prev = shares.select(F.add_months("month", 1).alias("month"), "term", F.col("share").alias("_prev"))
    months_with_prev = per_month.select(F.add_months("month", 1).alias("month"))
    cur = shares.join(months_with_prev, "month", "left_semi").join(prev, ["month", "term"], "left")
    cur = cur.withColumn("prev_share", F.coalesce("_prev", F.lit(0.0))).withColumn("rise", F.col("share") - F.col("prev_share"))
    top = top_k_per_group(cur.where(F.col("rise") > 0), ["month"], [F.desc("rise"), F.asc("term")], k, F.hash("term"))
    return top.select("month", "rank", "term", "share", "prev_share", "rise")


def embedding_drift_by_month(ads: DataFrame, dim: int) -> DataFrame:
    """Per posting month: ads, all-zero vectors, mean of the others and its cosine to the last mean."""
    month = utc_month(F.col("posted_at"))
    zero = V.is_all_zero(F.col("vec"))
    base = ads.select(month.alias("month"), "vec", zero.alias("_zero"))
    agg = base.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ads"),
        F.count_if("_zero").alias("n_zero"),
        *V.element_sums(F.when(~F.col("_zero"), F.col("vec")), dim),
    )
    used = (F.col("n_ads") - F.col("n_zero")).cast("double")
    monthly = agg.select(
        "month", "n_ads", "n_zero",
        F.when(used > 0, F.transform(V.assemble(dim), lambda x: x / used)).alias("mean_vec"),
    )
    # One row per month: a window over the whole (small) monthly table.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("mean_vec", ignorenulls=True).over(w)
    with_prev = monthly.withColumn("_prev", prev)
    na, nb = V.norm(F.col("mean_vec")), V.norm(F.col("_prev"))
    cos = F.when(
        F.col("mean_vec").isNotNull() & F.col("_prev").isNotNull() & (na > 0) & (nb > 0),
        V.dot(F.col("mean_vec"), F.col("_prev")) / (na * nb),
    )
    return with_prev.select("month", F.col("n_ads").cast("bigint"), F.col("n_zero").cast("bigint"), "mean_vec", cos.alias("cosine_prev"))


def top_corpus_terms(words_df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most rows, ties by term, ranked from 1."""
    from docpool.operators.terms import term_totals

    top = term_totals(words_df).orderBy(F.desc("df"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select("term", "df", F.row_number().over(w).cast("int").alias("rank"))


def top_terms_per_row(weights: DataFrame, id_col: str = "ad_id", weights_col: str = "tfidf", k: int = 10) -> DataFrame:
    """Each row's ``k`` highest-weighted terms, ties by term, sorted inside the row."""
    ordered = F.array_sort(
        F.coalesce(F.col(weights_col), F.array()),
        lambda a, b: F.when(a["weight"] > b["weight"], -1)
        .when(a["weight"] < b["weight"], 1)
        .when(a["term"] < b["term"], -1)
        .when(a["term"] > b["term"], 1)
        .otherwise(0),
    )
    return weights.select(F.col(id_col), F.transform(F.slice(ordered, 1, k), lambda e: e["term"]).alias("top_terms"))


def approx_distinct_terms(words_df: DataFrame, group_col: str = "category", rsd: float = 0.01) -> DataFrame:
    """Per raw group value: exact row count and an HyperLogLog estimate of distinct terms."""
    ex = words_df.select(group_col, F.posexplode_outer(F.coalesce("words", F.array().cast("array<string>"))).alias("_pos", "term"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return ex.groupBy(group_col).agg(
        F.count_if(first).alias("n_rows"),
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"),
    )


def approx_top_terms(words_df: DataFrame, min_share: float = 0.0015, tracked: int = 16384) -> DataFrame:
    """Heavy-hitter terms from one pass of a mergeable frequent-items sketch.

    With ``tracked`` counters the count error stays near ``3.5 / tracked`` of
    all words; terms whose estimate reaches ``min_share`` of all words are
    returned. A share within twice that error is refused, as terms could be lost.
    """
    if min_share < 7 / tracked:
        raise ValueError(f"a share of {min_share} needs more than {tracked} counters")
    max_items = min(tracked, math.ceil(2 / min_share))
    words = F.explode_outer(F.coalesce("words", F.array().cast("array<string>"))).alias("term")
    ex = words_df.select(words)
    agg = ex.agg(
        F.count("term").alias("_T"),
        F.expr(f"approx_top_k(term, {int(max_items)}, {int(tracked)})").alias("_top"),
    )
    items = agg.select("_T", F.explode("_top").alias("_i")).select(
        "_T", F.col("_i.item").alias("term"), F.col("_i.count").cast("bigint").alias("est_count")
    )
    return items.where(F.col("est_count") >= F.lit(min_share) * F.col("_T")).select("term", "est_count")
