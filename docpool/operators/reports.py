"""Data-quality and profiling reports over the crawled corpus and stored vectors.

All of them are aggregations. Counts per key use partial aggregation, so a
hot advertiser or language costs one partial row per partition; distinct
counts go through Spark's two-level distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.functions import text as T
from docpool.functions import vectors as V
from docpool.functions.arrays import with_value_counts
from docpool.functions.time import utc_day
from docpool.operators.pooling import Dictionary
from docpool.operators.versions import latest_ad_versions
from docpool.runtime import join_lookup, where_computed

LATE_CRAWL_SECONDS = 30 * 86400


def crawl_daily_stats(posts: DataFrame) -> DataFrame:
    """Per UTC crawl day: rows, distinct ads, exact copies, re-posts, late crawls, unusable bodies.

    Rows equal in ``(ad_id, crawled_at)`` are copies of each other, so copies
    are counted per such pair. A pair is a re-post when the same ad has an
    earlier crawl anywhere in the table.
    """
    late = (F.unix_micros("crawled_at") - F.unix_micros("posted_at")) > F.lit(LATE_CRAWL_SECONDS * 1_000_000)
    empty = F.col("body").isNull() | ~F.col("body").rlike(r"[\p{L}\p{Nd}]")
    pairs = posts.groupBy("ad_id", "crawled_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("late"),
        F.count_if(empty).alias("empty_body"),
    )
    first_crawl = posts.groupBy("ad_id").agg(F.min("crawled_at").alias("_first"))
    flagged = pairs.join(first_crawl, "ad_id").withColumn("day", utc_day(F.col("crawled_at")))
    return flagged.groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("ad_id").alias("n_ads"),
        F.sum(F.col("n") - 1).alias("copies"),
        F.count_if(F.col("crawled_at") > F.col("_first")).alias("reposts"),
        F.sum("late").alias("late"),
        F.sum("empty_body").alias("empty_body"),
    )


# Order in which languages win a tie of stop-word hits.
DETECTION_ORDER = ("en", "fr", "de", "es")
MIN_STOP_WORD_HITS = 3


def lang_mismatch_report(posts: DataFrame) -> DataFrame:
    """Current ads whose declared language differs from the one whose stop words dominate.

    An ad is judged when it has at least three stop-word hits in its detected
    language; a missing declaration always differs.
    """
    current = latest_ad_versions(posts)
    tokens = T.tokenize(T.strip_punctuation(F.col("body")))
    base = current.select("ad_id", T.normalized_lang(F.col("lang")).alias("declared"), tokens.alias("_t"))
    def hits_of(code: str):
        stops = list(T.stop_words(T.LANGUAGE_STOP_LISTS[code]))
        return F.size(F.filter("_t", lambda w: w.isin(stops)))

    hits = {code: hits_of(code) for code in DETECTION_ORDER}
    base = base.select("ad_id", "declared", F.size("_t").cast("bigint").alias("n_tokens"), *[h.alias(f"_h_{c}") for c, h in hits.items()])
    best = F.greatest(*[F.col(f"_h_{c}") for c in DETECTION_ORDER])
    detected = F.lit(None).cast("string")
    for code in reversed(DETECTION_ORDER):
        detected = F.when(F.col(f"_h_{code}") == best, F.lit(code)).otherwise(detected)
    out = base.select("ad_id", "declared", detected.alias("detected"), best.cast("bigint").alias("hits"), "n_tokens")
    return where_computed(
        out,
        (F.col("hits") >= MIN_STOP_WORD_HITS)
        & (F.col("declared").isNull() | (F.col("declared") != F.col("detected"))),
    )


def advertiser_posting_profile(posts: DataFrame) -> DataFrame:
    """Per advertiser: volume, distinct ads and versions, posting span, text variety, top section.

    Distinct bodies are compared by their SHA-256 digest, so only 32 bytes per
    ad travel through the shuffle instead of the text.
    """
    volume = posts.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ad_id").alias("n_ads"),
        F.count_distinct("ad_id", "crawled_at").alias("n_versions"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
    )
    current = latest_ad_versions(posts.select("ad_id", "advertiser_id", "crawled_at", "category", "body"))
    bodies = current.groupBy("advertiser_id").agg(F.count_distinct(F.sha2("body", 256)).alias("n_bodies"))
    cat = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    cats = (
        current.select("advertiser_id", cat.alias("cat"))
        .where(F.col("cat").isNotNull() & (F.col("cat") != ""))
        .groupBy("advertiser_id", "cat")
        .count()
        .groupBy("advertiser_id")
        .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("cat"))).alias("_top"))
        .select("advertiser_id", F.col("_top.cat").alias("top_category"))
    )
    return (
        volume.join(bodies, "advertiser_id", "left")
        .join(cats, "advertiser_id", "left")
        .select(
            "advertiser_id", "n_rows", "n_ads", "n_versions", "first_posted", "last_posted",
            F.coalesce("n_bodies", F.lit(0)).cast("bigint").alias("n_bodies"), "top_category",
        )
    )


def dictionary_coverage(words_df: DataFrame, dictionary: Dictionary, lang_col: str = "lang") -> DataFrame:
    """Per raw language tag: rows, words, and word occurrences the dictionary knows."""
    df = with_value_counts(
        words_df.select(F.col(lang_col), F.coalesce("words", F.array().cast("array<string>")).alias("_w")),
        "_w", "_tc", "word",
    ).withColumn("_n", F.size("_w"))
    ex = df.select(lang_col, "_n", F.posexplode_outer("_tc").alias("_pos", "_e")).select(
        lang_col, "_n", "_pos", F.col("_e.word").alias("word"), F.col("_e.count").alias("count")
    )
    known = dictionary.table.select("word", F.lit(True).alias("_known"))
    ex = join_lookup(ex, known, "word", "left", dictionary.size_bytes)
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    out = ex.groupBy(lang_col).agg(
        F.count_if(first).alias("n_rows"),
        F.coalesce(F.sum(F.when(first, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("count"))), F.lit(0)).cast("bigint").alias("n_known"),
    )
    return out.withColumn(
        "coverage", F.when(F.col("n_words") > 0, F.col("n_known") / F.col("n_words"))
    )


def invalid_vectors(vectors: DataFrame) -> DataFrame:
    """Stored vectors that would corrupt pooling or search, with their reasons.

    The expected length of a model version is the length its non-null
    vectors have most often (the smaller on a tie). Reasons, alphabetical:
    ``length``, ``non_finite``, ``null_vec``, ``null_weight``, ``zero_vec``
    (the last only when there is no other problem).
    """
    lengths = (
        vectors.where(F.col("vec").isNotNull())
        .groupBy("model_version", F.size("vec").alias("_len"))
        .count()
        .groupBy("model_version")
        .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("_len"))).alias("_m"))
        .select(F.col("model_version").alias("_mv"), F.col("_m._len").alias("_expected"))
    )
    v = vectors.join(lengths, vectors["model_version"].eqNullSafe(lengths["_mv"]), "left").select(
        "ad_id", "model_version", "vec", "weight", "_expected"
    )
    vec = F.col("vec")
    has = vec.isNotNull()
    problems = F.array_compact(
        F.array(
            F.when(has & (F.size(vec) != F.coalesce(F.col("_expected"), F.lit(-1))), F.lit("length")),
            F.when(has & ~V.all_finite(vec), F.lit("non_finite")),
            F.when(~has, F.lit("null_vec")),
            F.when(F.col("weight").isNull(), F.lit("null_weight")),
        )
    )
    zero = has & (F.size(vec) > 0) & V.is_all_zero(vec)
    reasons = F.when((F.size(problems) == 0) & zero, F.array(F.lit("zero_vec"))).otherwise(problems)
    return where_computed(v.select("ad_id", "model_version", reasons.alias("reasons")), F.size("reasons") > 0)


def advertiser_weighted_centroids(vectors: DataFrame) -> DataFrame:
    """Per advertiser and model version with a used row: weight sum and weighted mean vector."""
    from docpool.operators.pooling import weighted_vector_sum

    keys = ["advertiser_id", "model_version"]
    sums = weighted_vector_sum(vectors, keys, "vec", F.col("weight"))
    used = vectors.where(F.col("vec").isNotNull() & F.col("weight").isNotNull())
    wsum = used.groupBy(*keys).agg(F.sum("weight").alias("weight_sum"))
    out = sums.where(F.col("n_used") > 0).join(
        wsum, [sums[k].eqNullSafe(wsum[k]) for k in keys]
    ).select(*[sums[k] for k in keys], "weight_sum", "vec")
    mean = F.when(F.col("weight_sum") != 0.0, F.transform("vec", lambda x: x / F.col("weight_sum")))
    return out.select(*keys, "weight_sum", mean.alias("vec"))


def group_mean_vectors(df: DataFrame, key: str, vec_col: str, dim: int, count_name: str = "n_ads") -> DataFrame:
    """Per group: row count and the element-wise mean of a fixed-length vector column."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), *V.element_sums(F.col(vec_col), dim))
    n = F.col(count_name).cast("double")
    return agg.select(key, count_name, F.transform(V.assemble(dim), lambda x: x / n).alias("vec"))
