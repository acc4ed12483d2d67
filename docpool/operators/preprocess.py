"""Corpus preparation: punctuation removal, tokenization, stop words and number masking.

All steps are projections: one output row per input row, no shuffle, and
the scan reads only the id and text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.functions import text as T
from docpool.functions.arrays import with_summed_counts


def strip_punctuation(df: DataFrame, id_col: str = "ad_id", doc_col: str = "body") -> DataFrame:
    """``(id, doc)``: the text with every Unicode punctuation character deleted."""
    return df.select(F.col(id_col), T.strip_punctuation(F.col(doc_col)).alias("doc"))


def tokenize(df: DataFrame, id_col: str = "ad_id", doc_col: str = "body") -> DataFrame:
    """``(id, tokens)``: the stripped text lowercased and split at single white-space characters."""
    return df.select(F.col(id_col), T.tokenize(T.strip_punctuation(F.col(doc_col))).alias("tokens"))


def remove_stop_words(
    df: DataFrame, id_col: str = "ad_id", doc_col: str = "body", language: str = "english"
) -> DataFrame:
    """``(id, words)``: tokens without the stop words of ``language``."""
    tokens = T.tokenize(T.strip_punctuation(F.col(doc_col)))
    return df.select(F.col(id_col), T.remove_stop_words(tokens, language).alias("words"))


def mask_numbers(df: DataFrame, id_col: str = "ad_id", doc_col: str = "body") -> DataFrame:
    """``(id, words)``: tokens with every all-digit token replaced by ``NUM``."""
    tokens = T.tokenize(T.strip_punctuation(F.col(doc_col)))
    return df.select(F.col(id_col), T.mask_numbers(tokens).alias("words"))


def preprocess(
    df: DataFrame,
    id_col: str = "ad_id",
    doc_col: str = "body",
    remove_stop_words: bool = True,
    replace_numbers: bool = False,
    language: str = "english",
) -> DataFrame:
    """Full cleaning in a fixed order: strip, tokenize, optional stop words, optional masking.

    Columns: ``id, doc, words`` with stop words kept; ``id, doc, tokens, words``
    with them removed; ``id, words`` when numbers are masked.
    """
    doc = T.strip_punctuation(F.col(doc_col))
    base = df.select(F.col(id_col), doc.alias("doc"))
    base = base.withColumn("tokens", T.tokenize(F.col("doc")))
    if remove_stop_words:
        out = base.withColumn("words", T.remove_stop_words(F.col("tokens"), language))
    else:
        out = base.withColumnRenamed("tokens", "words")
    if replace_numbers:
        return out.select(F.col(id_col), T.mask_numbers(F.col("words")).alias("words"))
    return out


def scoring_words(
    df: DataFrame, id_col: str = "ad_id", doc_col: str = "body", language: str = "english", keep=()
) -> DataFrame:
    """``(id, *keep, words)``: the stop-word-free tokens used for weighting and pooling."""
    words = T.remove_stop_words(T.tokenize(T.strip_punctuation(F.col(doc_col))), language)
    return df.select(F.col(id_col), *[F.col(c) for c in keep], words.alias("words"))


def boosted_counts(
    df: DataFrame, boosts: dict[str, float], id_col: str = "ad_id", language: str = "english"
) -> DataFrame:
    """``(id, words, counts)`` over several text columns, each occurrence counting as its column's boost.

    ``words`` holds the scoring words of all columns one after the other,
    ``counts`` each distinct word with its boosted count, sorted by word.
    """
    def weighed(column: str, boost: float):
        return F.transform(column, lambda w: F.struct(w.alias("term"), F.lit(float(boost)).alias("count")))

    words = [T.remove_stop_words(T.tokenize(T.strip_punctuation(F.col(c))), language).alias(f"_w{i}") for i, c in enumerate(boosts)]
    cleaned = df.select(id_col, *words)
    entries = F.concat(*[weighed(f"_w{i}", b) for i, b in enumerate(boosts.values())])
    every = F.concat(*[F.col(f"_w{i}") for i in range(len(boosts))])
    counted = with_summed_counts(cleaned.select(id_col, every.alias("words"), entries.alias("_e")), "_e", "counts")
    return counted.select(id_col, "words", "counts")


def training_words(df: DataFrame, id_col: str = "ad_id", doc_col: str = "body") -> DataFrame:
    """``(id, words)``: tokens with stop words and numbers kept, as used to train word vectors."""
    return df.select(F.col(id_col), T.tokenize(T.strip_punctuation(F.col(doc_col))).alias("words"))


def preprocess_by_language(
    df: DataFrame, id_col: str = "ad_id", doc_col: str = "body", lang_col: str = "lang", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(id, *keep, stop_list, words)``: each row's stop words removed in its own declared language.

    The language code is trimmed and lowercased; ``en``, ``fr``, ``de`` and ``es``
    select Spark's English, French, German and Spanish lists, and any other
    value removes nothing.
    """
    lang = T.normalized_lang(F.col(lang_col))
    stop_list = F.lit(None).cast("string")
    for code, name in T.LANGUAGE_STOP_LISTS.items():
        stop_list = F.when(lang == code, F.lit(name)).otherwise(stop_list)
    tokens = T.tokenize(T.strip_punctuation(F.col(doc_col)))
    words = F.col("_tokens")
    for code, name in T.LANGUAGE_STOP_LISTS.items():
        words = F.when(F.col("stop_list") == name, T.remove_stop_words(F.col("_tokens"), name)).otherwise(words)
    return (
        df.select(F.col(id_col), *keep, stop_list.alias("stop_list"), tokens.alias("_tokens"))
        .select(F.col(id_col), *keep, "stop_list", words.alias("words"))
    )


def document_token_stats(df: DataFrame, id_col: str = "ad_id", doc_col: str = "body") -> DataFrame:
    """Per-row token counts before and after stop-word removal, distinct, empty and digit words."""
    tokens = T.tokenize(T.strip_punctuation(F.col(doc_col)))
    base = df.select(F.col(id_col), tokens.alias("tokens")).withColumn(
        "words", T.remove_stop_words(F.col("tokens"))
    )
    w = F.col("words")
    return base.select(
        F.col(id_col),
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.size(w).cast("bigint").alias("n_words"),
        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct"),
        F.size(F.filter(w, lambda x: x == "")).cast("bigint").alias("n_empty"),
        F.size(F.filter(w, lambda x: T.is_digits(x))).cast("bigint").alias("n_digits"),
    )
