"""The sentence of each ad that is closest in meaning to the whole ad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.operators.pooling import Dictionary, embed_mean
from docpool.operators.preprocess import scoring_words
from docpool.runtime import cut_lineage

EQUAL = 1e-12


def sentences(text: Column) -> Column:
    """The text cut at line ends and at white space after ``.``, ``!`` or ``?``; blank parts are dropped."""
    parts = F.transform(F.split(text, r"[\n\r]|(?<=[.!?])\s"), lambda s: F.regexp_replace(s, r"\A\s+|\s+\z", ""))
    return F.coalesce(F.filter(parts, lambda s: s != ""), F.array().cast("array<string>"))


def key_sentences(ads: DataFrame, dictionary: Dictionary, id_col: str = "ad_id", text_col: str = "body") -> DataFrame:
    """``(id, n_sentences, position, sentence, cosine)`` for each ad; ids must be unique.

    ``sentence`` has the highest cosine between its own mean word vector and that
    of the whole text, the earliest of equal ones. It is null where no sentence, or
    not the text itself, has a known word.
    """
    split = cut_lineage(ads.select(id_col, F.col(text_col).alias("text"), sentences(F.col(text_col)).alias("sentences")))
    # Position 0 is the whole text.
    parts = split.select(id_col, F.posexplode(F.concat(F.array("text"), "sentences")).alias("position", "text"))
    vectors = cut_lineage(embed_mean(scoring_words(parts, id_col, "text", keep=("position",)), dictionary, id_col, carry=("position",)))
    known = vectors.where(~V.is_all_zero(F.col("vec")))
    whole = known.where("position = 0").select(id_col, F.col("vec").alias("whole"))
    cosine = V.dot(F.col("vec"), F.col("whole")) / V.norm(F.col("vec")) / V.norm(F.col("whole"))
    scored = known.where("position > 0").join(whole, id_col).select(id_col, F.struct("position", cosine.alias("cosine")).alias("one"))
    ranked = scored.groupBy(id_col).agg(F.max("one.cosine").alias("highest"), F.collect_list("one").alias("every"))
    best = ranked.select(id_col, F.array_min(F.filter("every", lambda s: s["cosine"] >= F.col("highest") - EQUAL)).alias("best"))
    return split.join(best, id_col, "left").select(
        id_col, F.size("sentences").alias("n_sentences"), "best.position",
        F.get("sentences", F.col("best.position") - 1).alias("sentence"), "best.cosine")
