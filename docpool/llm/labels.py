"""Labelled training texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TEXTS = 6000


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no classifier may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id",
                    text: str = "text", max_texts: int = MAX_TEXTS) -> list[tuple[bytes, int]]:
    """At most ``max_texts`` texts with their 0/1 label, none of them held out.

    A hash of the id picks the labels first, so only the texts that are used
    leave the scan. Null ids, labels and texts are left out.
    """
    key = F.col(f"`{doc_id}`")
    picked = (
        labels.where(key.isNotNull() & F.col(label).isin(0, 1) & ~held_out(key))
        .select(key.alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_texts)
    )
    rows = (
        docs.select(key.alias("id"), F.col(f"`{text}`").alias("text"))
        .join(F.broadcast(picked), "id")
        .where(F.col("text").isNotNull())
        .limit(max_texts)
    )
    return sorted((r.text.encode(), r.label) for r in rows.collect())
