"""Groups of near-duplicate documents by MinHash bands and sequential verification.

A document's set holds its distinct runs of ``SHINGLE`` words. Documents with
equal sets form a class, and only the class with its smallest id goes on. 128
minimum hashes per class form 32 bands; classes that agree on a band are
candidates. At a similarity of 0.8, all 32 bands differ for one pair in 20
million.

Candidates are verified in two steps. Their signatures are compared batch by
batch, and a pair is dropped once the posterior probability that its
similarity reaches the threshold falls below ``MISS``. What survives is
compared on the full sets.

Signatures can't tell a similarity of 0.7 from 0.8 for sure. Where very many
documents are that close, parity bits of the sets give a lower bound for the
number of shingles that two sets don't share, which drops no similar pair.

A bucket is not expanded into all its pairs. Each member first meets one leader,
and those that prove similar become one component. Only buckets that still hold
several components are then compared in full, in blocks of bounded size and
between components alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.llm.rows import stored, texts
from docpool.llm.words import mix, sequence_hashes, word_hashes
from docpool.operators.grouping import connected_components
from docpool.runtime import cut_lineage

SHINGLE = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 16
MISS = 1e-6
BLOCK = 512
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(text: bytes, length: int) -> set[bytes]:
    """Distinct runs of ``length`` words of the text, lower-cased in A-Z; a shorter text is one run."""
    words = text.lower().split()
    if len(words) <= length:
        return {b" ".join(words)} if words else set()
    return {b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)}


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of ``HASHES`` minimum hashes, packed into one 64-bit number per band."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 4096):
        moved = short[None, start:start + 4096] * _FACTORS[:, None]
        moved ^= moved >> np.uint32(15)
        least = np.minimum(least, moved.min(axis=1))
    # Minimum hashes of long texts are all small numbers; mixing makes their low bits differ.
    return mix(least.astype(np.uint64)).astype(np.uint16).view(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """2048 bits, each telling whether an odd number of shingles falls on it, as 32 numbers."""
    counts = np.bincount((shingles & np.uint64(2047)).astype(np.int64), minlength=2048)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketch(length: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("signature", pa.list_(pa.int64())),
                        ("parities", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, first, second, signatures, parities = batch.column(0), [], [], [], [], []
            for text in texts(batch, batch.schema.names[1]):
                words = word_hashes(text.lower())
                found = np.unique(sequence_hashes(words, min(length, len(words)) or 1))
                counts.append(len(found))
                first.append(int(found.sum(dtype=np.uint64).astype(np.int64)))
                second.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)))
                signatures.append(_signature(found) if len(found) else None)
                parities.append(_parities(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(signatures, schema.field("signature").type),
                 pa.array(parities, schema.field("parities").type)],
                schema=schema)

    return run


@cache
def least_agreement(percent: int) -> tuple[int, ...]:
    """For each number of batches seen, the fewest equal hashes that keep a pair.

    With a uniform prior, the similarity after m of n equal hashes follows a
    beta distribution. The limit is the smallest m whose probability of a
    similarity of ``percent`` or more is at least ``MISS``.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    high = grid >= percent / 100
    limits = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        limits.append(int(np.argmax(weight[:, high].sum(axis=1) >= MISS * weight.sum(axis=1))))
    return tuple(limits)


def _may_reach(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the pairs that stay after every batch of hashes; rows are signatures."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), np.int64)
    for step, limit in enumerate(least_agreement(percent)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = equal >= limit
        alive, equal = alive[keep], equal[keep]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(-1, HASHES)


def _prune(percent: int):
    """Rows (a, b, signature of a, signature of b) to the pairs (a, b) that may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = pa.array(_may_reach(_matrix(batch.column(2)), _matrix(batch.column(3)), percent))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(alive) for i in (0, 1)], names=["a", "b"])

    return run


def _confirm(percent: int, length: int):
    """Rows (a, b, text of a, text of b) to the pairs whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, set()
        for batch in batches:
            good = []
            leaders = batch.column(1).to_pylist()
            for row, (x, y) in enumerate(zip(texts(batch, "text_a"), texts(batch, "text_b"))):
                if leaders[row] != last:
                    last, own = leaders[row], shingle_set(y, length)
                other = shingle_set(x, length)
                both = len(own & other)
                if 100 * both >= percent * (len(own) + len(other) - both):
                    good.append(row)
            at = pa.array(good, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(i).take(at) for i in (0, 1)], names=["a", "b"])

    return run


def _compare_blocks(percent: int):
    """All members of two blocks of a bucket, component by component, against each other."""
    def run(table: pa.Table) -> pa.Table:
        ids, parts, bands, side = (table[c].to_numpy() for c in ("id", "component", "band", "side"))
        signature = _matrix(table["signature"].combine_chunks())
        parities = table["parities"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 32)
        sizes = table["n_shingles"].to_numpy()
        keys = signature.view(np.uint64)
        left = np.flatnonzero(side <= 1)
        right = np.flatnonzero(side >= 1)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in left.tolist():
            js = right[parts[right] != parts[i]]
            js = js[(side[i] == 0) | (ids[js] > ids[i])]
            # A pair that shares several bands is compared in the first one only.
            js = js[(keys[js] == keys[i]).argmax(axis=1) == bands[i]]
            js = js[_may_reach(signature[js], np.broadcast_to(signature[i], (len(js), HASHES)), percent)]
            # Each bit that differs stands for a shingle in one set only; similar sets have few of those.
            apart = np.bitwise_count(parities[js] ^ parities[i]).sum(axis=1, dtype=np.int64)
            js = js[apart * (100 + percent) <= (100 - percent) * (sizes[js] + sizes[i])]
            a.append(np.maximum(ids[js], ids[i]))
            b.append(np.minimum(ids[js], ids[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                              percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document; the id must be a whole number.

    Documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union; a component is named by its smallest id. A
    document without words (or null) has an empty set and is alone in its
    component. A document of fewer than ``shingle`` words is one run. Repeated
    rows give equal rows; different texts need different ids. A row with a null
    id links nothing: it gets the component of an equal set, or null.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    sketches = cut_lineage(source.mapInArrow(
        _sketch(shingle), "id long, n_shingles long, set_a long, set_b long, "
        "signature array<long>, parities array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = usable.groupBy(*same).agg(F.min("id").alias("class"))
    members = cut_lineage(
        usable.join(classes, same).where(F.col("id") == F.col("class")).select(
            "id", "n_shingles", "signature", "parities").distinct())
    links = _similar_classes(source, members, percent, shingle)
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        *same, F.coalesce("component", "class").alias("component_id"))
    return sketches.join(named, same, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _similar_classes(source: DataFrame, members: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links between classes that give the same components as all similar pairs would."""
    banded = members.select("id", F.posexplode("signature").alias("band", "key"))
    full = banded.groupBy("band", "key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = cut_lineage(banded.join(full.select("band", "key"), ["band", "key"]))
    involved = buckets.select("id").distinct()
    wanted = stored(source.join(involved, "id", "left_semi"), "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        signed = members.select("id", "signature")
        both = (
            pairs.join(signed.toDF("a", "signature_a"), "a").join(signed.toDF("b", "signature_b"), "b")
            .select("a", "b", "signature_a", "signature_b")
        )
        return confirmed(both.mapInArrow(_prune(percent), "a long, b long"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(wanted.toDF("a", "text_a"), "a").join(wanted.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return both.mapInArrow(_confirm(percent, shingle), "a long, b long")

    leaders = buckets.groupBy("band", "key").agg(F.min("id").alias("b"))
    pairs = buckets.join(leaders, ["band", "key"]).where("id > b").select(F.col("id").alias("a"), "b").distinct()
    links = cut_lineage(verified(pairs))
    rest = _block_pairs(_open_buckets(buckets, links).join(members, "id"))
    found = rest.groupBy("band", "key", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")
    return links.unionByName(cut_lineage(confirmed(found.distinct())))


def _open_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets that hold several components, each member with its component."""
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    parts = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = parts.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return cut_lineage(parts.join(several.select("band", "key"), ["band", "key"]))


def _block_pairs(parts: DataFrame) -> DataFrame:
    """Every pair of blocks of each bucket; side 0 and 2 are two blocks, 1 is one block with itself."""
    sizes = parts.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = parts.join(sizes, ["band", "key"]).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.select(
        "band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "id", "component", "n_shingles", "signature", "parities",
        F.when(F.col("own") == F.col("other"), 1).when(F.col("own") < F.col("other"), 0).otherwise(2).alias("side"))
