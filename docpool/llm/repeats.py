"""Places of documents that may repeat in other documents, found without comparing texts.

Of every window (so many bytes or words) the part with the lowest hash is its
anchor. Equal windows have equal anchors, and neighbouring windows mostly share
one, so anchors are far fewer than windows. Only a window whose anchor occurs in
two documents can itself occur in two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.llm.rows import texts

BUCKET_BYTES = 8 << 20
FLUSH = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)


def anchors(parts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each window of ``width`` hashes: where it is, and its first and last window.

    Of equal hashes the leftmost counts, so the choice depends on the window alone.
    """
    if len(parts) < width:
        return (np.zeros(0, np.int64),) * 3
    low = (parts & ~_LOW) | np.arange(len(parts), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    at = (low & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first, np.append(first[1:], len(at)) - 1


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets of about ``BUCKET_BYTES`` of text, so that each fits a task at every size."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return min(-(-total // BUCKET_BYTES) or 1, 2**31 - 1)


def place(codes: np.ndarray, n_buckets: int) -> np.ndarray:
    """An anchor's bucket (high half) and its name in it (low half)."""
    return ((codes >> _HIGH) % np.uint64(n_buckets) << _HIGH | codes & _LOW).astype(np.int64)


def repeated_anchors(docs: DataFrame, codes_of: Callable[[bytes], np.ndarray], n_buckets: int) -> DataFrame:
    """``(id, codes)``: of each document the anchors that other documents have too.

    ``docs`` has the columns ``id`` (long, not null) and ``text``. A chance
    collision of hashes only adds an anchor. An anchor in many documents costs
    its bucket one entry for each batch that holds it, not one for each document.
    """
    row = ("to int, bucket int, settled boolean, codes binary, base long, width int, owners binary")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, owners, n = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for doc, text in zip(ids, texts(batch, "text")):
                own = np.unique(place(codes_of(text), n_buckets))
                codes.append(own)
                owners.append(np.full(len(own), doc))
                n += len(own)
                if n >= FLUSH:
                    yield _sorted_rows(np.concatenate(codes), np.concatenate(owners), n_buckets)
                    codes, owners, n = [], [], 0
        if n:
            yield _sorted_rows(np.concatenate(codes), np.concatenate(owners), n_buckets)

    pairs = docs.select("id", "text").mapInArrow(gather, row).groupBy("to").applyInArrow(
        _shared, "id long, code long")
    return pairs.groupBy("id").agg(F.collect_list("code").alias("codes"))


def _sorted_rows(codes: np.ndarray, owners: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """One row for each bucket and kind of entry.

    An anchor of one document is sent with its owner. An anchor of several is
    sent once without owner, and its owners, which are settled, go elsewhere.
    """
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    new = np.diff(codes, prepend=-1) != 0
    several = ~(new & np.append(new[1:], True))
    salt = int(owners[0] % n_buckets)
    out: list[tuple] = []
    for settled, owned, mask in ((False, True, ~several), (False, False, several & new), (True, True, several)):
        own_codes, own_ids = codes[mask], owners[mask]
        buckets = own_codes >> 32
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
        for lo, hi in zip(cuts, np.append(cuts[1:], len(buckets))):
            bucket, base = int(buckets[lo]), int(own_ids[lo:hi].min())
            offsets = (own_ids[lo:hi] - base).astype(np.uint64)
            offsets = offsets.astype(np.min_scalar_type(int(offsets.max())))
            out.append(((bucket + salt) % n_buckets if settled else bucket, bucket, settled,
                        (own_codes[lo:hi] & 0xFFFFFFFF).astype(np.uint32).tobytes(), base,
                        offsets.itemsize if owned else 0, offsets.tobytes() if owned else b""))
    kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.int32(), pa.binary())
    names = ["to", "bucket", "settled", "codes", "base", "width", "owners"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def _shared(rows: pa.Table) -> pa.Table:
    """The owners of anchors that several batches have, and all settled ones."""
    ids, codes, open_codes, open_ids, owned = [], [], [], [], []
    for r in rows.to_pylist():
        code = np.frombuffer(r["codes"], np.uint32).astype(np.int64) | r["bucket"] << 32
        owner = (np.frombuffer(r["owners"], f"u{r['width']}").astype(np.int64) + r["base"] if r["width"]
                 else np.zeros(len(code), np.int64))
        if r["settled"]:
            ids.append(owner)
            codes.append(code)
        else:
            open_codes.append(code)
            open_ids.append(owner)
            owned.append(np.full(len(code), r["width"] > 0))
    if open_codes:
        code, owner = np.concatenate(open_codes), np.concatenate(open_ids)
        order = np.argsort(code)
        new = np.diff(code[order], prepend=-1) != 0
        alone = np.zeros(len(code), bool)
        alone[order] = new & np.append(new[1:], True)
        found = ~alone & np.concatenate(owned)
        ids.append(owner[found])
        codes.append(code[found])
    return pa.table({"id": np.concatenate(ids), "code": np.concatenate(codes)})
