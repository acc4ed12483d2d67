"""Removal of byte strings that repeat across documents, by a distributed merge of sorted suffixes.

Of all suffixes of the texts, those that start at an anchor are enough: every
window of ``WINDOW`` bytes belongs to one anchor, and equal windows have equal
anchors. Suffixes are cut where their last window ends, and only those whose
anchor other documents share take part.

Each task sorts its suffixes into runs, one for each bucket of anchors, and
sends them front-coded: a suffix is stored as the length of the prefix it shares
with the one before it and the bytes that follow. A loser tree merges a bucket's
runs. It knows how much of each candidate equals the last suffix taken, so a
comparison never reads a known prefix again. In the merged order, the suffixes
of one anchor stand together, and their windows are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.llm.repeats import anchors, bucket_count, place, repeated_anchors
from docpool.llm.rows import texts
from docpool.llm.words import BYTE_VALUES, mix

WINDOW = 50
ANCHOR = 16
PIECE = 1 << 20
RUN_SUFFIXES = 200_000
_STEP = np.uint64(0xD1342543DE82EF95)


def text_anchors(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and its first and last window."""
    found = []
    for start in range(0, max(1, len(text) - window + 1), PIECE):
        parts = BYTE_VALUES[np.frombuffer(text[start:start + PIECE + window - 1], np.uint8)]
        span = 1
        while span < ANCHOR and len(parts) > span:
            parts = parts[:-span] * _STEP + parts[span:]
            parts ^= parts >> np.uint64(29)
            span *= 2
        if span < ANCHOR:
            parts = parts[:0]
        at, first, last = anchors(mix(parts), window - ANCHOR + 1)
        found.append((parts[at], at + start, first + start, last + start))
    return tuple(np.concatenate(c) for c in zip(*found))


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which the first ``known`` bytes are not read."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known] == b[known]:
        known += 1
    return known


class Run:
    """Reads a front-coded run: each suffix and the prefix it shares with the one before it."""

    def __init__(self, row: dict):
        self.shared = row["shared"]
        self.rest = row["rest"]
        self.lengths = row["lengths"]
        self.payload = zip(row["before"], row["ids"], row["firsts"])
        self.at, self.offset, self.suffix, self.known = -1, 0, b"", 0
        self.next()

    def next(self) -> None:
        """Move on; at the end the suffix is None."""
        self.at += 1
        if self.at == len(self.shared):
            self.suffix = None
            return
        self.known, end = self.shared[self.at], self.offset + self.lengths[self.at]
        self.suffix = self.suffix[:self.known] + self.rest[self.offset:end]
        self.offset = end


def encode(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rests, and the rests, of sorted suffixes under 256 bytes."""
    shared, rests, last = bytearray(), [], b""
    for suffix in suffixes:
        shared.append(shared_prefix(last, suffix, 0))
        rests.append(suffix[shared[-1]:])
        last = suffix
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def merge(runs: list[Run]) -> Iterator[tuple[int, bytes, tuple]]:
    """All suffixes in order, each with the prefix it shares with the one before, and its payload.

    ``known`` of a run is the prefix that its suffix shares with the last one
    taken. Of two runs, the one that shares more comes first; only if both
    share equally much are bytes compared, from there on.
    """
    n = len(runs)

    def loser(a: int, b: int) -> tuple[int, int]:
        """The smaller run and the larger one, whose ``known`` then refers to the smaller."""
        x, y = runs[a], runs[b]
        if x.suffix is None or y.suffix is None:
            return (b, a) if x.suffix is None else (a, b)
        if x.known != y.known:
            return (a, b) if x.known > y.known else (b, a)
        both = shared_prefix(x.suffix, y.suffix, x.known)
        if x.suffix[both:both + 1] <= y.suffix[both:both + 1]:
            y.known = both
            return a, b
        x.known = both
        return b, a

    losers, round_ = [0] * n, {n + i: i for i in range(n)}
    for run in runs:
        run.known = 0
    for node in range(n - 1, 0, -1):
        round_[node], losers[node] = loser(round_[2 * node], round_[2 * node + 1])
    best = round_[1]
    while runs[best].suffix is not None:
        run = runs[best]
        yield run.known, run.suffix, next(run.payload)
        run.next()
        node = (best + n) // 2
        while node:
            best, losers[node] = loser(best, losers[node])
            node //= 2


def repeated_windows(group: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """(id, start, end) of the bytes covered by windows that a smaller id in the group has too.

    The group holds (context, offset of the anchor in it, id, first window): all
    contexts of one anchor. Equal contexts are looked at once.
    """
    if min(map(itemgetter(2), group)) == max(map(itemgetter(2), group)):
        return
    least: dict[tuple[bytes, int], int] = {}
    for context, before, doc, _ in group:
        key = context, before
        if least.get(key, doc) >= doc:
            least[key] = doc
    by_window: dict[bytes, int] = {}
    if len(least) > 1:
        for (context, _), doc in least.items():
            for i in range(len(context) - window + 1):
                part = context[i:i + window]
                if by_window.get(part, doc) >= doc:
                    by_window[part] = doc
    for context, before, doc, first in group:
        if least[context, before] < doc:
            yield doc, first, first + len(context)
        elif by_window:
            end = -1
            for i in range(len(context) - window + 1):
                if by_window[context[i:i + window]] < doc:
                    if i > end:
                        if end >= 0:
                            yield doc, first + start, first + end
                        start = i
                    end = i + window
            if end >= 0:
                yield doc, first + start, first + end


_RUN = "to int, shared binary, lengths binary, rest binary, before binary, lefts binary, ids array<long>, firsts array<int>"
_NAMES = [c.split()[0] for c in _RUN.split(", ")]
_KINDS = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.binary(),
          pa.list_(pa.int64()), pa.list_(pa.int32()))


def _runs(window: int, n_buckets: int):
    """Rows (id, text, codes) to sorted runs, and to spans that are settled within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in batches:
            shared = batch.column(2)
            for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), texts(batch, "text"))):
                if not shared[row].is_valid:
                    continue
                codes, at, first, last = text_anchors(text, window)
                codes = place(codes, n_buckets)
                wanted = np.isin(codes, shared[row].values.to_numpy())
                found += [
                    (code >> 32, text[a:z + window], text[f:a], doc, f)
                    for code, a, f, z in zip(*(x[wanted].tolist() for x in (codes, at, first, last)))
                ]
                if len(found) >= RUN_SUFFIXES:
                    yield _run_rows(found, n_buckets)
                    found = []
        if found:
            yield _run_rows(found, n_buckets)

    return run


def _run_rows(found: list[tuple], n_buckets: int) -> pa.RecordBatch:
    """One run for each bucket. Of equal contexts only the smallest id is sent to be merged.

    The others are covered for certain. They travel as spans (a run without
    suffixes) to a bucket chosen by their task, not by their content.
    """
    found.sort()
    rows, settled_ids, settled_spans = [], [], []
    for bucket, own in groupby(found, key=itemgetter(0)):
        kept, last = [], None
        for item in own:
            if last is not None and item[1:3] == last[1:3] and item[3] > last[3]:
                settled_ids.append(item[3])
                settled_spans += (item[4], item[4] + len(item[2]) + len(item[1]))
            else:
                kept.append(item)
                last = item
        shared, lengths, rest = encode([k[1] for k in kept])
        rows.append((bucket, shared, lengths, rest, bytes(len(k[2]) for k in kept), b"".join(k[2] for k in kept),
                     [k[3] for k in kept], [k[4] for k in kept]))
    if settled_ids:
        rows.append((settled_ids[0] % n_buckets, b"", b"", b"", b"", b"", settled_ids, settled_spans))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], names=_NAMES)


def _merge_bucket(window: int):
    def run(table: pa.Table) -> pa.Table:
        out, runs = [], []
        for row in table.to_pylist():
            if row["shared"]:
                cuts = np.cumsum([0, *row["before"]]).tolist()
                row["before"] = [row["lefts"][a:b] for a, b in zip(cuts, cuts[1:])]
                runs.append(Run(row))
            else:
                out += zip(row["ids"], row["firsts"][::2], row["firsts"][1::2])
        group: list[tuple] = []
        for known, suffix, (before, doc, first) in merge(runs) if runs else ():
            if known < ANCHOR and group:
                out += repeated_windows(group, window)
                group = []
            group.append((before + suffix, len(before), doc, first))
        if group:
            out += repeated_windows(group, window)
        ids, starts, ends = zip(*out) if out else ((), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int32()),
                         "end": pa.array(ends, pa.int32())})

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, spans) to the remaining bytes and counts."""
    for batch in batches:
        sizes, removed, runs, digests, kept_texts = [], [], [], [], []
        for own, text in zip(batch.column(2).to_pylist(), texts(batch, "text")):
            kept, reached, n = [], 0, 0
            end = None
            for span in sorted(own or (), key=itemgetter("start")):
                if end is None or span["start"] > end:
                    n += 1
                    kept.append(text[reached:span["start"]])
                    end = span["end"]
                end = max(end, span["end"])
                reached = end
            kept.append(text[reached:])
            rest = b"".join(kept)
            sizes.append(len(text))
            removed.append(len(text) - len(rest))
            runs.append(n)
            kept_texts.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)),
             pa.array(kept_texts, pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every document; the id must be a whole number.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes (17 to
    200) over it also starts in a document with a smaller id; strings are judged
    on the input. ``n_spans`` counts the removed stretches, ``kept`` holds the
    remaining bytes, which may begin or end inside a character. Null is an empty
    text. Rows with a null id are returned whole and judge no others.
    """
    every = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    buckets = bucket_count(every, "text")
    shared = repeated_anchors(every.where("id is not null"), lambda t: text_anchors(t, window)[0], buckets)
    runs = every.join(shared, "id", "left").select("id", "text", "codes").mapInArrow(_runs(window, buckets), _RUN)
    spans = runs.groupBy("to").applyInArrow(_merge_bucket(window), "id long, start int, end int")
    by_doc = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = every.join(by_doc, "id", "left").select("id", "text", "spans").mapInArrow(
        _remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)
