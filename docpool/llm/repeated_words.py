"""Removal of word sequences that repeat across documents, through a compacted de Bruijn graph.

Every window of ``WINDOW`` words is an edge of the graph, from its first words
to its last. Only edges that may occur in two documents are listed. Each edge
gets a source: its place in a document with a smaller id. Edges that follow each
other both in a document and in their source form a path without branches. Paths
are compacted first within a bucket of edges and then across buckets, until each
is one row: a span with source coordinates. The words at those coordinates are
then joined and compared with the span (by a 128-bit digest), so a chance
collision of edge hashes removes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docpool.llm.repeats import anchors, bucket_count, place, repeated_anchors
from docpool.llm.rows import texts
from docpool.llm.words import sequence_hashes, word_hashes

WINDOW = 13
ANCHOR = 8
FLUSH = 1 << 20


def _anchor_codes(window: int, anchor: int):
    def codes(text: bytes) -> np.ndarray:
        parts = sequence_hashes(word_hashes(text), anchor)
        return parts[anchors(parts, window - anchor + 1)[0]]

    return codes


_EDGES = "to int, edges array<long>, ids array<long>, places array<int>, n array<int>, sources array<long>, source_at array<int>"
_PATHS = "id long, at int, n int, source long, source_at int"


def _edges(window: int, anchor: int, n_buckets: int):
    """Rows (id, text, codes) to the edges whose anchor other documents have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            shared = batch.column(2)
            for row, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), texts(batch, "text"))):
                if not shared[row].is_valid:
                    continue
                words = word_hashes(text)
                parts = sequence_hashes(words, anchor)
                at, first, last = anchors(parts, window - anchor + 1)
                codes = place(parts[at], n_buckets)
                wanted = np.isin(codes, shared[row].values.to_numpy())
                buckets = np.repeat(np.where(wanted, codes >> 32, -1), last - first + 1)
                own = np.flatnonzero(buckets >= 0)
                edges = sequence_hashes(words, window)[own].view(np.int64)
                found.append((buckets[own], edges, np.full(len(own), doc), own))
                n += len(own)
                if n >= FLUSH:
                    yield _edge_rows(*map(np.concatenate, zip(*found)), n_buckets)
                    found, n = [], 0
        if n:
            yield _edge_rows(*map(np.concatenate, zip(*found)), n_buckets)

    return run


def _sources(edges: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each edge the position of the equal one with the smallest document and place."""
    order = np.lexsort((places, docs, edges))
    new = np.diff(edges[order], prepend=0) != 0
    new[:1] = True
    first = np.empty(len(edges), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _paths(docs: np.ndarray, places: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The columns of ``_PATHS``: edges with an earlier source, joined while both sides go on."""
    found = np.flatnonzero(docs > docs[first])
    found = found[np.lexsort((places[found], docs[found]))]
    columns = [docs[found], places[found], docs[first[found]], places[first[found]]]
    breaks = np.zeros(len(found), bool)
    for values, step in zip(columns, (0, 1, 0, 1)):
        breaks[1:] |= np.diff(values) != step
    breaks[:1] = True
    starts = np.flatnonzero(breaks)
    docs, places, sources, source_at = (c[starts] for c in columns)
    return [docs, places, np.diff(starts, append=len(found)), sources, source_at]


def _edge_rows(buckets: np.ndarray, edges: np.ndarray, docs: np.ndarray, places: np.ndarray,
               n_buckets: int) -> pa.RecordBatch:
    """One row for each bucket of edges, and one for the paths that are known already.

    An edge with a source among the same documents needs no further search, so an
    edge in very many documents adds one entry to its bucket for each task. The
    paths go to a bucket chosen by their task.
    """
    first = _sources(edges, docs, places)
    rows = []
    known = _paths(docs, places, first)
    if len(known[0]):
        ids, at, n, sources, source_at = known
        rows.append((int(ids[0] % n_buckets), [], ids, at, n, sources, source_at))
    open_ = np.flatnonzero(docs == docs[first])
    open_ = open_[np.argsort(buckets[open_], kind="stable")]
    cuts = np.flatnonzero(np.diff(buckets[open_], prepend=-1))
    for own in np.split(open_, cuts[1:]):
        rows.append((int(buckets[own[0]]), edges[own], docs[own], places[own], [], [], []))
    kinds = (pa.int32(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=[c.split()[0] for c in _EDGES.split(", ")])


def _match(table: pa.Table) -> pa.Table:
    """A bucket's edges to paths, together with the paths that came with them."""
    def column(name: str, rows: pa.Table) -> np.ndarray:
        return rows[name].combine_chunks().flatten().to_numpy().astype(np.int64)

    is_open = pc.greater(pc.list_value_length(table["edges"]), 0)
    rows, known = table.filter(is_open), table.filter(pc.invert(is_open))
    edges, docs, places = (column(c, rows) for c in ("edges", "ids", "places"))
    found = _paths(docs, places, _sources(edges, docs, places))
    given = [column(c, known) for c in ("ids", "places", "n", "sources", "source_at")]
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
    return pa.table({c.split()[0]: pa.array(np.concatenate(pair).astype(k.to_pandas_dtype()))
                     for c, k, pair in zip(_PATHS.split(", "), kinds, zip(found, given))})


def _digest(words: list[bytes], start: int, n: int) -> bytes:
    return blake2b(b" ".join(words[start:start + n]), digest_size=16).digest()


def _read_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (source, text, spans) to the digest of the words at each span."""
    for batch in batches:
        found: list[tuple] = []
        for source, text, spans in zip(batch.column(0).to_pylist(), texts(batch, "text"), batch.column(2).to_pylist()):
            if spans:
                words = text.split()
                found += [(source, s["source_at"], s["n"], _digest(words, s["source_at"], s["n"])) for s in spans]
        columns = list(zip(*found)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["source", "source_at", "n", "digest"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, spans) to the kept words; a span counts if its digest is that of its source."""
    for batch in batches:
        totals, removed, kept = [], [], []
        for own, text in zip(batch.column(2).to_pylist(), texts(batch, "text")):
            words = text.split()
            stay = np.ones(len(words), bool)
            for s in own or ():
                if _digest(words, s["at"], s["n"]) == s["digest"]:
                    stay[s["at"]:s["at"] + s["n"]] = False
            totals.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(stay)] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)`` for every document; the id must be a whole number.

    A word is removed if a window of ``window`` words over it also starts in a
    document with a smaller id; windows are judged on the input. Words are
    stretches without ASCII white space; kept ones are joined by one space. Null
    has no words. Rows with a null id are returned whole and judge no others.
    """
    every = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    anchor = min(ANCHOR, window)
    buckets = bucket_count(every, "text")
    shared = repeated_anchors(every.where("id is not null"), _anchor_codes(window, anchor), buckets)
    edges = every.join(shared, "id", "left").select("id", "text", "codes").mapInArrow(
        _edges(window, anchor, buckets), _EDGES)
    found = edges.groupBy("to").applyInArrow(_match, _PATHS)
    spans = _compact(found, window)
    wanted = spans.select("source", "source_at", "n").distinct().groupBy("source").agg(
        F.collect_list(F.struct("source_at", "n")).alias("wanted"))
    digests = (
        every.join(wanted.withColumnRenamed("source", "id"), "id", "left").select("id", "text", "wanted")
        .mapInArrow(_read_sources, "source long, source_at int, n int, digest binary")
    )
    checked = spans.join(digests, ["source", "source_at", "n"]).groupBy("id").agg(
        F.collect_list(F.struct("at", "n", "digest")).alias("spans"))
    kept = every.join(checked, "id", "left").select("id", "text", "spans").mapInArrow(
        _remove, "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)


def _compact(found: DataFrame, window: int) -> DataFrame:
    """Paths joined while they go on both in the document and in the source, as spans of words."""
    in_order = Window.partitionBy("id").orderBy("at")
    follows = (
        (F.lag(F.col("at") + F.col("n")).over(in_order) == F.col("at"))
        & (F.lag("source").over(in_order) == F.col("source"))
        & (F.lag(F.col("source_at") + F.col("n")).over(in_order) == F.col("source_at"))
    )
    paths = found.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("new").over(in_order))
    return paths.groupBy("id", "path").agg(
        F.min("at").alias("at"), F.min("source").alias("source"),
        F.min("source_at").alias("source_at"), (F.sum("n") + window - 1).cast("int").alias("n"))
