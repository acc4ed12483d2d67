"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into byte ranges. Wherever a token of each ends at the
same byte, a group of tokens closes: those of the one that stand for the same
bytes as those of the other. The two tokens that end a group are linked.

A byte range of a text yields a fragment: an open prefix (the end of the group that
the range before it may have begun), closed groups and an open suffix. Joining
two neighbouring fragments closes the group between them. The order of joining
doesn't matter, so different tasks make the fragments of a very long document, and a
tree of joins composes them; no task encodes more than a piece of it.

Neither tokenizer merges across a space that follows a visible character, so the
text between two such spaces (a unit) is encoded by itself, and once per task
however often it occurs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpool.llm.rows import stored
from docpool.runtime import join_lookup

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_CHARS = 1 << 16
FAN_IN = 16
SLICE_CHARS = 1 << 20
CACHE_CHARS = 100_000_000  # each unit counts its length and 300 more
# A space between a visible character and more text (U+180E counts as white space to some).
_CUT = re.compile(r"(?<=[^\s▁\u180e]) (?=[\s\S])")
_PARTS = ("head_a", "head_b", "groups", "tail_a", "tail_b")
FRAGMENT = f"struct<closes:boolean,{','.join(n + ':string' for n in _PARTS)}>"


# --- groups of two token sequences -----------------------------------------------


def align(a: list[int], b: list[int], known_a, known_b, start_a: int = 0, start_b: int = 0):
    """The groups of two token sequences, the links that end them, and the tokens left open.

    ``known_a`` and ``known_b`` give each token's written id and its number of
    bytes; the sequences may start at different bytes. A group is a pair of lists
    of ids, written with commas; a link is ``a * 2^32 + b``.
    """
    groups, links, taken, n_b = [], [], 0, len(b)
    open_a = open_b = ""
    for token in a:
        name, size = known_a[token]
        open_a = f"{open_a},{name}" if open_a else name
        start_a += size
        while start_b < start_a and taken < n_b:
            name, size = known_b[b[taken]]
            open_b = f"{open_b},{name}" if open_b else name
            start_b += size
            taken += 1
        if start_a == start_b and taken:
            groups.append((open_a, open_b))
            links.append((token << 32) + b[taken - 1])
            open_a = open_b = ""
    for token in b[taken:]:
        open_b = f"{open_b},{known_b[token][0]}" if open_b else known_b[token][0]
    return groups, links, (open_a, open_b)


def fragment(groups: list[tuple[str, str]], left: tuple[str, str]) -> dict:
    """The fragment of a byte range: its first group may have begun before it, so it stays open."""
    head = groups[0] if groups else ("", "")
    return {"closes": bool(groups), "head_a": head[0], "head_b": head[1], "groups": ";".join(map("|".join, groups[1:])),
            "tail_a": left[0], "tail_b": left[1]}


def join_fragments(x: Column, y: Column) -> Column:
    """The fragment of two neighbouring byte ranges; associative."""
    def both(first: Column, second: Column, between: str = ",") -> Column:
        return F.concat_ws(between, F.nullif(first, F.lit("")), F.nullif(second, F.lit("")))

    def made(closes: bool, *parts) -> Column:
        named = [p.alias(n) for p, n in zip(parts, _PARTS, strict=True)]
        return F.struct(F.lit(closes).alias("closes"), *named).cast(FRAGMENT)

    middle_a, middle_b = both(x["tail_a"], y["head_a"]), both(x["tail_b"], y["head_b"])
    middle = F.concat(middle_a, F.lit("|"), middle_b)
    open_a, open_b = both(x["tail_a"], y["tail_a"]), both(x["tail_b"], y["tail_b"])
    none = F.lit("")
    return (
        F.when(x["closes"] & y["closes"], made(True, x["head_a"], x["head_b"], both(both(x["groups"], middle, ";"), y["groups"], ";"),
                                               y["tail_a"], y["tail_b"]))
        .when(x["closes"], made(True, x["head_a"], x["head_b"], x["groups"], open_a, open_b))
        .when(y["closes"], made(True, middle_a, middle_b, y["groups"], y["tail_a"], y["tail_b"]))
        .otherwise(made(False, none, none, none, open_a, open_b))
    )


# --- encoding -----------------------------------------------------------------------


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are shifted to the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Two tokenizers, by the folder of their files, with what they made of the units seen so far."""

    def __init__(self, folder: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(f"{folder}/{BYTE_BPE}", encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        values = _byte_values()
        self.a = Tokenizer.from_file(f"{folder}/{BYTE_BPE}")
        self.a.encode_special_tokens = True
        self.bytes_a = {i: bytes(map(values.__getitem__, t)) for t, i in vocabulary.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{PIECE_BPE}")
        self.bytes_b = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        self.known_a, self.known_b = ({i: (str(i), len(t)) for i, t in m.items()} for m in (self.bytes_a, self.bytes_b))
        self.units: dict[str, tuple | None] = {}
        self.chars = 0

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both token sequences of each text with a space before it; None where they change its bytes."""
        first = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        for text, a, b in zip(texts, first, self.b.encode(texts, num_threads=1), strict=True):
            whole, a = b" " + text.encode(), a.ids
            same = whole == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else None

    def learn(self, wanted: set[str]) -> None:
        """Encode and align the units that are not known yet."""
        if self.chars > CACHE_CHARS:
            self.units, self.chars = {}, 0
        new = [u for u in wanted if u not in self.units]
        for unit, found in zip(new, self.tokens(new), strict=True):
            self.chars += len(unit) + 300
            if found is None:
                self.units[unit] = None
                continue
            groups, links, _ = align(*found, self.known_a, self.known_b)
            self.units[unit] = (len(found[0]), len(found[1]), len(groups), ";".join(map("|".join, groups)), links)

    def aligned(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, list[int]] | None]:
        """For each text: tokens of both kinds, groups, the groups written out, and the links."""
        cut = [_CUT.split(t) for t in texts]
        self.learn(set(chain.from_iterable(cut)))
        for units in cut:
            found = [self.units[u] for u in units]
            if None in found:
                yield None
                continue
            a, b, n, written, links = zip(*found, strict=True)
            yield sum(a), sum(b), sum(n), ";".join(written), list(chain.from_iterable(links))


@lru_cache(maxsize=1)
def token_pair(folder: str) -> TokenPair:
    """The tokenizers, opened once in each Python process."""
    return TokenPair(folder)


# --- documents ------------------------------------------------------------------------


_FIGURES = [("valid", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64())]
_FIGURE_TYPES = "valid boolean, n_a long, n_b long, n_groups long"
_LINK_TYPE = "array<struct<pair:long,n:long>>"


def _link_column(links: list[np.ndarray]) -> pa.Array:
    """One row of (pair, n) entries for each array of links."""
    found = [np.unique(x, return_counts=True) for x in links]
    ends = np.cumsum([0, *(len(pairs) for pairs, _ in found)])
    values = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["pair", "n"]))


def _pieces(text: str, size: int) -> Iterator[str]:
    """The text in pieces of ``size`` characters or more, without the spaces at which it is cut."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _slices(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Stretches of the batches that hold about ``SLICE_CHARS`` characters, with their texts."""
    for batch in batches:
        start, size, held = 0, 0, []
        for i, value in enumerate(batch.column(name), 1):
            held.append(value.as_py() or "")
            size += len(held[-1])
            if size >= SLICE_CHARS or i == batch.num_rows:
                yield batch.slice(start, i - start), held
                start, size, held = i, 0, []


_NOTHING = (0, 0, 0, "", [])


def token_groups(docs: DataFrame, tokenizers: str, doc_id: str = "doc_id", text: str = "text", digest: bool = False,
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``(row, <doc_id>, n_a, n_b, n_groups, groups, links)``: one row for each row of ``docs``.

    ``tokenizers`` is the folder of the two tokenizers' files; the first encodes a
    space and the text, the second the text, before which it puts a space itself.
    ``groups`` lists all groups as ``a1,a2|b1;a3|b2,b3`` in token ids, or with ``digest``
    the SHA-256 of that list. ``links`` counts each linked pair, as ``a * 2^32 + b``.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens:
    zeros, an empty ``groups`` and no links. Repeated rows get a row each (``row``
    tells them apart); other columns of ``docs`` are not looked at.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, part int, piece string, {_FIGURE_TYPES}, groups string, links {_LINK_TYPE}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(tokenizers)
        for batch, texts in _slices(batches, "text"):
            rows, links = [], []
            found = pair.aligned([t for t in texts if 0 < len(t) <= piece_chars])
            for key, doc, t in zip(batch.column("row").to_pylist(), batch.column("id"), texts, strict=True):
                if len(t) > piece_chars:
                    rows += [(key, doc, i, p, None, None, None, None, None) for i, p in enumerate(_pieces(t, piece_chars))]
                    links += [[]] * (len(rows) - len(links))
                    continue
                made = next(found) if t else None
                a, b, n, written, own = made or _NOTHING
                if digest and made:
                    written = hashlib.sha256(written.encode()).hexdigest()
                rows.append((key, doc, None, None, made is not None, a, b, n, written))
                links.append(np.array(own, np.int64))
            names = [("row", pa.int64()), ("id", batch.column("id").type), ("part", pa.int32()), ("piece", pa.string()),
                     *_FIGURES, ("groups", pa.string())]
            columns = [pa.array([v.as_py() if n == "id" else v for v in c], t) for c, (n, t) in zip(zip(*rows), names, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, _link_column(links)], names=[*(n for n, _ in names), "links"])

    encoded = stored(keyed.mapInArrow(encode, schema), "token-groups")
    columns = ["row", "id", "n_a", "n_b", "n_groups", "groups", "links"]
    whole = encoded.where("piece is null").select(columns)
    long = _long_documents(encoded.where("piece is not null").select("row", "id", "part", "piece"), tokenizers, digest)
    return whole.unionByName(long.select(columns)).withColumnRenamed("id", doc_id)


def _long_documents(pieces: DataFrame, tokenizers: str, digest: bool) -> DataFrame:
    """Documents in pieces: each piece becomes a fragment in a task of its own, and a tree of joins composes them."""
    counted = pieces.agg(F.count(F.lit(1)).alias("n"), F.max("part").alias("last")).first()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(tokenizers)
        for batch, texts in _slices(batches, "piece"):
            found = [f and (True, *f) or (False, *_NOTHING) for f in pair.aligned(texts)]
            *figures, written, links = zip(*found, strict=True)
            fragments = [fragment([tuple(g.split("|")) for g in w.split(";") if g], ("", "")) for w in written]
            columns = [pa.array(c, t) for c, (_, t) in zip(figures, _FIGURES, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "id", "part")), *columns, _link_column([np.array(x, np.int64) for x in links]),
                 pa.array(fragments, pa.struct([("closes", pa.bool_()), *((n, pa.string()) for n in _PARTS)]))],
                names=["row", "id", "part", *(n for n, _ in _FIGURES), "links", "fragment"])

    schema = (f"row long, id {pieces.schema['id'].dataType.simpleString()}, part int, {_FIGURE_TYPES}, links {_LINK_TYPE}, "
              f"fragment {FRAGMENT}")
    level = stored(pieces.repartition(max(1, counted["n"] // FAN_IN)).mapInArrow(encode, schema), "token-fragments")
    last = counted["last"] or 0
    while True:
        level = level.groupBy("row", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).agg(
            F.first("id").alias("id"), F.min("valid").alias("valid"),
            *[F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups")], F.flatten(F.collect_list("links")).alias("links"),
            F.transform(F.array_sort(F.collect_list(F.struct("part", "fragment"))), lambda x: x["fragment"]).alias("parts"),
        )
        parts = F.col("parts")
        level = level.withColumn("fragment", F.aggregate(F.slice(parts, 2, FAN_IN), F.get(parts, F.lit(0)), join_fragments)).drop("parts")
        if last < FAN_IN:
            break
        last //= FAN_IN
    f = F.col("fragment")
    written = F.concat_ws(";", F.concat(f["head_a"], F.lit("|"), f["head_b"]), F.nullif(f["groups"], F.lit("")))
    if digest:
        written = F.sha2(written.cast("binary"), 256)
    none = F.lit(0).cast("long")
    return level.select(
        "row", "id", *[F.when(F.col("valid"), F.col(c)).otherwise(none).alias(c) for c in ("n_a", "n_b", "n_groups")],
        F.when(F.col("valid"), written).otherwise("").alias("groups"),
        F.when(F.col("valid"), F.col("links")).otherwise(F.array().cast(_LINK_TYPE)).alias("links"),
    )


def link_counts(groups: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many links hold each pair, and whether none of its second token has more."""
    counts = groups.select(F.inline("links")).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = stored(counts, "link-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return stored(counts.withColumn("second", second).join(most, "second")
                  .select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best")), "link-scores")


def score_links(groups: DataFrame) -> DataFrame:
    """``groups`` without ``links`` but with their number, how many of them are their second token's commonest, and their counts' sum."""
    groups = stored(groups, "aligned-documents")
    counts = link_counts(groups)
    scored = (
        join_lookup(groups.select("row", F.inline("links")), counts, "pair", "left", counts.count() * 32)
        .groupBy("row")
        .agg(F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best")).alias("n_best"),
             F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    new = ["n_links", "n_best", "count_sum"]
    kept = [c for c in groups.columns if c not in ("links", "row")]
    return groups.join(scored, "row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in new])
