"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are all windows of 13 consecutive words of each benchmark item;
a shorter item is one pattern. Patterns of one length are searched together:
a table says for the last two words under the search window how far it can
jump, the window's last words select the patterns to test, and a comparison of
all words confirms each occurrence.

The items are read in blocks of bounded size, each of which one pass over the
documents searches, so the pattern tables always fit a task. Documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.llm.rows import append_columns, map_arrow, texts, unused

WINDOW = 13
BLOCK_BYTES = 16 << 20
# ASCII letters (lower-cased), digits and all non-ASCII bytes stay; all else separates words.
WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


class PatternSet:
    """Patterns of one length with their jump and suffix tables."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.suffixes: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block:end]
                self.jump[pair] = min(self.jump.get(pair, length), length - end)
            self.suffixes.setdefault(words[-4:], []).append((words, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every occurrence, from left to right."""
        n, length, block, jump = len(words), self.length, self.block, self.jump
        missing, tail = length - block + 1, min(4, length)
        end = length
        while end <= n:
            step = jump.get(tuple(words[end - block:end]), missing)
            if step:
                end += step
                continue
            for pattern, items in self.suffixes.get(tuple(words[end - tail:end]), ()):
                if tuple(words[end - length:end]) == pattern:
                    yield end - length, end, items
            end += 1


def pattern_sets(items: list[tuple[str | None, bytes]]) -> list[PatternSet]:
    """The items' patterns by length. Items without words have none."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            window = tuple(words[start:start + length])
            found = by_length.setdefault(length, {}).setdefault(window, set())
            if item is not None:
                found.add(item)
    return [PatternSet(length, patterns) for length, patterns in sorted(by_length.items())]


def _search(sets: list[PatternSet], text: str, old: str | None, state: str, last: bool):
    """A task that adds one block's hits; after the last block it reports the totals."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(batch.schema.get_field_index(old)) if old else None
            found = []
            for row, data in enumerate(texts(batch, text)):
                words = words_of(data)
                seen = before[row].as_py() if old else None
                spans = [tuple(s) for s in seen["spans"]] if seen else []
                items = set(seen["items"]) if seen else set()
                for patterns in sets:
                    for start, end, names in patterns.occurrences(words):
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                        else:
                            spans.append((start, end))
                        items |= names
                found.append((len(words), spans, items))
            if last:
                yield append_columns(batch, _totals(found))
            else:
                value = [{"spans": [list(s) for s in spans], "items": sorted(items)}
                         for _, spans, items in found]
                kind = pa.struct([("spans", pa.list_(pa.list_(pa.int64()))),
                                  ("items", pa.list_(pa.string()))])
                yield append_columns(batch, {state: pa.array(value, kind)})

    return search


def _totals(found: list[tuple[int, list[tuple[int, int]], set[str]]]) -> dict[str, pa.Array]:
    hits = []
    for _, spans, _ in found:
        covered = reached = 0
        for start, end in sorted(spans):
            covered += max(0, end - max(start, reached))
            reached = max(reached, end)
        hits.append(covered)
    n = [words for words, _, _ in found]
    lists = [",".join(sorted(items)) for _, _, items in found]
    return {
        "n_words": pa.array(n, pa.int64()),
        "n_hit": pa.array(hits, pa.int64()),
        "n_items": pa.array([len(items) for _, _, items in found], pa.int64()),
        "items": pa.array(lists, pa.string()),
        "contaminated": pa.array([h > 0 and 20 * h >= w for h, w in zip(hits, n)], pa.bool_()),
    }


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark text found in each whole document.

    ``n_words``; ``n_hit``, words inside any occurrence of a pattern;
    ``n_items`` and ``items``, the ids found, sorted as strings and joined by
    commas; ``contaminated``, true from one word in twenty on. Columns of
    these names are replaced. Null texts have no words. Text of an item without
    an id counts as hit, but no id is listed. Repeated items change nothing.
    """
    rows = items.select(F.col(f"`{item_id}`").cast("string").alias("id"),
                        F.col(f"`{item_text}`").alias("text")).where(F.col("text").isNotNull())
    counts = {"n_words": "long", "n_hit": "long", "n_items": "long", "items": "string",
              "contaminated": "boolean"}
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-n_bytes // block_bytes) or 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    out, old, state = docs, None, unused(docs, "_found")
    for block in range(blocks):
        own = rows if blocks == 1 else rows.where(part == block)
        sets = pattern_sets([(r.id, r.text.encode()) for r in own.collect()])
        last = block == blocks - 1
        new = counts if last else {
            state: "struct<spans:array<array<bigint>>,items:array<string>>"
        }
        out = map_arrow(out, _search(sets, text, old, state, last), new)
        old = state
    return out.drop(state)

