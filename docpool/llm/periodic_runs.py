"""Stretches of words that repeat themselves, found by block convolution.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are equal) that is at least two periods long and cannot be extended. Periods are
searched scale by scale: at scale ``B`` those from ``2B - 1`` to ``4B - 2``. A run of
such a period holds a whole aligned block of ``B`` words that comes again exactly
one period later, so it is enough to look for each block in the words that
follow it. The sum of squared differences between block and window, taken for
all distances at once by a number-theoretic transform, is zero where the block
recurs. Every such distance is then compared word by word and extended.

A block can recur only if each of its words comes again within reach, which
nearly all blocks of ordinary text fail; only the others are transformed. All
work for a text is done where it is scanned, in time ``n log^2 n`` for ``n`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docpool.llm.rows import append_columns, map_arrow, texts

MIN_WORDS = 12
# 15 * 2^27 + 1, a prime with roots of unity of every order up to 2^27, and a generator.
PRIME, GENERATOR = 2013265921, 31
BATCH_WORDS = 1 << 17
_P = np.uint64(PRIME)
_roots: dict[tuple[int, bool], np.ndarray] = {}


def _root_powers(size: int, back: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    if (size, back) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if back else root
        powers = np.ones(1, np.uint64)
        while len(powers) < size // 2:
            powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
        _roots[size, back] = powers
    return _roots[size, back]


def transform(x: np.ndarray, back: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the row length is a power of two.

    Halves are combined without reordering (one array axis grows while the
    other shrinks), so the result is in natural order.
    """
    rows, size = x.shape
    x = x.reshape(rows, size, 1)
    step = size
    while step > 1:
        half = step // 2
        even, odd = x[:, :half], x[:, half:]
        powers = _root_powers(step, back)[None, :half, None]
        x = np.concatenate([(even + odd) % _P, (even + (_P - odd)) % _P * powers % _P], axis=2)
        step = half
    x = x.reshape(rows, size)
    return x * np.uint64(pow(size, -1, PRIME)) % _P if back else x


def _recurrences(values: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (block start, distance) at which the sum of squared differences is zero."""
    n, width, found = len(values), 4 * size, []
    step = max(1, (1 << 20) // width)
    for at in range(0, len(blocks), step):
        starts = blocks[at:at + step, None]
        block = np.zeros((len(starts), width), np.uint64)
        block[:, :size] = values[starts + np.arange(size)]
        places = starts + np.arange(low, high + size)
        window = np.zeros_like(block)
        window[:, :high - low + size] = np.where(places < n, values[np.minimum(places, n - 1)], np.uint64(0))
        # sum (a - b)^2 = sum a^2 + sum b^2 - 2 sum ab; the last term is a correlation.
        flipped = np.concatenate([block[:, :1], block[:, :0:-1]], axis=1)
        products = transform(transform(flipped) * transform(window) % _P, back=True)[:, :high - low + 1]
        sums = np.cumsum(window * window % _P, axis=1)
        squares = sums[:, size - 1:high - low + size].copy()
        squares[:, 1:] -= sums[:, :high - low]
        own = (block * block % _P).sum(axis=1, keepdims=True)
        total = (own + squares + 2 * (_P - products)) % _P
        row, shift = np.nonzero(total == 0)
        found.append((starts[row, 0], low + shift))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _equal_before(words: np.ndarray, i: int, j: int) -> int:
    """How many words before ``i`` equal those before ``j`` (``i < j``)."""
    done, step = 0, 32
    while done < i:
        step = min(2 * step, i - done)
        same = words[i - done - step:i - done] == words[j - done - step:j - done]
        if not same.all():
            return done + int(np.argmin(same[::-1]))
        done += step
    return done


def _equal_from(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on (``i < j``)."""
    done, step, rest = 0, 32, len(words) - j
    while done < rest:
        step = min(2 * step, rest - done)
        same = words[i + done:i + done + step] == words[j + done:j + done + step]
        if not same.all():
            return done + int(np.argmin(same))
        done += step
    return done


def _next_places(words: np.ndarray) -> np.ndarray:
    """The distance from each word to the next equal one (a huge number if there is none)."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    found = np.full(len(words), np.iinfo(np.int64).max)
    found[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return found


def _inside(runs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each stretch lies in one of the runs (rows of start, stop)."""
    if not len(runs):
        return np.zeros(len(starts), bool)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    before = np.searchsorted(runs[:, 0], starts, "right") - 1
    return (before >= 0) & (reach[np.maximum(before, 0)] >= stops)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows (start, length, period) in this order.

    A run has ``min_words`` words (12 at least) and two periods or more.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"runs of fewer than {MIN_WORDS} words are not searched")
    n = len(words)
    if n < min_words:
        return np.zeros((0, 3), np.int64)
    values = (words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % _P
    reach = _next_places(words)
    found: dict[tuple[int, int], int] = {}
    size = 2
    while (low := 2 * size - 1 if size > 2 else 1) <= n // 2:
        high = 4 * size - 2
        pairs = reach[:len(reach) // 2 * 2].reshape(-1, 2)
        reach = pairs.max(axis=1)  # over blocks of this scale
        blocks = np.flatnonzero(reach <= high) * size
        # A block deep inside a run of a period up to its own length can only find that run again.
        known = np.array([s for s, q in found.items() if q <= size], np.int64).reshape(-1, 2)
        blocks = blocks[~_inside(known, blocks, np.minimum(blocks + high + size, n))]
        starts, distances = _recurrences(values, blocks, size, low, high)
        order = np.lexsort((starts, distances))
        last, end = 0, 0  # the stretch known to repeat after the distance at hand ends here
        for i, d in zip(starts[order].tolist(), distances[order].tolist()):
            if d == last and i + d + size <= end:
                continue
            right = _equal_from(words, i, i + d) if i + d < n else 0
            if right < size:  # the sum was zero by chance
                continue
            start, stop = i - _equal_before(words, i, i + d), i + d + right
            last, end = d, stop
            if stop - start >= max(min_words, 2 * d):
                found[start, stop] = min(d, found.get((start, stop), d))
        size *= 2
    runs = [(start, stop - start, q) for (start, stop), q in found.items()]
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _numbered(documents: list[list[bytes]]) -> np.ndarray:
    """All words as numbers; words of different documents never get the same one."""
    found, first = [], 0
    for words in documents:
        table: dict[bytes, int] = {}
        found.append(np.fromiter((table.setdefault(w, len(table)) for w in words), np.int64, len(words)) + first)
        first += len(table)
    return np.concatenate(found)


def _described(words: list[bytes], runs: np.ndarray) -> tuple[list[dict], bytes]:
    """The runs as rows, and the text with each run cut to its first period."""
    if not len(runs):
        return [], b" ".join(words)
    drop = np.zeros(len(words) + 1, np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(drop)[:-1] == 0)
    rows = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
    return rows, b" ".join([words[i] for i in keep.tolist()])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", out: str = "collapsed",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of each text and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    (start, length, period) by start, then period. ``out`` holds the words that
    are not in any run after that run's first period, joined by one space. Null
    and empty texts have no runs and an empty ``out``. Columns named ``runs`` or
    ``out`` are replaced, all others stay; repeated rows get equal results.
    """
    def solve(documents: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
        every = find_runs(_numbered(documents), min_words)
        first = np.cumsum([0, *map(len, documents)])
        cuts = np.searchsorted(every[:, 0], first)
        for k, words in enumerate(documents):
            yield _described(words, every[cuts[k]:cuts[k + 1]] - np.array([first[k], 0, 0]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for data in texts(batch, text):
                waiting.append(data.split())
                size += len(waiting[-1])
                if size >= BATCH_WORDS:
                    found += solve(waiting)
                    waiting, size = [], 0
            found += solve(waiting) if waiting else []
            yield append_columns(batch, {runs: pa.array([r for r, _ in found], RUNS),
                                         out: pa.array([t.decode() for _, t in found], pa.string())})

    return map_arrow(docs, search, {runs: "array<struct<start:long,length:long,period:long>>", out: "string"})
