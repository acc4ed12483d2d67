"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more?

A text is cut into short windows: the beginning of every word, and in words longer
than a window also a window from each of their characters, so that every byte is
compared and text without spaces is searched throughout. The ordinary dictionary
holds the commonest windows of ordinary texts, the toxic one the beginnings of windows
that toxic texts use far more often. Each window stands between fixed bytes that both
dictionaries hold, so that a difference in compressed length comes from the window alone.
A window that the toxic dictionary shortens by ``GAIN`` bytes or more is a hit; a logistic
curve fitted on the training texts turns hits into a score.

Training takes a bounded sample of labelled texts, and one of each group of copies.
Scoring runs inside the scan: no shuffle, whole texts, any length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from docpool.llm.rows import append_columns, map_arrow, texts

WORD = 8
GAIN = 3
CACHE_WORDS = 300_000
FRAME = b"0123456789abcdefghijklmnopqrstuvwxyz"
START, INSIDE, END = b"\x01\x02", b"\x01\x03", b"\x04"
SHARE = 0.02
N_FEATURES = 8
# Lower-case letters, digits and bytes of non-ASCII letters stay; all else separates words.
LETTERS = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def windows(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """The first ``WORD`` bytes of every lower-cased word, and as many from each later character of longer words."""
    words = text.lower().translate(LETTERS).split()
    inside = [w[i:i + WORD] for w in words if len(w) > WORD for i in range(1, len(w) - 3) if w[i] & 0xC0 != 0x80]
    return [START + w[:WORD] for w in words], [INSIDE + w for w in inside]


def _closed(window: bytes) -> bytes:
    """The window with a mark where its word ends within it."""
    return window + (END if len(window) < len(START) + WORD else b"")


def without_copies(texts: list[bytes]) -> list[bytes]:
    """The texts without those that mostly repeat an earlier one; copies would make each of their words look telling.

    Each text is judged by the 16 least hashes of its runs of three words.
    """
    known: set[int] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        own = nsmallest(16, {zlib.crc32(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))})
        if 2 * len(known.intersection(own)) < len(own):
            kept.append(text)
            known.update(own)
    return kept


class ToxicityModel:
    """The dictionaries and the weights of the logistic curve; small enough to ship with a task.

    ``ordinary`` and ``toxic`` list marked beginnings of windows. Starts and insides of
    words have dictionaries of their own, so that one kind never matches the other.
    """

    def __init__(self, ordinary: list[bytes], toxic: list[bytes], weights: np.ndarray | None = None):
        self.ordinary, self.toxic, self.weights = ordinary, toxic, weights
        self._open()

    def _open(self) -> None:
        self._gains: dict[bytes, int] = {}
        self._pairs = {
            mark: [self._compressor([p for p in passages if p.startswith(mark)]) for passages in (self.ordinary, self.toxic)]
            for mark in (START, INSIDE)
        }

    def __getstate__(self):
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state):
        self.ordinary, self.toxic, self.weights = state
        self._open()

    @staticmethod
    def _compressor(passages: list[bytes]) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                b"".join(passages) + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                1, strategy=zstandard.STRATEGY_LAZY2, min_match=4, hash_log=15, chain_log=15,
                search_log=4, target_length=16, window_log=17, write_content_size=False,
                write_checksum=False, write_dict_id=False,
            ),
        )

    def gain(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one on this window."""
        known = self._gains.get(word)
        if known is None:
            if len(self._gains) >= CACHE_WORDS:
                self._gains.clear()
            # The encoder finds no match in the last 8 bytes, so they are filler.
            window = FRAME + _closed(word) + b"~~~~~~~~"
            ordinary, toxic = (len(c.compress(window)) for c in self._pairs[word[:2]])
            known = self._gains[word] = ordinary - toxic
        return known

    def features(self, text: bytes) -> tuple[float, ...]:
        """Constant and length (log); for both kinds of windows hits (log), hits per window and the largest gain."""
        kinds, found = windows(text), []
        for saved in ([self.gain(w) for w in kind] for kind in kinds):
            hits = sum(g >= GAIN for g in saved)
            found += [np.log1p(hits), min(1.0, 20 * hits / (len(saved) + 20)), max(saved, default=0) / 5]
        return 1.0, np.log1p(len(kinds[0])) / 10, *found

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _toxic_beginnings(seen: list[Counter], n: list[int]) -> list[bytes]:
    """Beginnings of windows in a share ``SHARE`` of toxic texts or more and 12 times commoner there, shortest form.

    A beginning is lengthened as long as one continuation keeps most of its
    texts, which turns ``idi`` into the whole of ``idiot``.
    """
    counts = [Counter(), Counter()]
    for kind in (0, 1):
        for word, k in seen[kind].items():
            framed = _closed(word)
            for end in range(len(START) + 2, len(framed) + 1):
                counts[kind][framed[:end]] += k
    good = {
        p: k for p, k in counts[1].items()
        if k >= max(3, SHARE * n[1]) and k / n[1] > 12 * (counts[0][p] + 0.5) / max(n[0], 1)
    }
    longer: dict[bytes, bytes] = {}
    for p in good:
        if good[p] > good.get(longer.get(p[:-1], b""), 0):
            longer[p[:-1]] = p
    found = []
    for p in good:
        if p[:-1] in good:
            continue
        while p in longer and good[longer[p]] >= 0.8 * good[p]:
            p = longer[p]
        found.append(p)
    return sorted(found, key=lambda p: (good[p], p))


def fit_toxicity(sample: list[tuple[bytes, int]]) -> ToxicityModel:
    """Train on labelled texts (1: toxic); see ``labels.labelled_sample``.

    Without a toxic text the score is a small constant.
    """
    seen, n = [Counter(), Counter()], [0, 0]
    for kind in (0, 1):
        texts_of_kind = without_copies([data for data, k in sample if k == kind])
        n[kind] = len(texts_of_kind)
        for data in texts_of_kind:
            seen[kind].update(set(chain(*windows(data))))
    ranked = sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))
    common = [_closed(w) for mark in (START, INSIDE) for w in [w for w, _ in ranked if w.startswith(mark)][:2000]]
    model = ToxicityModel(common[::-1], _toxic_beginnings(seen, n))
    x = np.array([model.features(data) for data, _ in sample]).reshape(len(sample), N_FEATURES)
    model.weights = _logistic(x, np.array([kind for _, kind in sample], dtype=float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   out: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``out`` (replaced if present).

    Null and empty texts have no windows and get the score of no evidence.
    Repeated rows get equal scores; the row order and all other columns stay.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.features(t) for t in texts(batch, text)]).reshape(-1, N_FEATURES)
            yield append_columns(batch, {out: pa.array(model.score(found), pa.float64())})

    return map_arrow(docs, score, {out: "double"})

