"""Text quality by gradient-boosted trees over document statistics.

Training bins each statistic into a histogram and grows complete trees level
by level on the sums of gradients per bin. All trees are stored as three flat
arrays (statistic, threshold, leaf value), so that scoring walks every document
of a batch down a tree with a few numpy operations. Scoring runs inside the
scan, on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docpool.llm.rows import append_columns, map_arrow, texts

DEPTH, TREES, BINS, RATE = 4, 60, 32, 0.15
MARKS = b".,!?:;|#$%&*=<>/\\\"'()[]{}@_-+~^"


def statistics(text: bytes) -> list[float]:
    """Length, character classes, word and line shapes, repetition."""
    n = max(len(text), 1)
    bytes_used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    many, distinct = max(len(words), 1), len(set(words))
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        bytes_used[65:91].sum() / n,
        bytes_used[97:123].sum() / n,
        bytes_used[48:58].sum() / n,
        bytes_used[128:].sum() / n,
        bytes_used[32] / n,
        len(text) / many,
        distinct / many,
        np.log1p(distinct),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        np.count_nonzero(bytes_used) / 100,
        *(bytes_used[c] / many for c in MARKS),
    ]


N_STATISTICS = len(statistics(b""))


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while len(x) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> BoostedTrees:
    """Boost ``TREES`` trees of ``DEPTH`` levels on the logistic loss."""
    inner = 2**DEPTH - 1
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges.T, x.T)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                         np.zeros((TREES, inner + 1)), float(np.log(mean / (1 - mean))))
    margin = np.full(len(y), model.start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            feature, cut = _best_splits(binned, at - first, slope, bend, width, ridge)
            nodes = slice(first, first + width)
            model.feature[tree, nodes] = feature
            split = cut < BINS - 1
            model.threshold[tree, nodes][split] = edges[cut[split], feature[split]]
            own = at - first
            at = 2 * at + 1 + (binned[np.arange(len(y)), feature[own]] > cut[own])
        leaf = at - inner
        top = np.bincount(leaf, slope, inner + 1)
        model.leaf[tree] = RATE * top / (np.bincount(leaf, bend, inner + 1) + ridge)
        margin += model.leaf[tree][leaf]
    return model


def _best_splits(binned, node, slope, bend, width, ridge):
    """Per node the statistic and last left bin of the best split; the last bin means none."""
    best = np.full(width, 1e-9)
    feature, cut = np.zeros(width, np.int64), np.full(width, BINS - 1)
    for f in range(binned.shape[1]):
        cell = node * BINS + binned[:, f]
        g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
        h = np.bincount(cell, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
        at = gain[:, :-1].argmax(axis=1)
        value = gain[np.arange(width), at]
        better = value > best
        best[better], feature[better], cut[better] = value[better], f, at[better]
    return feature, cut


def fit_quality(sample: list[tuple[bytes, int]]) -> BoostedTrees:
    """Train on labelled texts (1: good). Without texts every score is one half."""
    if not sample:
        none = np.zeros((0, 1))
        return BoostedTrees(none.astype(np.int64), none, none, 0.0)
    x = np.array([statistics(text) for text, _ in sample])
    return fit_trees(x, np.array([label for _, label in sample], dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees, text: str = "text",
                  out: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``out`` (replaced if present).

    Null counts as an empty text, which has statistics like any other.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t) for t in texts(batch, text)]).reshape(-1, N_STATISTICS)
            yield append_columns(batch, {out: pa.array(model.score(x), pa.float64())})

    return map_arrow(docs, score, {out: "double"})
