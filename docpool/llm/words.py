"""Hashes of the words of a text, computed with numpy for the whole text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18
SPACES = (9, 10, 11, 12, 13, 32)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[list(SPACES)] = 0
_WORD_VALUES = np.where(_IN_WORD == 1, BYTE_VALUES, np.uint64(0))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, PIECE + 4096)
        for i, factor in enumerate((_STEP, _STEP_BACK)):
            steps = np.full(size, factor)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``PIECE`` bytes, cut at spaces only."""
    start = 0
    while len(text) - start > PIECE:
        cuts = [c for c in (text.find(bytes([s]), start + PIECE) for s in SPACES) if c >= 0]
        if not cuts:
            break
        yield text[start:min(cuts)]
        start = min(cuts)
    yield text[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word, a word being a stretch without ASCII white space."""
    found = []
    for piece in _pieces(text):
        data = np.frombuffer(piece, np.uint8)
        inside = _IN_WORD[data]
        starts = np.flatnonzero(np.diff(inside, prepend=np.int8(0)) == 1)
        if len(starts):
            up, down = _powers_up_to(len(data))
            sums = np.add.reduceat(_WORD_VALUES[data] * up[:len(data)], starts)
            found.append(mix(sums * down[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _STEP + words[i:i + n]
    return mix(total)
