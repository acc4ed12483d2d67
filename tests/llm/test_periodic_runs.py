"""Periodic runs against a search at every period."""

import random

import numpy as np
import pytest

from docpool.llm.periodic_runs import PRIME, collapse_runs, find_runs, transform


def every_run(words):
    """All (start, length, smallest period), by comparing each word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(rnd):
    """Random words, mostly with a periodic end and some changed words."""
    n, kinds = rnd.choice([0, 5, 12, 13, 30, 60, 200, 500]), rnd.choice([1, 2, 3, 30])
    words = [rnd.randrange(kinds) for _ in range(n)]
    if n and rnd.random() < 0.7:
        a = rnd.randrange(n)
        p = 1 + rnd.randrange(1 + (n - a) // 2)
        for i in range(a, n):
            words[i] = words[a + (i - a) % p]
        for _ in range(rnd.choice([0, 0, 1, 3])):
            words[rnd.randrange(n)] = 99
    return words


def test_transform_gives_exact_products():
    rnd = np.random.default_rng(1)
    a, b = rnd.integers(0, PRIME, (2, 3, 16)).astype(np.uint64)
    assert (transform(transform(a), back=True) == a).all()
    got = transform(transform(a) * transform(b) % np.uint64(PRIME), back=True)
    want = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % PRIME for k in range(16)] for x, y in zip(a, b)]
    assert got.tolist() == want


def test_runs_equal_a_search_at_every_period():
    rnd = random.Random(3)
    for _ in range(600):
        words = made_up(rnd)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == every_run(words), words


@pytest.mark.parametrize("words, runs", [
    (np.zeros(70_000, np.int64), [[0, 70_000, 1]]),
    (np.arange(90_000) % 41_001, [[0, 90_000, 41_001]]),
])
def test_long_runs(words, runs):
    assert find_runs(words).tolist() == runs


def test_texts_keep_one_period_of_each_run(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"é{w}" for w in made_up(rnd)) for _ in range(60)]
    texts += [None, "", " \n ", "a\tb\n" * 9, "a b " * 12, texts[7], "x " * 50_000]
    rows = [(i % 50, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    got = collapse_runs(docs).collect()
    assert [(r.doc_id, r.text) for r in got] == [(i, t) for i, t, _ in rows]
    for row in got:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(docs.limit(0)).count() == 0
