"""Removal of repeated text equals a look-up of every window."""

import random

import pytest

from docpool.llm.repeated_bytes import Run, encode, merge, remove_repeated_bytes
from docpool.llm.repeated_words import remove_repeated_words


def removed(rows, window, split, join):
    """Kept parts and removed counts by listing every window of every document."""
    first = {}
    parts = {i: split(t or "") for i, t in rows}
    for i in sorted(parts):
        for j in range(len(parts[i]) - window + 1):
            first.setdefault(tuple(parts[i][j:j + window]), i)
    out = {}
    for i, own in parts.items():
        hit = [False] * len(own)
        for j in range(len(own) - window + 1):
            if first[tuple(own[j:j + window])] < i:
                hit[j:j + window] = [True] * window
        runs = sum(h and not (k and hit[k - 1]) for k, h in enumerate(hit))
        out[i] = len(own), sum(hit), runs, join([p for p, h in zip(own, hit) if not h])
    return out


def corpus():
    """Made-up texts with passages, copies and repeated characters in several documents."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", " "]
    say = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passages = [say(n) for n in (9, 13, 14, 30, 200)] + ["=" * 90, "ab" * 60, "x " * 40]
    texts = [None, "", "short", "y" * 49, "y" * 50, "y" * 50, "z" * 3000, "z" * 3000]
    for _ in range(150):
        parts = [say(rnd.randrange(60)) for _ in range(3)]
        parts.insert(rnd.randrange(4), rnd.choice(passages))
        texts.append(rnd.choice(["\n", " ", ""]).join(parts))
    texts += rnd.choices(texts, k=40)
    rnd.shuffle(texts)
    return list(enumerate(texts, start=3))


def test_bytes_equal_brute_force(spark):
    rows = corpus()
    want = removed(rows, 50, lambda t: list(t.encode()), bytes)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").repartition(7)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == want


@pytest.mark.parametrize("window", [13, 3])
def test_words_equal_brute_force(spark, window):
    rows = corpus()
    want = removed(rows, window, lambda t: t.encode().split(), lambda p: b" ".join(p).decode())
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(docs, window=window).collect()}
    assert got == {i: (n, gone, kept) for i, (n, gone, _, kept) in want.items()}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table_and_null_ids(spark, remove):
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a passage of more than thirteen words that is long enough to be found in both of the rows"
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in remove(rows).collect()) == [
        (0, False), (1, False), (1, False), (2, True)]


def test_merge_keeps_order_and_shared_prefixes():
    rnd = random.Random(1)
    runs, every = [], []
    for _ in range(9):
        own = sorted(bytes(rnd.choices(b"ab", k=rnd.randrange(12))) for _ in range(rnd.randrange(1, 40)))
        shared, lengths, rest = encode(own)
        runs.append(Run({"shared": shared, "lengths": lengths, "rest": rest, "before": own, "ids": own, "firsts": own}))
        every += own
    last, got = b"", []
    for known, suffix, payload in merge(runs):
        assert payload == (suffix,) * 3
        assert known == len(last) == len(suffix) or last[:known] == suffix[:known]
        assert known in (len(last), len(suffix)) or last[known] != suffix[known]
        got.append(suffix)
        last = suffix
    assert got == sorted(every)
