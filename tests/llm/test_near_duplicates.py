"""Near-duplicate components equal a comparison of all pairs."""

import random

import pytest

from docpool.llm.near_duplicates import near_duplicate_components


def brute_force(rows, percent, length):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[j:j + length]) for j in range(max(1, len(words) - length + 1))] if words else []
        sets[i] = set(runs)
    part = {i: i for i in sets}
    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and part[x] != part[y]:
                both = len(sets[x] & sets[y])
                if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    low, high = sorted((part[x], part[y]))
                    part = {i: low if p == high else p for i, p in part.items()}
    return sorted((i, len(sets[i]), part[i]) for i in ids)


def corpus():
    """Made-up families of texts: exact copies, light and heavy edits, a chain of small steps."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)] + ["Été", "naïve", " "]
    texts = [None, "", "  \n", "One", "one", "one two", "ONE\ttwo", "a b c d", "a b c d e"]
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([8, 40, 200, 3000]))
        for _ in range(10):
            words = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 4, 8])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts.append(" ".join(words))
    chain = rnd.choices(vocabulary, k=100)
    for step in range(40):
        texts.append(" ".join(chain))
        chain[(5 * step) % 100] = f"new{step}"
    rnd.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("length", [4, 5])
def test_components_equal_brute_force(spark, length):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = near_duplicate_components(docs, shingle=length).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 80, length)


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(none).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_components(twice).collect()), key=str) == [
        (1, 1, 1), (1, 1, 1), (None, 0, None), (None, 1, 1)]
