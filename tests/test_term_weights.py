"""Term weights and plain pooling against loops over small made-up word lists."""

from collections import Counter
from math import log

import pytest

from docpool.operators import pooling as P
from docpool.operators import terms as TM

ADS = [(1, ["boat", "red", "boat", ""]), (2, ["red"]), (3, []), (4, None), (1, ["lamp", "été", "red"]),
       (5, ["boat"] * 5 + ["lamp"] * 2)]
SPACE = 3  # five terms in three buckets: some must collide


@pytest.fixture(scope="module")
def ads(spark):
    return spark.createDataFrame(ADS, "ad_id long, words array<string>")


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0], sorted(row[1].items())))


def weights(df, key):
    """All rows as (id, {key: weight}), in a fixed order."""
    return in_order((r.ad_id, {e[key]: e["weight"] for e in r.tfidf}) for r in df.collect())


def expected(name, idf):
    """Share of each name in the row's words, times its IDF."""
    rows = []
    for ad, words in ADS:
        names = [name(w) for w in words or []]
        rows.append((ad, {n: c / len(names) * idf(n) for n, c in Counter(names).items()}))
    return in_order(rows)


def idf_of(name):
    used = Counter(n for _, words in ADS for n in {name(w) for w in words or []})
    return lambda n: log((len(ADS) + 1) / (used[n] + 1))


def assert_same(got, want):
    assert [(i, sorted(w)) for i, w in got] == [(i, sorted(w)) for i, w in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b)


def test_hashed_weights_with_colliding_terms(spark, ads):
    bucket = {r.term: r.idx for r in TM.hashed_term_index(ads, num_features=SPACE).collect()}
    assert set(bucket) == {"boat", "red", "lamp", "été", ""} and set(bucket.values()) <= set(range(SPACE))
    found = TM.tfidf_hashed(ads, TM.fit_hashed_idf(ads, num_features=SPACE))
    assert_same(weights(found, "idx"), expected(bucket.get, idf_of(bucket.get)))


def test_vocabulary_weights(spark, ads):
    found = TM.tfidf_vocab(ads, TM.fit_vocabulary(ads))
    assert_same(weights(found, "term"), expected(str, idf_of(str)))


def test_a_cut_vocabulary_keeps_the_commonest_terms(spark, ads):
    vocab = TM.fit_vocabulary(ads, vocab_size=3)
    assert {r.term: (r.idx, r.total, r.df) for r in vocab.table.collect()} == {
        "boat": (0, 7, 2), "lamp": (1, 3, 2), "red": (2, 3, 3)}
    row = TM.tfidf_vocab(ads, vocab).where("size(words) = 4").first()
    assert {e.term: e.weight for e in row.tfidf} == pytest.approx({"boat": 2 / 3 * log(7 / 3), "red": 1 / 3 * log(7 / 4)})


def test_mean_vectors_count_unknown_words(spark, ads):
    known = {"boat": [1.0, -2.0], "red": [0.5, 4.0]}
    dictionary = P.load_dictionary(spark.createDataFrame(list(known.items()), "word string, vector array<double>"))
    want = []
    for ad, words in ADS:
        sums = [sum(known.get(w, [0, 0])[d] for w in words or []) for d in (0, 1)]
        want.append((ad, [s / max(len(words or []), 1) for s in sums]))
    got = sorted(((r.ad_id, r.vec) for r in P.embed_mean(ads, dictionary).collect()))
    assert [i for i, _ in got] == [i for i, _ in sorted(want)]
    for (_, a), (_, b) in zip(got, sorted(want)):
        assert a == pytest.approx(b)


@pytest.mark.parametrize("hashed", [True, False])
def test_weighted_vectors(spark, ads, hashed):
    """Every occurrence adds weight times vector; the sum of the row's distinct weights divides."""
    known = {"boat": [1.0, -2.0], "red": [0.5, 4.0], "lamp": [3.0, 0.0]}
    dictionary = P.load_dictionary(spark.createDataFrame(list(known.items()), "word string, vector array<double>"))
    if hashed:
        name = {r.term: r.idx for r in TM.hashed_term_index(ads, num_features=SPACE).collect()}.get
        found = P.embed_tfidf_hashed(ads, dictionary, TM.fit_hashed_idf(ads, num_features=SPACE))
    else:
        name, found = str, P.embed_tfidf_vocab(ads, dictionary, TM.fit_vocabulary(ads))
    idf, want = idf_of(name), []
    for ad, words in ADS:
        words = words or []
        share = {n: c / len(words) * idf(n) for n, c in Counter(map(name, words)).items()}
        sums = [sum(share[name(w)] * known.get(w, [0, 0])[d] for w in words) for d in (0, 1)]
        want.append((ad, [s / (sum(share.values()) or 1) for s in sums]))
    got = sorted((r.ad_id, r.vec) for r in found.collect())
    for (a, vec), (b, other) in zip(got, sorted(want), strict=True):
        assert a == b and vec == pytest.approx(other)
