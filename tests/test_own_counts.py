"""Weights from the caller's counts and index, against plain loops over made-up ads."""

import random
from collections import Counter
from math import log

import pytest

from docpool.operators import counts as C
from docpool.operators import pooling as P
from docpool.operators import preprocess as PP
from docpool.plans import jobs

ADS = [(1, "Red boat!", "boat and red lamp"), (2, None, "lamp"), (3, "boat boat", None), (4, None, None), (1, "", "the lamp lamp"),
       (5, "the", "and")]
VECTORS = {"boat": [1.0, -2.0], "red": [0.5, 4.0], "": [3.0, 3.0]}
STOP = {"the", "and"}


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(ADS, "ad_id long, title string, body string")


@pytest.fixture(scope="module")
def dictionary(spark):
    return P.load_dictionary(spark.createDataFrame(list(VECTORS.items()), "word string, vector array<double>"))


def words(text):
    return [] if text is None else [w for w in text.lower().replace("!", "").split(" ") if w not in STOP]


def expected(boost):
    """(id, words, {term: weight}) of each ad."""
    counted = [(i, words(t) + words(b), Counter({w: boost * n for w, n in Counter(words(t)).items()}) + Counter(words(b))) for i, t, b in ADS]
    used = Counter(w for _, _, c in counted for w in c)
    return [(i, ws, {w: n / sum(c.values()) * log((len(ADS) + 1) / (used[w] + 1)) for w, n in c.items()}) for i, ws, c in counted]


@pytest.mark.parametrize("boost", [1, 3, 2.5])
def test_title_words_count_more(spark, posts, boost):
    got = sorted((r.ad_id, [(e.term, e.weight) for e in r.tfidf]) for r in jobs.tfidf_boosted(posts, {"title": boost, "body": 1}).collect())
    want = sorted((i, sorted(w.items())) for i, _, w in expected(boost))
    assert [(i, [t for t, _ in e]) for i, e in got] == [(i, [t for t, _ in e]) for i, e in want]
    assert [w for _, e in got for _, w in e] == pytest.approx([w for _, e in want for _, w in e])


def test_multiplying_the_counts_of_a_row_changes_nothing(posts):
    counted = PP.boosted_counts(posts, {"title": 3, "body": 1})
    more = counted.selectExpr("ad_id", "words", "transform(counts, x -> struct(x.term AS term, x.count * (ad_id + 1) AS count)) AS counts")
    one, other = (sorted(map(str, C.tfidf_of_counts(c, C.fit_term_index(c)).selectExpr(
        "ad_id", "transform(tfidf, e -> struct(e.term, round(e.weight, 12)))").collect())) for c in (counted, more))
    assert one == other


def test_long_count_tables(spark):
    rows = [(1, "a", 2.0), (1, "b", 6.0), (2, "a", 5.0), (3, "a", 0.0)]
    counts = spark.createDataFrame(rows, "doc long, term string, count double")
    tf = {(r.doc, r.term): r.tf for r in C.normalize_tf(counts, "doc").collect()}
    assert tf == {(1, "a"): 0.25, (1, "b"): 0.75, (2, "a"): 1.0, (3, "a"): 0.0}
    idf = {r.term: (r.df, r.idf) for r in C.inverse_doc_freq(counts, 4).collect()}
    assert idf == {"a": (2, pytest.approx(log(5 / 3))), "b": (1, pytest.approx(log(5 / 2)))}


def pooled(rows):
    """Every occurrence adds its weight times its vector; the sum of the row's weights divides."""
    out = []
    for i, ws, weight in rows:
        sums = [sum(weight[w] * VECTORS[w][d] for w in ws if w in VECTORS) for d in (0, 1)]
        out.append((i, [s / (sum(weight.values()) or len(ws) or 1) for s in sums]))
    return sorted(out)


def assert_close(got, want):
    assert [i for i, _ in got] == [i for i, _ in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b)


def test_the_stored_index_and_weights_are_enough(spark, posts, dictionary, tmp_path):
    paths = [str(tmp_path / n) for n in ("index", "weights", "result")]
    got = jobs.embed_boosted_job(posts, dictionary, *paths)
    want = pooled(expected(3))
    assert_close(sorted((r.ad_id, r.vec) for r in got.collect()), want)
    assert spark.read.parquet(paths[2]).count() == len(ADS)
    # Any other numbering of the stored tables gives the same vectors.
    index = {r.term: r.idx for r in spark.read.parquet(paths[0]).collect()}
    new = dict(zip(index.values(), random.Random(1).sample(range(-5, 1 << 40), len(index))))
    renumbered = spark.createDataFrame([(t, new[i]) for t, i in index.items()], "term string, idx long")
    weights = [(r.ad_id, r.words, [(new[e.idx], e.weight) for e in r.tfidf]) for r in spark.read.parquet(paths[1]).collect()]
    weights = spark.createDataFrame(weights, "ad_id long, words array<string>, tfidf array<struct<idx:long,weight:double>>")
    assert_close(sorted((r.ad_id, r.vec) for r in P.embed_with_index(weights, dictionary, renumbered).collect()), want)


def test_words_without_a_number_have_no_weight(spark, dictionary):
    index = spark.createDataFrame([("boat", 7), ("lamp", 7)], "term string, idx long")
    rows = [(1, ["boat", "boat", "red"], [(7, 2.0), (8, 6.0), (None, 1.0)]), (2, ["red"], None), (3, None, [(7, 1.0)]), (4, ["boat"], [(7, 1.0), (7, -1.0)])]
    df = spark.createDataFrame(rows, "ad_id long, words array<string>, tfidf array<struct<idx:int,weight:double>>")
    got = sorted((r.ad_id, r.vec) for r in P.embed_with_index(df, dictionary, index).collect())
    assert_close(got, [(1, [0.5, -1.0]), (2, [0.0, 0.0]), (3, [0.0, 0.0]), (4, [0.0, 0.0])])
