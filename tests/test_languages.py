"""Fits for each language of a corpus, and the comparison of document vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from docpool.config import EmbedConfig, Word2VecSettings
from docpool.operators import pooling as P
from docpool.operators import terms as TM
from docpool.operators.comparison import own_and_other_similarity
from docpool.plans import jobs

# "the" is an English, "le" a French stop word; a language without a stop list loses nothing.
POSTS = [(1, " EN", "the boat boat lamp"), (2, "en", "boat red the"), (3, "en", "le lamp"), (4, "fr", "le boat the"), (5, "FR ", "lune lune"),
         (6, None, "boat the"), (7, "", "lamp"), (8, "xx", "le le"), (9, "en", None), (2, "en", "boat red the")]
CFG = EmbedConfig(word2vec=Word2VecSettings(vector_size=3, min_count=3, num_partitions=1))


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "ad_id long, lang string, body string")


def parts(df):
    return {lang: df.where(cond) for lang, cond in {"en": "lower(trim(lang)) = 'en'", "fr": "lower(trim(lang)) = 'fr'",
                                                    None: "lang IS NULL OR trim(lang) = ''", "xx": "lang = 'xx'"}.items()}


def test_each_language_is_weighted_as_if_alone(spark, posts):
    from docpool.operators import preprocess as PP

    got = sorted((str(r.language), r.ad_id, r.words, [tuple(e) for e in r.tfidf]) for r in jobs.tfidf_by_language(posts).collect())
    want = []
    for lang, own in parts(posts).items():
        words = PP.preprocess_by_language(own)
        want += [(str(lang), r.ad_id, r.words, [tuple(e) for e in r.tfidf]) for r in TM.tfidf_vocab(words, TM.fit_vocabulary(words)).collect()]
    assert got == sorted(want) and len(got) == len(POSTS)
    assert {w for _, _, ws, _ in got for w in ws if w == "the"} and not [1 for lang, _, ws, _ in got if lang == "en" and "the" in ws]


def test_word_vectors_come_from_the_own_language(spark, posts, tmp_path):
    got = jobs.embed_by_language_job(posts, str(tmp_path / "out"), CFG).collect()
    assert len(got) == len(POSTS) and all(len(r.vec) == 3 and all(map(math.isfinite, r.vec)) for r in got)
    # Only English has words that occur three times ("boat", "the").
    assert {r.ad_id for r in got if any(r.vec)} == {1, 2}
    none = CFG.with_(word2vec=Word2VecSettings(vector_size=3, min_count=50))
    assert not any(any(r.vec) for r in jobs.embed_by_language_job(posts, None, none).collect())


@pytest.mark.parametrize("cap", [1, 4, 30, 1000])
def test_a_cap_in_the_middle_of_equal_totals(spark, cap):
    rnd = random.Random(cap)
    rows = [(rnd.choice("ab"), f"t{i}", rnd.choice([1, 1, 2, 3, 9])) for i in range(200)]
    totals = spark.createDataFrame([(g, t, n, 1) for g, t, n in rows], "g string, term string, total long, df long")
    ranked = lambda rows: {(g, t): i for g in sorted({r[0] for r in rows})
                           for i, (_, t) in enumerate(sorted((-n, t) for h, t, n in rows if h == g)[:cap])}
    got = {(r.g, r.term): r.position for r in TM.commonest_terms(totals, cap, ("g",)).collect()}
    assert got == ranked(rows)
    one = {("", r.term): r.position for r in TM.commonest_terms(totals.drop("g"), cap).collect()}
    assert one == ranked([("", t, n) for _, t, n in rows])


def test_mean_similarity_equals_a_loop_over_all_pairs(spark):
    rnd = random.Random(2)
    rows = [(i, p, [0.0] * 3 if rnd.random() < 0.2 else [rnd.gauss(0, 1) for _ in range(3)]) for i in range(30) for p in ("title", "body")]
    by = {(i, p): v for i, p, v in rows}
    ids = [i for i in range(30) if any(by[i, "title"]) and any(by[i, "body"])]
    cosine = lambda i, j: (sum(x * y for x, y in zip(by[i, "title"], by[j, "body"]))
                           / math.dist(by[i, "title"], [0] * 3) / math.dist(by[j, "body"], [0] * 3))
    table = spark.createDataFrame(rows, "ad_id long, part string, vec array<double>")
    got = own_and_other_similarity(table, 3).first()
    pairs = [cosine(i, j) for i in ids for j in ids if i != j]
    assert tuple(got) == (len(ids), pytest.approx(sum(cosine(i, i) for i in ids) / len(ids)), pytest.approx(sum(pairs) / len(pairs)))
    assert tuple(own_and_other_similarity(table.where("ad_id < 0"), 3).first()) == (0, None, None)


def test_comparison_of_small_ads(spark):
    ads = [(1, "boat", "boat"), (2, "lamp", "lamp"), (3, None, "boat"), (4, "boat", "other")]
    posts = spark.createDataFrame([(i, t, b, 5) for i, t, b in ads], "ad_id long, title string, body string, crawled_at long")
    dictionary = P.load_dictionary(spark.createDataFrame([("boat", [2.0, 0.0]), ("lamp", [0.0, 1.0])], "word string, vector array<double>"))
    got = {r.method: tuple(r)[1:] for r in jobs.compare_embeddings(posts, dictionary).collect()}
    assert got == {m: (2, pytest.approx(1.0), pytest.approx(0.0)) for m in ("mean", "tfidf_hashed", "tfidf_vocab")}


def test_comparing_vectors_stores_none_of_them(spark):
    late = F.raise_error(F.lit("computed before the result was asked for")).cast("array<double>")
    table = spark.createDataFrame([(1, "title"), (1, "body")], "ad_id long, part string").withColumn("vec", late)
    assert own_and_other_similarity(table, 3).columns == ["n_ads", "own_cosine", "other_cosine"]
