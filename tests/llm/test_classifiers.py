"""Toxicity and quality scores on labelled texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docpool.llm.labels import held_out, labelled_sample
from docpool.llm.quality import fit_quality, fit_trees, score_quality
from docpool.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = "river lantern orchard copper window gentle morning harbour paper candle meadow silver".split()
INSULTS = "grobnik vutterhead skarnface".split()  # invented words that stand for insults


def made_up_texts(n, seed):
    """Plain prose, every third text with invented insults in it: (text, toxic)."""
    rnd = random.Random(seed)
    texts = []
    for i in range(n):
        words = rnd.choices(PLAIN, k=rnd.randint(5, 60))
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS))
        texts.append((" ".join(words), int(i % 3 == 0)))
    return texts


def test_toxicity_is_right_on_texts_it_has_not_seen(spark):
    model = fit_toxicity([(t.encode(), y) for t, y in made_up_texts(300, 1)])
    unseen = made_up_texts(120, 2)
    docs = spark.createDataFrame(
        [(i, t, y, "old") for i, (t, y) in enumerate(unseen)]
        + [(900, None, 0, None), (901, "", 0, None), (902, " \n", 0, None),
           (903, "meadow " * 200_000, 0, None), (904, "meadow " * 50_000 + "Skarnface grobnik! " * 9, 1, None)],
        "doc_id long, text string, toxic int, Score string")
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 125 and all(0 <= r.score <= 1 for r in scored)
    wrong = [r.doc_id for r in scored if r.doc_id != 904 and (r.score >= 0.5) != bool(r.toxic)]
    assert not wrong
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id[900] == by_id[901] == by_id[902]
    assert by_id[904] > by_id[903]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_in_text_without_spaces():
    """Invented insults in the middle of unbroken made-up text, as in scripts that don't separate words."""
    rnd = random.Random(6)
    words = ["".join(chr(rnd.randrange(0x4E00, 0x5600)) for _ in range(2)) for _ in range(40)]

    def made(n):
        out = []
        for i in range(n):
            text = rnd.choices(words, k=rnd.randint(40, 100))
            if i % 3 == 0:
                text.insert(rnd.randrange(20, len(text)), "\u9f00\u9f01\u9f02")
            out.append(("".join(text).encode(), int(i % 3 == 0)))
        return out

    model = fit_toxicity(made(600))
    unseen = made(150)
    scores = model.score(np.array([model.features(t) for t, _ in unseen]))
    assert np.mean((scores >= 0.5) == np.array([y == 1 for _, y in unseen])) > 0.85


def test_copies_of_a_toxic_text_do_not_make_its_words_telling():
    texts = [(t.encode(), y) for t, y in made_up_texts(300, 1)]
    copied = "grobnik said the wandering tinker while pewter kettles boiled over".encode()
    model = fit_toxicity(texts + [(copied + b" %d" % i, 1) for i in range(200)])
    scores = model.score(np.array([model.features(t) for t in (b"the tinker sold pewter kettles " + b"meadow " * 9, copied)]))
    assert scores[0] < 0.5 < scores[1]


@pytest.mark.parametrize("sample", [[], [(b"only plain words", 0)], [(b"", 1)]])
def test_toxicity_without_both_kinds_still_scores(spark, sample):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, fit_toxicity(sample)).collect())


def test_trees_learn_a_rule_that_needs_two_statistics():
    rnd = np.random.default_rng(3)
    x = rnd.random((3000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.4)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) >= 0.5) == (y[2000:] == 1)).mean() > 0.95


def test_tree_scores_equal_a_walk_node_by_node():
    rnd = np.random.default_rng(4)
    x = rnd.random((300, 3))
    model = fit_trees(x, (x[:, 0] > x[:, 2]).astype(float))
    for row, score in zip(x[:40], model.score(x[:40])):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            at = 0
            while at < len(feature):
                at = 2 * at + (2 if row[feature[at]] > threshold[at] else 1)
            total += leaf[at - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_is_right_on_texts_it_has_not_seen(spark):
    rnd = random.Random(5)

    def text(good):
        words = rnd.choices(PLAIN, k=rnd.randint(8, 50))
        return ". ".join(words) + "." if good else " ".join(w.upper() + "!!$" for w in words)

    sample = [(text(i % 2).encode(), i % 2) for i in range(300)]
    rows = [(i, text(i % 2), i % 2) for i in range(80)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    scored = {r.doc_id: r for r in score_quality(docs, fit_quality(sample)).collect()}
    assert all((r.score >= 0.5) == bool(r.good) for r in scored.values() if r.good is not None)
    assert scored[900].score == scored[901].score
    assert {r.score for r in score_quality(docs, fit_quality([])).collect()} == {0.5}


def test_sample_takes_no_held_out_or_unlabelled_text(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("int").alias("toxic"))
    kept = {r[0] for r in spark.range(300).where(~held_out(F.col("id")) & (F.col("id") % 3 < 2)).collect()}
    sample = labelled_sample(docs, labels, "toxic")
    assert {int(t) for t, _ in sample} == kept and all(int(t) % 3 == y for t, y in sample)
    assert len(labelled_sample(docs, labels, "toxic", max_texts=20)) <= 20
