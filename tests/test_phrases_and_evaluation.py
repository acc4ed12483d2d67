"""Phrases, held-out label prediction and streamed IDF, against plain loops over made-up ads."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from docpool.operators.evaluation import predict_labels
from docpool.streaming import current_terms
from docpool.streaming.jobs import read_stream

RND = random.Random(8)


def softmax_chances(x, y, classes, at):
    """Chances at the points ``at`` under the penalised softmax fit, by Newton steps."""
    ones = lambda a: np.hstack([a, np.ones((len(a), 1))])
    x, at, k = ones(x), ones(at), len(classes)
    target = (y[:, None] == np.array(classes)).astype(float)
    penalty = np.repeat(np.r_[[0.002] * (x.shape[1] - 1), 0.0][:, None], k, axis=1)
    w = np.zeros((x.shape[1], k))
    chances = lambda a: (e := np.exp(a @ w - (a @ w).max(1, keepdims=True))) / e.sum(1, keepdims=True)
    for _ in range(60):
        p = chances(x)
        slope = (x.T @ (p - target) / len(x) + penalty * w).ravel()
        inner = np.einsum("ni,nj,nk,kl->nikjl", x, x, p, np.eye(k)) - np.einsum("ni,nj,nk,nl->nikjl", x, x, p, p)
        bend = inner.mean(0).reshape(w.size, w.size) + np.diag(penalty.ravel())
        w = w - np.linalg.lstsq(bend, slope, rcond=None)[0].reshape(w.shape)
    return chances(at)


def test_every_row_is_judged_by_a_model_of_other_owners(spark):
    centres = {"cars": (2, 0), "boats": (0, 2), "jobs": (-1, -1)}
    rows = []
    for i in range(150):
        name = RND.choice([*centres, "cars"])
        rows.append((name, RND.randint(-9, 9), [c + RND.gauss(0, 1.2) for c in centres[name]]))
    rows += [("rare", 5, [0.0, 1.0]), ("rare", 10, [1.0, 1.0])]  # one fold holds all of them
    table = spark.createDataFrame(rows + [(None, 1, [9.0, 9.0])], "section string, advertiser_id long, vec array<double>")
    got = {r.section: r for r in predict_labels(table, "section", "advertiser_id").collect()}
    hits, losses, guesses = Counter(), {}, {}
    for fold in range(5):
        train, test = ([r for r in rows if (r[1] % 5 == fold) == own] for own in (False, True))
        shares = Counter(r[0] for r in train)
        classes = sorted(shares)
        chances = softmax_chances(np.array([r[2] for r in train]), np.array([r[0] for r in train]), classes, np.array([r[2] for r in test]))
        for (name, _, _), p in zip(test, chances):
            if name in shares:
                hits[name] += classes[p.argmax()] == name
                losses.setdefault(name, []).append(-math.log(p[classes.index(name)]))
                guesses.setdefault(name, []).append(-math.log(shares[name] / len(train)))
    assert got.keys() == {r[0] for r in rows}
    assert tuple(got["rare"]) == ("rare", 2, 0, None, None)
    for name in centres:
        assert got[name].n_ads == sum(r[0] == name for r in rows) and got[name].hits == hits[name]
        assert got[name].log_loss == pytest.approx(np.mean(losses[name]), rel=1e-4)
        assert got[name].base_loss == pytest.approx(np.mean(guesses[name]))


def test_replaced_versions_take_their_terms_back(spark, tmp_path):
    schema = "ad_id bigint, crawled_at timestamp, body string"
    start = dt.datetime(2025, 1, 1)
    rows = [(i % 25, start + dt.timedelta(days=RND.randint(0, 40)), i) for i in range(120)]
    rows = list({r[:2]: r for r in rows}.values())
    rows = [(a, t, RND.choice([None, "", " ", " ".join(RND.choices("red boat lamp sofa".split(), k=3)) + f" only{i}"])) for a, t, i in rows]
    rows += RND.sample(rows, 20)  # copies
    RND.shuffle(rows)
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    # A file for each batch, and a stop after the first half.
    for half in (rows[:70], rows[70:]):
        for i in range(0, len(half), 35):
            spark.createDataFrame(half[i:i + 35], schema).coalesce(1).write.mode("append").parquet(folder)
        stream = read_stream(spark, folder, spark.createDataFrame([], schema).schema, max_files=1)
        current_terms.stream_document_frequencies(stream, out, checkpoint)
    latest = {}
    for ad, crawled, body in rows:
        latest[ad] = max(latest.get(ad, (start - dt.timedelta(1), "")), (crawled, body), key=lambda v: v[0])
    # Blank text has no words, and empty text has one empty word.
    words = lambda body: [] if body in (None, " ") else set(body.split(" "))
    want = Counter(w for _, body in latest.values() for w in words(body))
    got = {r.term: (r.df, r.idf) for r in current_terms.current_idf(spark, out).collect()}
    assert got == {w: (n, pytest.approx(math.log((len(latest) + 1) / (n + 1)))) for w, n in want.items()}
