"""Section suggestions, preview sentences, term drift and smoothed vectors, against plain loops over made-up ads."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from docpool.operators import pooling as P
from docpool.operators.key_sentences import key_sentences
from docpool.operators.profiles import term_drift
from docpool.operators.smooth_weights import embed_smoothed

RND = random.Random(5)
WORDS = [f"w{i}" for i in range(30)]
VECTORS = {w: [RND.gauss(0, 1) for _ in range(4)] for w in WORDS[:25]}


def cosine(a, b):
    a, b = np.array(a), np.array(b)
    return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))


@pytest.fixture(scope="module")
def dictionary(spark):
    return P.load_dictionary(spark.createDataFrame(list(VECTORS.items()), "word string, vector array<double>"))


def test_preview_is_the_closest_sentence(spark, dictionary):
    def sentence(n):
        return " ".join(RND.choices(WORDS, k=n))

    ads = [(i, [sentence(RND.randint(1, 6)) + RND.choice(".!?") for _ in range(RND.randint(1, 9))]) for i in range(40)]
    table = [(i, "  " + RND.choice([" ", "\n", "\r\n"]).join(parts)) for i, parts in ads]
    odd = [(100, None), (101, ""), (102, "unknown. words."), (103, "w1 w2. w1 w2. 3.5 w9"), (104, " \n ")]
    got = {r.ad_id: r for r in key_sentences(spark.createDataFrame(table + odd, "ad_id long, body string"), dictionary).collect()}
    total = lambda text: np.sum([VECTORS.get(w.strip(".!?"), [0.0] * 4) for w in text.split()], axis=0)
    for i, parts in ads:
        whole = total(" ".join(parts))
        cosines = [cosine(total(p), whole) if np.any(total(p)) else -2 for p in parts]
        if max(cosines) == -2:
            assert got[i][1:] == (len(parts), None, None, None)
            continue
        at = next(j for j, c in enumerate(cosines) if c >= max(cosines) - 1e-12)
        assert got[i][1:4] == (len(parts), at + 1, parts[at]) and got[i].cosine == pytest.approx(cosines[at])
    assert [got[i].n_sentences for i in range(100, 105)] == [0, 0, 2, 3, 0]
    assert [got[i].position for i in (100, 101, 102, 104)] == [None] * 4 and got[103].position in (1, 3)


def test_drift_compares_each_month_with_the_last_one_that_has_terms(spark):
    rows = []
    for i in range(150):
        words = RND.choice([None, [], [""], RND.choices(WORDS[:12], k=5), RND.choices(WORDS, k=3) + [""]])
        rows.append((i, RND.choice([1, 1, 2, 3]), dt.datetime(2025, RND.randint(1, 9), 3), words))
    rows = [r[:3] + ((r[3] or []) + ["all"],) for r in rows if r[0] % 3] + [(900, 9, dt.datetime(2025, 1, 31), ["all"])]
    df = Counter(w for r in rows for w in set(r[3]))
    profiles = defaultdict(Counter)
    for _, owner, day, words in rows:
        profiles[owner, day.date().replace(day=1)].update({"": 0} | Counter(w for w in words if w))
    weights = {k: {w: n * math.log((len(rows) + 1) / (df[w] + 1)) for w, n in c.items() if w and df[w] < len(rows)}
               for k, c in profiles.items()}
    got = term_drift(spark.createDataFrame(rows, "ad_id long, advertiser_id long, posted_at timestamp, words array<string>")).collect()
    assert len(got) == len(profiles) and sum(r.n_ads for r in got) == len(rows)
    for r in got:
        own = weights[r.advertiser_id, r.month]
        earlier = [m for (a, m), w in weights.items() if a == r.advertiser_id and m < r.month and w]
        assert r.prev_month == max(earlier, default=None)
        if not own or not earlier:
            assert r.cosine_prev is None
            continue
        last = weights[r.advertiser_id, r.prev_month]
        length = lambda w: math.sqrt(sum(x * x for x in w.values()))
        assert r.cosine_prev == pytest.approx(sum(x * last.get(w, 0) for w, x in own.items()) / length(own) / length(last))


def test_smoothed_vectors_lack_the_common_direction(spark, dictionary):
    rows = [(i, RND.choices(WORDS, k=RND.randint(1, 9))) for i in range(60)] + [(70, None), (71, ["unknown", ""])]
    total = Counter(w for _, ws in rows for w in ws or [])
    part = {w: n / total.total() for w, n in total.items()}
    v = np.array([np.sum([np.array(VECTORS.get(w, [0.0] * 4)) * 1e-3 / (1e-3 + part[w]) for w in ws], axis=0) / len(ws)
                  if ws else [0.0] * 4 for _, ws in rows])
    u = np.linalg.svd(v)[2][0]
    for times in (1, 2):
        table = spark.createDataFrame(rows * times, "ad_id long, words array<string>")
        got = embed_smoothed(table, dictionary).collect()
        assert len(got) == len(rows) * times
        want = dict(zip([i for i, _ in rows], v - np.outer(v @ u, u)))
        assert all(r.vec == pytest.approx(want[r.ad_id], abs=1e-12) for r in got)
    bad = P.load_dictionary(spark.createDataFrame([("a", [float("nan")])], "word string, vector array<double>"))
    with pytest.raises(ValueError):
        embed_smoothed(table, bad)
