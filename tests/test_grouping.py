"""Near-duplicate groups equal a brute-force comparison of every pair of word sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docpool.operators import grouping
from docpool.operators.grouping import _open_blocks, approx_near_duplicate_groups, connected_components, kmeans_fixed_point, near_duplicate_groups
from docpool.runtime import cut_lineage


def _sets():
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    next_id = 1
    for family in range(12):
        base = rnd.sample(vocab, rnd.randint(20, 60))
        for _ in range(rnd.randint(1, 6)):
            s = list(base)
            if rnd.random() < 0.7:
                s[rnd.randrange(len(s))] = rnd.choice(vocab)
            rows.append((next_id, s))
            next_id += 1
    # Odd rows: an empty set, a null set, repeated words, and two ids holding the same set.
    rows.append((next_id, [])); next_id += 1
    rows.append((next_id, None)); next_id += 1
    rows.append((next_id, ["w1", "w1", "w2", "w2", "w3"])); next_id += 1
    rows.append((next_id, ["w1", "w2", "w3"])); next_id += 1
    return rows


def _brute_force(rows, t):
    sets = {i: set(s) for i, s in rows if s}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b:
                inter = len(sets[a] & sets[b])
                if inter >= t * (len(sets[a]) + len(sets[b]) - inter):
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() if len(m) > 1 for i in m}


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_exact_groups_match_brute_force(spark, threshold):
    rows = _sets()
    df = spark.createDataFrame(rows, "ad_id bigint, words array<string>")
    got = {r.ad_id: (r.group_id, r.group_size) for r in near_duplicate_groups(df, threshold=threshold, block_size=4, pack_rows=16).collect()}
    assert got == _brute_force(rows, threshold)


def _jaccard(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b)


def test_approximate_groups_keep_their_error_bounds(spark):
    rows = _sets()
    sets = {i: s for i, s in rows if s}
    df = spark.createDataFrame(rows, "ad_id bigint, words array<string>")
    approx = {r.ad_id: r.group_id for r in approx_near_duplicate_groups(df).collect()}
    members = {}
    for ad_id, group in approx.items():
        members.setdefault(group, []).append(ad_id)
    # Each listed ad is similar enough to some other member of its group.
    for ad_id, group in approx.items():
        assert any(_jaccard(sets[ad_id], sets[o]) >= 0.7 for o in members[group] if o != ad_id)
    # Pairs of very similar sets end up in one group.
    ids = sorted(sets)
    close = [(a, b) for a in ids for b in ids if a < b and _jaccard(sets[a], sets[b]) >= 0.95]
    assert close
    assert all(a in approx and approx.get(a) == approx.get(b) for a, b in close)
    # Every exact group member with at least 20 distinct words is listed.
    exact = _brute_force(rows, 0.9)
    assert all(i in approx for i in exact if len(set(sets[i])) >= 20)


def test_approximate_groups_find_copies_inside_a_template_family(spark):
    rng = random.Random(5)
    template = [f"a{i}" for i in range(60)]
    rows = []
    for ad in range(1200):
        changed = set(rng.sample(range(60), 14))
        rows.append((ad, [f"b{i}" if i in changed else w for i, w in enumerate(template)]))
    rows += [(5000, template), (5001, template[::-1]), (5002, ["other", *template[1:]])]
    found = approx_near_duplicate_groups(spark.createDataFrame(rows, "ad_id long, words array<string>")).collect()
    group = {r.ad_id: r.group_id for r in found}
    assert {group.get(ad) for ad in (5000, 5001, 5002)} == {5000}


def test_a_family_of_copies_is_not_compared_block_by_block(spark):
    """Sets under one key: only strangers meet the blocks of a family that is linked already."""
    held = spark.range(400).selectExpr("1L AS _key", "id AS _id", "array(id) AS _set", "0 AS _pos")
    family = spark.range(399).selectExpr("id AS node", "0L AS component")
    assert _open_blocks(held.where("_id < 399"), family, 8).count() == 0
    rows = _open_blocks(held, family, 8).collect()
    # One copy of each member of the family, and the stranger once for each of the 50 blocks and for its own.
    assert len(rows) == 399 + 51 and sum(r._id == 399 for r in rows) == 51


def test_components_of_a_long_path_stay_whole(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1002), (1002, 1001), (7000, 7000)], "src long, dst long")
    got = dict(connected_components(edges).collect())
    assert got == {**dict.fromkeys(range(n + 1), 0), **dict.fromkeys((1000, 1001, 1002), 1000), 7000: 7000}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_clusters_that_settle_slowly_reach_a_fixed_point(spark, monkeypatch):
    stored = []

    def store(df):
        stored.append(1)
        assert len(stored) < 20, "the points are stored again and again"
        return cut_lineage(df)

    monkeypatch.setattr(grouping, "cut_lineage", store)
    # Points spaced evenly on an arc: centroids shift along it for hundreds of rounds.
    n, k = 20_000, 20
    angle = F.col("id") * 1.5 / n
    points = spark.range(n).coalesce(1).select("id", F.array(F.cos(angle), F.sin(angle)).alias("v"))
    found = {r.id: r for r in kmeans_fixed_point(points, "id", "v", k).collect()}
    x = np.array([[np.cos(i * 1.5 / n), np.sin(i * 1.5 / n)] for i in range(n)])
    cluster = np.array([found[i].cluster for i in range(n)])
    assert set(cluster.tolist()) == set(range(k))
    means = np.array([x[cluster == c].mean(axis=0) for c in range(k)])
    distances = np.linalg.norm(x[:, None, :] - means[None, :, :], axis=2)
    own = distances[np.arange(n), cluster]
    assert np.all(own <= distances.min(axis=1) + 1e-9)
    assert np.allclose(own, [found[i].distance for i in range(n)], rtol=0, atol=1e-9)
