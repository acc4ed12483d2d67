"""Nearest vectors: results of the tree against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docpool.llm.nearest import SAMPLE, ClusterTree, build_index, nearest_vectors


def exact(rows, asks, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in filter(asks, good):
        scores = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)
        out[q] = [i for _, i in scores[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append(r.vec_id)
    return out


@pytest.mark.parametrize("most_sampled, queries_per_task", [(SAMPLE, 16_384), (70, 20)])
def test_recall_on_clustered_vectors_of_unequal_length(spark, most_sampled, queries_per_task):
    random = np.random.default_rng(4)
    centres = random.normal(size=(30, 16))
    points = centres[random.integers(0, 30, 3000)] + random.normal(size=(3000, 16)) * 0.4
    points *= random.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    got = found(nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                F.col("vec_id") % 20 == 0, most_sampled=most_sampled, queries_per_task=queries_per_task))
    want = exact(rows, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys()
    assert np.mean([len({*got[q]} & {*want[q]}) / 20 for q in want]) >= 0.9


def test_full_leaves_are_split_until_none_is_left(spark):
    random = np.random.default_rng(6)
    points = random.normal(size=(4000, 8)) + 5 * (random.random((4000, 1)) < 0.9)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    longest = float(np.linalg.norm(points, axis=1).max())
    few = ClusterTree(points[:70], longest)
    tree, index, sizes = build_index(rows, longest, points[:70], 500)
    assert tree.n_leaves > few.n_leaves and sum(sizes.values()) == 4000 and max(sizes.values()) <= 60 + 2 * 4000**0.5
    leaves = {r.id: r.leaf for r in index.collect()}
    assert [leaves[i] for i in range(4000)] == tree.file(points).tolist()
    # Visits without a limit meet every leaf once.
    assert all(sorted(found) == list(range(tree.n_leaves)) for found in tree.visits(points[:5], tree.n_leaves))


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [0.5, -3.0])] + [(i, [1.0, 0.0]) for i in range(10, 60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = found(nearest_vectors(df, F.col("vec_id") % 2 == 0, k=5))
    assert got == exact(rows, lambda i: i % 2 == 0, 5)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
