"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is first fitted on a bounded sample, and every vector is filed under a
leaf. Leaves that turn out too full get trees of their own, each fitted in a task
on a bounded sample of the leaf, until no leaf holds much more than the square
root of all rows. So both the leaves and their sizes grow slower than the table.
An extra component makes all vectors equally long, which turns the largest
inner product into the smallest distance. A query visits leaves best bin first:
a priority queue holds the clusters passed by, and the nearest one is opened
next. How many leaves to visit is calibrated: the true neighbours of some
vectors are found by a full scan, and visits are widened until the share of
neighbours met reaches the target.

Leaves lie in blocks of bounded size. A block's vectors are loaded into one task
and the queries that visit it stream past them; a block that very many queries
visit is loaded into several tasks, each with a part of them. Equal vectors are ranked by id
beforehand: at most ``k + 1`` of them can ever be among the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docpool.runtime import cut_lineage

SAMPLE = 20_000
PROBES = 200
TARGET = 0.96
BRANCHES = 8
LEAF = 60
BLOCK = 16_384
QUERY_ROWS = 256
QUERIES_PER_TASK = 16_384


class ClusterTree:
    """Cluster centres and their children; node 0 is the root, and leaves are numbered from left to right."""

    def __init__(self, sample: np.ndarray, longest: float, most: int = LEAF):
        """Fit on ``sample``; clusters of up to ``most`` of its points are not split."""
        self.longest = longest
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self._grow(self.lengthen(sample), np.random.default_rng(1), most)
        self._number()

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that brings all of them to one length."""
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, points: np.ndarray, random: np.random.Generator, most: int) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        parts = _k_means(points, random) if len(points) > max(most, BRANCHES) else []
        if len(parts) > 1:
            self.children[node] = [self._grow(part, random, most) for part in parts]
        return node

    def _number(self) -> None:
        """Number the leaves and lay out the nodes as arrays."""
        self.leaf, self.n_leaves, open_ = np.full(len(self.centres), -1), 0, [0]
        while open_:
            node = open_.pop()
            open_ += reversed(self.children[node])
            if not self.children[node]:
                self.leaf[node] = self.n_leaves
                self.n_leaves += 1
        self.matrix = np.array(self.centres)
        self.squares = (self.matrix**2).sum(axis=1)
        self.table = np.array([c + [-1] * (BRANCHES - len(c)) for c in self.children])

    def graft(self, trees: dict[int, tuple[list[np.ndarray], list[list[int]]]]) -> None:
        """Put trees, given as centres and children, in place of leaves. All leaves get new numbers."""
        nodes = np.flatnonzero(self.leaf >= 0)
        for node in nodes[np.argsort(self.leaf[nodes])].tolist():
            if self.leaf[node] in trees:
                centres, children = trees[self.leaf[node]]
                # The tree's root is the leaf's own node.
                base = len(self.centres) - 1
                moved = [[base + c for c in own] for own in children]
                self.children[node] = moved[0]
                self.children += moved[1:]
                self.centres += centres[1:]
        self._number()

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always on to the nearest child."""
        points, at = self.lengthen(vectors), np.zeros(len(vectors), np.int64)
        while True:
            inner = np.flatnonzero(self.table[at, 0] >= 0)
            if not len(inner):
                return self.leaf[at]
            options = self.table[at[inner]]
            # Squared distances, without the part that is the same for all centres.
            distance = self.squares[options] - 2 * np.einsum("rd,rcd->rc", points[inner], self.matrix[options])
            distance[options < 0] = np.inf
            at[inner] = options[np.arange(len(inner)), distance.argmin(axis=1)]

    def visits(self, queries: np.ndarray, most: int) -> Iterator[list[int]]:
        """The first ``most`` leaves of each query, best bin first."""
        leaf = self.leaf.tolist()
        for query in np.column_stack([queries, np.zeros(len(queries))]):
            distance = (self.squares - 2 * self.matrix @ query).tolist()
            found, queue = [], [(0.0, 0)]
            while queue and len(found) < most:
                _, node = heappop(queue)
                while self.children[node]:
                    nearest, *others = sorted(self.children[node], key=distance.__getitem__)
                    for other in others:
                        heappush(queue, (distance[other], other))
                    node = nearest
                found.append(leaf[node])
            yield found


def _k_means(points: np.ndarray, random: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    """The points in up to ``BRANCHES`` clusters, none of them empty."""
    centres = points[random.choice(len(points), BRANCHES, replace=False)]
    for _ in range(rounds):
        own = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        used = np.unique(own)
        centres = np.array([points[own == c].mean(axis=0) for c in used])
    own = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return [points[own == c] for c in np.unique(own)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _nearest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query up to ``k`` rows: positions in ids and scores, ties to the smaller id."""
    rough = queries @ vectors.T
    for query, near in zip(queries, rough):
        at = np.arange(len(ids))
        if len(at) > k:
            # Matrix products of equal vectors may differ in the last bits; the margin keeps both.
            least = np.partition(near, -k)[-k]
            at = np.flatnonzero(near >= least - 1e-9 * max(1.0, abs(least)))
        exact = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -exact))[:k]
        yield ids[at[best]], exact[best]


_FOUND = "query long, id long, score double"


def _batch(found: list[tuple]) -> pa.RecordBatch:
    """(query, ids, scores) of several queries as rows."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
         pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
        names=["query", "id", "score"])


def _scan(probes: np.ndarray, k: int):
    """Compare every vector with all probes; query numbers are positions of probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _nearest(probes, batch.column(0).to_numpy(), _matrix(batch.column(1)), k)
                yield _batch([(q, *found) for q, found in enumerate(near)])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _file(tree: ClusterTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))],
                                             names=["id", "vector", "leaf"])

    return run


def _fit_leaf(longest: float, most: int, sizes: dict[int, int]):
    """A sample of one full leaf to the nodes of a tree that splits it into leaves of about ``most`` rows."""
    def run(table: pa.Table) -> pa.Table:
        leaf = table["leaf"][0].as_py()
        sample = _matrix(table.sort_by("id")["vector"].combine_chunks())
        tree = ClusterTree(sample, longest, most * len(sample) // sizes[leaf])
        return pa.table({"leaf": pa.array([leaf] * len(tree.centres), pa.int32()),
                         "node": pa.array(range(len(tree.centres)), pa.int32()),
                         "children": pa.array(tree.children, pa.list_(pa.int32())),
                         "centre": pa.array(tree.centres, pa.list_(pa.float64()))})

    return run


def build_index(distinct: DataFrame, longest: float, sample: np.ndarray,
                most_sampled: int) -> tuple[ClusterTree, DataFrame, dict[int, int]]:
    """A tree, all rows ``(id, vector, leaf)`` and the leaves' sizes; full leaves are split until none is left.

    A leaf is full beyond twice the square root of all rows. One whose vectors
    k-means can't tell apart stays as it is.
    """
    tree = ClusterTree(sample, longest)
    while True:
        index = cut_lineage(distinct.mapInArrow(_file(tree), "id long, vector array<double>, leaf int"))
        sizes = dict(index.groupBy("leaf").count().collect())
        most = LEAF + int(2 * sum(sizes.values()) ** 0.5)
        full = {leaf: n for leaf, n in sizes.items() if n > most}
        if not full:
            return tree, index, sizes
        size = index.sparkSession.createDataFrame(list(full.items()), "leaf int, n long")
        some = index.join(F.broadcast(size), "leaf").where(F.pmod(F.xxhash64("id"), F.col("n")) < most_sampled)
        nodes = some.select("leaf", "id", "vector").groupBy("leaf").applyInArrow(
            _fit_leaf(longest, most, full), "leaf int, node int, children array<int>, centre array<double>")
        trees: dict[int, tuple[list, list]] = {}
        for r in sorted(nodes.collect(), key=lambda r: (r.leaf, r.node)):
            centres, children = trees.setdefault(r.leaf, ([], []))
            centres.append(np.array(r.centre))
            children.append(r.children)
        split = {leaf: nodes for leaf, nodes in trees.items() if len(nodes[0]) > 1}
        if not split:
            return tree, index, sizes
        tree.graft(split)


def calibrated_visits(tree: ClusterTree, index: DataFrame, probes: np.ndarray, k: int, target: float) -> int:
    """The fewest leaves with which the probes meet ``target`` of their true neighbours."""
    true = _best(index.select("id", "vector").mapInArrow(_scan(probes, k), _FOUND), k)
    leaves = true.join(index.select("id", "leaf"), "id").select("query", "leaf").collect()
    order = [{leaf: n for n, leaf in enumerate(found, 1)} for found in tree.visits(probes, tree.n_leaves)]
    needed = sorted(order[r.query][r.leaf] for r in leaves)
    return needed[min(len(needed) - 1, int(target * len(needed)))]


def _visit(tree: ClusterTree, visits: int, blocks: list[tuple[int, int]]):
    """Queries to one row for each block that holds some of their leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, to, leaves = [], [], []
            for row, found in enumerate(tree.visits(_matrix(batch.column(1)), visits) if batch.num_rows else ()):
                by_block: dict[int, list[int]] = {}
                for leaf in found:
                    first, n = blocks[leaf]
                    for block in range(first, first + n):
                        by_block.setdefault(block, []).append(leaf)
                rows += [row] * len(by_block)
                to += by_block
                leaves += by_block.values()
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(to, pa.int32()), batch.column(0).take(at), batch.column(1).take(at),
                 pa.array(leaves, pa.list_(pa.int32()))], names=["block", "id", "vector", "leaves"])

    return run


def _search(k: int):
    """Rows in the order of tasks, in each first a block's vectors and then queries that visit it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, ready = None, [], None
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                blocks, is_query = batch.column(0).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
                for lo, hi in zip([0, *cuts], [*cuts, len(blocks)]):
                    part = batch.slice(lo, hi - lo)
                    ids, vectors = part.column(1).to_numpy(), _matrix(part.column(2))
                    if blocks[lo] != block:
                        block, parts, ready = blocks[lo], [], None
                    if not is_query[lo]:
                        parts.append((ids, vectors, part.column(3).flatten().to_numpy()))
                        continue
                    if ready is None:
                        if not parts:
                            continue
                        ready = [np.concatenate(c) for c in zip(*parts)]
                    found = []
                    for query, vector, leaves in zip(ids, vectors, part.column(3)):
                        own = np.isin(ready[2], leaves.values.to_numpy())
                        found += [(query, *f) for f in _nearest(vector[None], ready[0][own], ready[1][own], k)]
                    yield _batch(found)

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", target: float = TARGET, most_sampled: int = SAMPLE,
                    queries_per_task: int = QUERIES_PER_TASK) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row that ``queries`` selects, its ``k`` nearest others.

    Nearness is the inner product in double precision; ties go to the smaller
    id, which must be a whole number. Vectors that are null, all zero or hold
    null or non-finite components take no part, nor do those of another length
    than most. Rows with a null id are left out, and repeated ids must have equal
    vectors. ``target`` is the recall that the number of visits is calibrated for;
    ``most_sampled`` bounds the rows on which one tree is fitted.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = f"query_id long, rank int, {id_col} long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = cut_lineage(rows.where(F.size("vector") == common.n))
    alike = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).select("id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(distinct.agg(F.sqrt(F.max(square))).first()[0])
    sample = np.array([r.vector for r in distinct.orderBy(F.xxhash64("id"), "id").limit(most_sampled).collect()])
    tree, index, sizes = build_index(distinct, longest, sample, most_sampled)
    visits = calibrated_visits(tree, index, sample[:PROBES], k + 1, target)

    blocks, filled, block = [], 0, 0
    for leaf in range(tree.n_leaves):
        n = sizes.get(leaf, 0)
        if filled and filled + n > BLOCK:
            block, filled = block + 1, 0
        parts = max(1, -(-n // BLOCK))
        blocks.append((block, parts))
        filled += n
        if parts > 1:
            block, filled = block + parts, 0
    # One row for each leaf; leaves are few, as their number grows with the square root of the table.
    places = vectors.sparkSession.createDataFrame(
        [(leaf, first, n) for leaf, (first, n) in enumerate(blocks)], "leaf int, first int, n int")
    stored = index.join(F.broadcast(places), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("n"))).cast("int").alias("block"),
        "id", "vector", F.array("leaf").alias("leaves"))
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("query"))
    routed = cut_lineage(asking.select(F.col("query").alias("id"), "vector").mapInArrow(
        _visit(tree, visits, blocks), "block int, id long, vector array<double>, leaves array<int>"))
    parts = cut_lineage(routed.groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / queries_per_task).cast("int").alias("parts")))
    n_tasks = parts.agg(F.sum("parts")).first()[0] or 1
    task = (F.col("block").cast("long") * (1 << 31) + F.col("part")).alias("task")
    loaded = stored.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = routed.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    met = (
        loaded.select(task, "id", "vector", "leaves", F.lit(False).alias("asks"))
        .unionByName(dealt.select(task, "id", "vector", "leaves", F.lit(True).alias("asks")))
        .repartition(n_tasks, "task").sortWithinPartitions("task", "asks").mapInArrow(_search(k + 1), _FOUND)
    )
    best = _best(met, k + 1).select("query", "id", "score")
    askers = rows.where("asks").join(asking, "vector").select(F.col("id").alias("query_id"), "query")
    others = askers.join(best, "query").where(F.col("query_id") != F.col("id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
