"""Clustering and grouping of ads: k-means over vectors, near-duplicate groups over word sets.

Each round of the connected components is cut from the lineage by a
checkpoint in the shared folder, so a lost executor only repeats the current
round.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpool.functions import vectors as V
from docpool.operators.terms import index_in_order
from docpool.runtime import cut_lineage, where_computed

# ---------------------------------------------------------------------------
# Connected components
# ---------------------------------------------------------------------------


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest node id reachable from each node of ``edges``.

    Alternates two steps until all links lead straight to a component's smallest
    node: every node hands its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows. Paths shrink by half or more each time, so the number of rounds
    grows with the logarithm of the longest path. A node linked only with
    itself is its own component.
    """
    pairs = cut_lineage(
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct()
    )
    links = pairs.where(F.col("a") != F.col("b"))
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        upper = (
            links.select(F.col("b").alias("n"), F.col("a").alias("larger"))
            .join(least.withColumnRenamed("a", "n"), "n")
            .select(F.col("larger").alias("a"), F.col("m").alias("b")).distinct()
        )
        lowest = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(lower.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
    return (
        links.unionByName(links.select(F.col("b").alias("a"), "b")).unionByName(pairs.where(F.col("a") == F.col("b")))
        .groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    )


def _are_stars(links: DataFrame) -> bool:
    """True if every node is linked to one smaller node at most, and no such node to a smaller one still."""
    ends = links.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").isEmpty()


def _groups_from_edges(edges: DataFrame, id_col: str) -> DataFrame:
    comp = connected_components(edges, "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias(id_col), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Exact near-duplicate groups: prefix filtering
# ---------------------------------------------------------------------------


def _prefix_length(size, threshold: float):
    # Two sets with Jaccard >= t share a token among the first |x| - ceil(t |x|) + 1
    # tokens of each set, under any one global token order.
    return size - F.ceil(F.lit(threshold) * size).cast("int") + 1


def _forest_of_similar(threshold: float):
    """Verify the candidate pairs of a pack of block pairs; return spanning-forest edges of the links.

    A pack holds many small block pairs (one per token and block pair). They
    share one union-find, so a pair already linked through an earlier block
    is not compared again and only forest edges leave the task. It starts with the
    components in ``_comp``, each named by one of its ids.

    Before any set is compared, numpy masks drop pairs that fail the length
    filter or the positional filter: if the block's token sits at position
    ``i`` of ``x`` and ``j`` of ``y``, and it is the first token they share,
    their overlap is at most ``1 + min(|x| - i - 1, |y| - j - 1)``. A similar
    pair meets under its first shared token, where that bound holds, so the
    filters drop no similar pair.
    """
    share = threshold / (1.0 + threshold)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find(x):
            while parent.get(x, x) != x:
                parent[x] = parent.get(parent[x], parent[x])
                x = parent[x]
            return x

        sets: dict[int, frozenset] = {}

        def set_of(i, arr):
            got = sets.get(i)
            if got is None:
                got = sets[i] = frozenset(arr.tolist())
            return got

        src, dst = [], []
        if len(pdf) == 0:
            return pd.DataFrame({"src": pd.Series(src, dtype="int64"), "dst": pd.Series(dst, dtype="int64")})
        # Sort the pack once by block pair, left rows first, and walk it by offsets.
        block_no = pdf.groupby(["_key", "_bi", "_bj"], sort=False).ngroup().to_numpy()
        side = pdf["_side"].to_numpy()
        order = np.lexsort((side, block_no))
        block_no, side = block_no[order], side[order]
        ids = pdf["_id"].to_numpy()[order]
        arrs = pdf["_set"].to_numpy()[order]
        sizes = np.fromiter((len(x) for x in arrs), dtype=np.float64, count=len(arrs))
        pos = pdf["_pos"].to_numpy(dtype=np.float64)[order]
        on_diagonal = (pdf["_bi"].to_numpy() == pdf["_bj"].to_numpy())[order]
        parent.update(zip(ids.tolist(), pdf["_comp"].to_numpy()[order].tolist()))
        starts = np.flatnonzero(np.r_[True, block_no[1:] != block_no[:-1]])
        ends = np.r_[starts[1:], len(block_no)]
        for lo, hi in zip(starts.tolist(), ends.tolist()):
            mid = lo + int(np.searchsorted(side[lo:hi], 1))
            diag = bool(on_diagonal[lo])
            if hi - lo < 2 or (not diag and (mid == lo or mid == hi)):
                continue
            r_lo, r_hi = (lo, hi) if diag else (mid, hi)
            lids, rids = ids[lo:mid], ids[r_lo:r_hi]
            a_sz, b_sz = sizes[lo:mid, None], sizes[None, r_lo:r_hi]
            length_ok = np.minimum(a_sz, b_sz) >= threshold * np.maximum(a_sz, b_sz) - 1e-9
            bound = 1.0 + np.minimum(a_sz - pos[lo:mid, None] - 1.0, b_sz - pos[None, r_lo:r_hi] - 1.0)
            mask = length_ok & (bound >= share * (a_sz + b_sz) - 1e-9) & (lids[:, None] != rids[None, :])
            if diag:
                mask = np.triu(mask, k=1)
            li, ri = np.nonzero(mask)
            for i, j in zip(li.tolist(), ri.tolist()):
                a, b = int(lids[i]), int(rids[j])
                ra, rb = find(a), find(b)
                if ra == rb:
                    continue
                sa, sb = set_of(a, arrs[lo + i]), set_of(b, arrs[r_lo + j])
                inter = len(sa & sb)
                if inter >= threshold * (len(sa) + len(sb) - inter):
                    parent[max(ra, rb)] = min(ra, rb)
                    src.append(a)
                    dst.append(b)
        return pd.DataFrame({"src": pd.Series(src, dtype="int64"), "dst": pd.Series(dst, dtype="int64")})

    return run


_BLOCK_COLUMNS = ("_key", "_id", "_set", "_pos", "_comp", "_side", "_bi", "_bj")


def _own_blocks(held: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every set once under each of its keys, in a block of its own key; block ``i`` meets only itself.

    The key's smallest id joins all its blocks, which links a family of near-copies across them.
    """
    rows = held.join(sizes, "_key").withColumn("_comp", F.col("_id")).withColumn("_side", F.lit(0))
    own = rows.withColumn("_bi", F.pmod(F.xxhash64("_id", "_key"), F.col("_nblk")).cast("int"))
    first = rows.where((F.col("_id") == F.col("_first")) & (F.col("_nblk") > 1)).withColumn(
        "_bi", F.explode(F.sequence(F.lit(0), F.col("_nblk") - 1)))
    return own.unionByName(first).withColumn("_bj", F.col("_bi")).select(*_BLOCK_COLUMNS)


def _open_blocks(held: DataFrame, components: DataFrame, block_size: int) -> DataFrame:
    """The pairs of blocks under each key that can still link two components.

    The members of a key's largest component are never compared with each other.
    They only meet the others, so a large family with a few strangers is copied
    once for each block of strangers. A key within one component has no rows.
    """
    rows = held.join(components.select(F.col("node").alias("_id"), "component"), "_id", "left").withColumn(
        "_comp", F.coalesce("component", "_id"))
    parts = rows.groupBy("_key", "_comp").agg(F.count(F.lit(1)).alias("n"))
    keys = parts.groupBy("_key").agg(
        F.max_by("_comp", F.struct("n", "_comp")).alias("_main"), F.max("n").alias("most"), F.sum("n").alias("every"))
    keys = cut_lineage(keys.where("most < every").select(
        "_key", "_main", F.ceil((F.col("every") - F.col("most")) / block_size).cast("int").alias("_others"),
        F.ceil(F.col("most") / block_size).cast("int").alias("_family")))
    place = F.xxhash64("_id")
    rows = rows.join(keys, "_key").withColumn("_blk", F.when(
        F.col("_comp") == F.col("_main"), F.col("_others") + F.pmod(place, F.col("_family"))
    ).otherwise(F.pmod(place, F.col("_others"))).cast("int"))
    left = rows.where("_blk < _others").withColumn("_side", F.lit(0)).withColumn("_bi", F.col("_blk")).withColumn(
        "_bj", F.explode(F.sequence(F.col("_blk"), F.col("_others") + F.col("_family") - 1)))
    right = rows.where("_blk > 0").withColumn("_side", F.lit(1)).withColumn("_bj", F.col("_blk")).withColumn(
        "_bi", F.explode(F.sequence(F.lit(0), F.least("_blk", "_others") - 1)))
    return left.select(*_BLOCK_COLUMNS).unionByName(right.select(*_BLOCK_COLUMNS))


def _similar_links(held: DataFrame, threshold: float, block_size: int, pack_rows: int) -> DataFrame:
    """Links ``(src, dst)`` that join the same ids as all similar pairs under a common ``_key`` would.

    Sets under one key are hashed into blocks of about ``block_size``. First each
    block is compared in itself, which settles all keys of one block and links
    most near-copies. Keys of several blocks then go on only where they hold
    several components. Blocks are hashed into packs of about ``pack_rows`` rows,
    so small keys share a task while memory per task stays bounded.
    """
    def verified(blocks: DataFrame, n_rows: int) -> DataFrame:
        n_packs = max(held.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / pack_rows))
        packed = blocks.withColumn("_pack", F.pmod(F.xxhash64("_key", "_bi", "_bj"), F.lit(n_packs)))
        return cut_lineage(packed.groupBy("_pack").applyInPandas(_forest_of_similar(threshold), "src bigint, dst bigint"))

    # A key held by one set alone can link nothing; dropping it skips most rare tokens.
    sizes = held.groupBy("_key").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_id").alias("_first")).where("_cnt > 1")
    sizes = cut_lineage(sizes.withColumn("_nblk", F.ceil(F.col("_cnt") / block_size).cast("int")))
    links = verified(_own_blocks(held, sizes), sizes.agg(F.sum("_cnt")).first()[0] or 0)
    large = sizes.where("_nblk > 1").select("_key")
    if large.isEmpty():
        return links
    rest = _open_blocks(held.join(large, "_key"), connected_components(links), block_size)
    return links.unionByName(verified(rest, rest.count()))


def _link_identical(s: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Star edges to the smallest id that holds the same set, and one row per different set."""
    digest = F.sha2(F.array_join(F.array_sort("_set"), "\u0000"), 256)
    same = s.select("_id", digest.alias("_d"))
    reps = same.groupBy("_d").agg(F.min("_id").alias("_rep"))
    same_edges = same.join(reps, "_d").where(F.col("_id") != F.col("_rep")).select(F.col("_id").alias("src"), F.col("_rep").alias("dst"))
    return same_edges, s.join(reps.select(F.col("_rep").alias("_id")), "_id", "left_semi")


def near_duplicate_groups(
    sets: DataFrame, id_col: str = "ad_id", set_col: str = "words", threshold: float = 0.9, block_size: int = 512,
    pack_rows: int = 8192,
) -> DataFrame:
    """Groups of ids whose word sets have Jaccard similarity >= ``threshold``, linked transitively.

    Exact: tokens are numbered globally by document frequency (rarest first),
    each set sends its prefix tokens as join keys, and the sets meeting
    under one token are compared in bounded blocks. Only the edges of a
    spanning forest leave each block, so families of near-copies do not
    multiply into all their pairs. Identical sets are linked directly.
    """
    s = where_computed(sets.select(F.col(id_col).alias("_id"), F.array_distinct(F.col(set_col)).alias("_set")), F.size("_set") > 0)
    s = cut_lineage(s)
    same_edges, distinct_sets = _link_identical(s)
    token_df = distinct_sets.select(F.explode("_set").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    # Tokens are numbered in the global order, rarest first, so a set becomes a sorted
    # array of integers: its prefix is a slice, and verification compares integers.
    token_ids = index_in_order(token_df, [F.asc("df"), F.asc("tok")], "tid").select("tok", "tid")
    ranked = distinct_sets.select("_id", F.explode("_set").alias("tok")).join(token_ids, "tok")
    prefix = (
        ranked.groupBy("_id")
        .agg(F.array_sort(F.collect_list("tid")).alias("_set"))
        .withColumn("_p", F.slice("_set", 1, _prefix_length(F.size("_set"), threshold)))
        .select("_id", "_set", F.posexplode("_p").alias("_pos", "_key"))
    )
    edges = _similar_links(prefix, threshold, block_size, pack_rows)
    return _groups_from_edges(edges.unionByName(same_edges), id_col)


# ---------------------------------------------------------------------------
# Approximate near-duplicate groups: MinHash banding
# ---------------------------------------------------------------------------


def approx_near_duplicate_groups(
    sets: DataFrame, id_col: str = "ad_id", set_col: str = "words",
    bands: int = 20, rows_per_band: int = 5, link_threshold: float = 0.7, block_size: int = 512, pack_rows: int = 8192,
) -> DataFrame:
    """Near-duplicate groups from MinHash signatures, without comparing all pairs.

    Identical sets are linked directly. Different sets that agree on every row
    of some band share a bucket; all sets of a bucket are compared in bounded
    blocks and linked when their exact Jaccard similarity is at least
    ``link_threshold``, so a dissimilar member never hides the others.
    """
    n_hash = bands * rows_per_band
    s = where_computed(sets.select(F.col(id_col).alias("_id"), F.array_distinct(F.col(set_col)).alias("_set")), F.size("_set") > 0)
    s = cut_lineage(s)
    mins = [F.array_min(F.transform(F.col("_set"), _hasher(k))).alias(f"_h{k}") for k in range(n_hash)]
    same_edges, distinct_sets = _link_identical(s)
    signed = distinct_sets.select("_id", *mins)
    keys = [
        F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows_per_band + r}") for r in range(rows_per_band)])
        for b in range(bands)
    ]
    buckets = cut_lineage(signed.select("_id", F.explode(F.array(*keys)).alias("_key")))
    # Only buckets of several sets need the sets themselves.
    shared = buckets.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Sets of one bucket have no common order of tokens; position 0 leaves the positional filter open.
    members = buckets.join(shared, "_key", "left_semi").join(s, "_id").withColumn("_pos", F.lit(0))
    edges = _similar_links(members, link_threshold, block_size, pack_rows)
    return _groups_from_edges(edges.unionByName(same_edges), id_col)


def _hasher(k: int):
    return lambda t: F.xxhash64(F.lit(k), t)


# ---------------------------------------------------------------------------
# k-means to a fixed point
# ---------------------------------------------------------------------------


# Distances of unit vectors that differ by less count as equal.
SAME_DISTANCE = 1e-10
# MLlib's rounds before the rest is left to the slower exact ones.
MOST_REFINEMENTS = 10_000


def kmeans_fixed_point(
    points: DataFrame, id_col: str, vec_col: str, k: int = 20, seed: int = 11
) -> DataFrame:
    """``(id, cluster, distance)``: a fixed point of Lloyd's iteration on unit vectors.

    MLlib's k-means|| seeds the centroids and refines them until they rest, which
    takes more rounds the more points there are; Lloyd rounds written
    as DataFrame jobs then continue until no point changes cluster, so every
    centroid is exactly the mean of its members and every point sits in a
    nearest cluster. A point only moves to a centroid that is nearer by more than
    rounding errors, so the rounds always come to an end. Centroids (``k`` by
    ``dim`` numbers) are the only state on the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    pts = cut_lineage(points.select(F.col(id_col).alias("_id"), V.unit(F.col(vec_col).cast("array<double>")).alias("_u")))
    n = pts.count()
    if n == 0:
        return pts.select(F.col("_id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    kk = min(k, n)
    model = KMeans(k=kk, seed=seed, maxIter=MOST_REFINEMENTS, tol=SAME_DISTANCE, featuresCol="_f").fit(pts.select(array_to_vector("_u").alias("_f")))
    centers = [np.asarray(c, dtype=float) for c in model.clusterCenters()]
    assigned = pts.withColumn("cluster", F.lit(None).cast("int"))
    stable = False
    while not stable:
        cexpr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
        dists = F.transform(cexpr, lambda c: F.sqrt(F.aggregate(F.zip_with(F.col("_u"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)))
        found = assigned.select("_id", "_u", "cluster", dists.alias("_d")).withColumn("_best", F.array_min(
            F.transform("_d", lambda d, i: F.struct(d.alias("d"), i.alias("i")))))
        stays = F.get("_d", F.col("cluster")) <= F.col("_best.d") + SAME_DISTANCE
        assigned = cut_lineage(found.select(
            "_id", "_u", F.when(stays, F.col("cluster")).otherwise(F.col("_best.i")).alias("cluster"), F.col("_best.d").alias("distance")))
        dim = len(centers[0])
        means = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"), *V.element_sums(F.col("_u"), dim)).collect()
        new_centers = list(centers)
        for r in means:
            new_centers[r["cluster"]] = np.array([r[f"_s{j}"] for j in range(dim)]) / r["_n"]
        used = {r["cluster"] for r in means}
        if len(used) < len(centers):
            # Re-seed an empty cluster with the point farthest from its centroid.
            far = assigned.orderBy(F.desc("distance"), "_id").limit(len(centers) - len(used)).collect()
            for c, r in zip(sorted(set(range(len(centers))) - used), far):
                new_centers[c] = np.asarray(r["_u"], dtype=float)
        stable = used == set(range(len(centers))) and all(np.allclose(a, b, rtol=0, atol=1e-12) for a, b in zip(centers, new_centers))
        centers = new_centers
    return assigned.select(F.col("_id").alias(id_col), F.col("cluster").cast("int"), "distance")
