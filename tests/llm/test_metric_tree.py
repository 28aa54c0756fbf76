"""M-tree search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import metric_tree
from tillsight.llm.metric_tree import MTree, Regions, scaled_components, top_products


def brute(ids, vectors, query_id, query, k):
    scores = vectors.astype(object) @ query.astype(object)
    return sorted(((-s, i) for s, i in zip(scores, ids) if i != query_id))[:k]


@pytest.mark.parametrize("n,spread,scale", [(1, 1, 9), (3, 1, 9), (900, 1, 5), (900, 0, 5), (2500, 1, 200), (400, 1, 10**8)])
def test_search_is_exact_with_ties(n, spread, scale):
    rng = np.random.default_rng(n)
    vectors = np.rint(rng.normal(size=(n, 6)) * scale * spread + rng.integers(0, 3, (n, 1)) * scale).astype(np.int64)
    ids = rng.permutation(n)
    tree = MTree(ids, vectors)
    for i in range(0, n, max(1, n // 25)):
        got = tree.search(ids[i], vectors[i], 5)
        assert [(-s, j) for j, s in zip(*map(list, got))] == brute(ids, vectors, ids[i], vectors[i], 5)


def test_search_visits_few_vectors_of_clusters():
    rng = np.random.default_rng(0)
    vectors = np.rint((np.eye(20)[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 20)) * 0.01) * 256).astype(np.int64)
    tree = MTree(np.arange(4000), vectors)
    seen = []

    class Counted:
        """The tree's vectors, noting how many a search reads."""

        dtype = tree.exact.dtype

        def __getitem__(self, rows, vectors=tree.exact):
            seen.append(rows.stop - rows.start)
            return vectors[rows]

    tree.exact = Counted()
    tree.search(0, vectors[0], 5)
    assert sum(seen) < 1000


def test_odd_vectors(spark):
    rows = [(i, [float(i % 7) / 8, 0.5, -0.3], "x") for i in range(120)]
    rows += [(200, None, "x"), (250, [None, 1.0, 1.0], "x"), (300, [float("nan"), 1.0, 1.0], "x"), (350, [float("inf"), 1.0, 1.0], "x"), (400, [0.5, 0.5], "x"),
             (None, [1.0, 1.0, 1.0], "x"), (450, [1.0, 1.0], "x"), (500, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    out = top_products(table.select("vec_id", scaled_components(F.col("embedding")).alias("components")), F.col("vec_id") % 50 == 0, 5).collect()
    ids = np.arange(120)
    vectors = np.floor(np.array([r[1] for r in rows[:120]], np.float32).astype(np.float64) * 256).astype(np.int64)
    want = {(q, rank + 1, i, -s) for q in (0, 50, 100) for rank, (s, i) in enumerate(brute(ids, vectors, q, vectors[q], 5))}
    assert {tuple(r) for r in out} == want | {(400, 1, 450, 65536), (450, 1, 400, 65536)}
    assert top_products(table.select("vec_id", scaled_components(F.col("embedding")).alias("components")).limit(0), F.lit(True), 5).count() == 0


def test_regions_trees_and_blocks_lose_nothing(spark, monkeypatch):
    for name, size in (("TREE_VECTORS", 60), ("BLOCK_QUERIES", 7), ("MAX_REGIONS", 6)):
        monkeypatch.setattr(metric_tree, name, size)
    rng = np.random.default_rng(4)
    vectors = np.rint(np.eye(5)[rng.integers(0, 5, 600)] * rng.choice([3, 90], (600, 1)) + rng.normal(size=(600, 5)) * 4).astype(np.int64)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    repeated = rows[:40] + [(1000, [1, 2]), (1001, [3, 4]), (1010, [5])]
    table = spark.createDataFrame(rows + repeated, "vec_id long, components array<long>")
    found = {tuple(r) for r in top_products(table, F.col("vec_id") % 10 == 0, 5).collect()}
    want = {(q, rank + 1, i, -s) for q in range(0, 600, 10) for rank, (s, i) in enumerate(brute(range(600), vectors, q, vectors[q], 5))}
    assert found == want | {(1000, 1, 1001, 11)}


def test_regions_out_of_reach_are_skipped():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 8, 4000)
    vectors = np.rint((np.eye(8)[group] + rng.normal(size=(4000, 8)) * 0.01) * 256).astype(np.int64)
    regions = Regions([vectors[group == g][0] for g in range(8)], float((vectors ** 2).sum(1).max()))
    own, away = regions.nearest(vectors)
    np.maximum.at(regions.radii, own, away)
    fifth_best = np.sort(vectors @ vectors[0])[-6]
    assert regions.within_reach(vectors[0], fifth_best).tolist() == [group[0]]
    assert len(regions.within_reach(vectors[0], -np.inf)) == 8
