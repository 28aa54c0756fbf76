"""Hard negatives against all products, and packed products of small and huge components."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import hard_negatives
from tillsight.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, label int, components array<long>, rank string"


@pytest.mark.parametrize("n,length,scale", [(1, 1, 1), (7, 64, 250), (50, 64, 30_000), (20, 8, 10**7), (19, 3, 10**9), (5, 4, 0), (3, 0, 1)])
def test_packed_scores_are_exact(n, length, scale):
    rng = np.random.default_rng(n)
    vectors, anchors = (rng.integers(-scale, scale + 1, (k, length)) for k in (n, 4))
    assert (packed_scores(vectors, anchors) == vectors.astype(object) @ anchors.astype(object).T).all()


def brute(rows, is_anchor, positives, negatives):
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, own in rows:
        if not is_anchor(i):
            continue
        others = sorted((-score(own, v), j, other) for j, other, v in rows if j != i and len(v) == len(own))
        for p, j, _ in [x for x in others if x[2] == label][:positives]:
            band = [x for x in others if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            out |= {(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(band, 1)}
    return out


@pytest.mark.parametrize("part", [8192, 40])
def test_mining_matches_all_products(spark, monkeypatch, part):
    monkeypatch.setattr(hard_negatives, "PART_VECTORS", part)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", part // 4)
    rng = np.random.default_rng(5)
    centres = rng.integers(-4, 9, (4, 6))
    # Label 0 holds most rows; small components give many ties.
    labels = np.where(rng.random(300) < 0.6, 0, rng.integers(0, 4, 300))
    rows = [(i, int(c), (centres[c] + rng.integers(-2, 3, 6)).tolist()) for i, c in enumerate(labels)] + [(900, 1, [3, 3]), (901, 1, [2, 2]), (902, 2, [1, 1])]
    odd = [(None, 1, [1] * 6), (910, None, [1] * 6), (920, 1, None), (5, 9, [99] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 5, 7).collect()
    want = brute(rows, lambda i: i % 10 == 0, 5, 7)
    assert {tuple(r) for r in found} == want and len(found) == len(want) and any(r.anchor_id == 900 for r in found)


def test_no_rows_and_no_positives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [5], ""), (2, 2, [4], "")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
