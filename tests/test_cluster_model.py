"""A saved clustering labels later customers as the fit labelled its own."""

import random

import pytest

from tillsight.config import RunParams
from tillsight.operators.cluster_model import ClusterModel
from tillsight.operators.clustering import KMeansRun, label_stability

METRICS = "customer_id long, recency long, frequency long, monetary double, loyalty_days double"
GROUPS = [(5, 40, 900.0, 700.0), (20, 20, 500.0, 500.0), (90, 9, 250.0, 300.0), (200, 4, 90.0, 200.0), (350, 1, 10.0, 100.0)]


def customers(seed, n=200):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r, f, m, t = GROUPS[i % 5]
        rows.append((i, r + rng.randint(-2, 2), f, m + rng.random(), None if i % 40 == 39 else t + rng.random()))
    return rows


def test_saved_model_labels_without_a_fit(spark, scratch):
    metrics = spark.createDataFrame(customers(1), METRICS)
    run = KMeansRun(spark, metrics, RunParams(), f"{scratch}/work")
    ClusterModel.of(run).save(spark, f"{scratch}/model")
    model = ClusterModel.load(spark.newSession(), f"{scratch}/model")
    fitted = {r.customer_id: (r.cluster, r.cluster_segment) for r in run.segments().collect()}
    assert {r.customer_id: (r.cluster, r.cluster_segment) for r in model.label(metrics).collect()} == fitted
    later = model.label(spark.createDataFrame(customers(2) + [(900, 6, 41, 901.0, None)], METRICS)).collect()
    assert all(fitted[i] == fitted[i % 5] == (c, s) for i, c, s in later if i < 200 and i % 40 != 39)
    assert {r.cluster_segment for r in later if r.customer_id == 900} == {"High Value"}
    with pytest.raises(FileExistsError):
        model.save(spark, f"{scratch}/model")


def test_constant_feature_counts_nothing(spark, scratch):
    rows = [(i, r, 1, m, t) for i, r, _, m, t in customers(3)]
    run = KMeansRun(spark, spark.createDataFrame(rows, METRICS), RunParams(), f"{scratch}/work")
    model = ClusterModel.of(run)
    moved = spark.createDataFrame([(i, r, 50, m, t) for i, r, _, m, t in rows], METRICS)
    assert model.deviations[1] == 0 and dict(r[:2] for r in model.label(moved).collect()) == dict(r[:2] for r in run.segments().collect())


def test_stability(spark):
    rows = [(1, "a", "a"), (2, "a", "b"), (3, None, "b"), (4, "a", None)]
    found = label_stability(spark.createDataFrame(rows, "customer_id long, label_before string, label_after string")).collect()
    assert {(r.customer_id, r.kept, r.share) for r in found} == {(1, True, 0.5), (2, False, 0.5), (3, None, 0.5), (4, None, 0.5)}
