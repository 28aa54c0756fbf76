"""K-Means: invariants of the fitted result and cost against a brute-force Lloyd search.

The points are made up for the test.
"""

from dataclasses import replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.operators.clustering import KMeansRun, Z_FEATURES, stand_in_segments, standardize_features
from tillsight.operators.metrics import FEATURES
from tillsight.session import new_run_dir

PARAMS = RunParams(as_of=None, k=5, seed=42, max_iter=300, n_init=3)


def metrics_frame(spark, rng, n=400, gaps=False):
    centres = np.array([[5, 8, 900, 400], [60, 4, 300, 250], [150, 2, 120, 100], [300, 1, 40, 60], [600, 1, 10, 20]])
    rows = []
    for i in range(n):
        c = centres[i % 5]
        noise = rng.normal(0, [3, 0.5, 20, 10])
        rec, freq, mon, ten = c + noise
        rows.append((i + 1, int(round(rec)), max(0, int(round(freq))), float(mon),
                     None if gaps and i % 17 == 0 else float(round(ten))))
    return spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")


def lloyd_best_cost(x, k, restarts, rng):
    best = np.inf
    for _ in range(restarts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(300):
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
            a = d.argmin(1)
            new = np.array([x[a == j].mean(0) if np.any(a == j) else c[j] for j in range(k)])
            if np.allclose(new, c, atol=0, rtol=0):
                break
            c = new
        best = min(best, ((x - c[a]) ** 2).sum())
    return best


@pytest.fixture(scope="module")
def run(spark):
    rng = np.random.default_rng(7)
    metrics = metrics_frame(spark, rng).persist()
    return KMeansRun(spark, metrics, PARAMS.resolved(), new_run_dir(spark, "kmeans")), metrics


def test_centres_are_member_means_and_nearest(run):
    km, _ = run
    z = km.standardized.join(km.assigned, "customer_id").toPandas()
    x = z[list(Z_FEATURES)].to_numpy()
    centres = np.array(km.centers)
    for j in sorted(z["cluster"].unique()):
        members = x[z["cluster"].to_numpy() == j]
        assert np.allclose(members.mean(0), centres[j], atol=1e-6)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), z["cluster"].to_numpy()]
    assert np.all(own <= d.min(1) + 1e-9)


def test_distance_column_is_euclidean(run):
    km, _ = run
    df = km.clusters().join(km.standardized, "customer_id").toPandas()
    centres = np.array(km.centers)
    x = df[list(Z_FEATURES)].to_numpy()
    expect = np.sqrt(((x - centres[df["cluster"].to_numpy()]) ** 2).sum(1))
    assert np.allclose(df["distance"].to_numpy(), expect, atol=1e-9)


def test_cost_close_to_best_of_ten_restarts(run):
    km, _ = run
    z = km.standardized.join(km.assigned, "customer_id").toPandas()
    x = z[list(Z_FEATURES)].to_numpy()
    centres = np.array(km.centers)
    cost = ((x - centres[z["cluster"].to_numpy()]) ** 2).sum()
    best = lloyd_best_cost(x, 5, 10, np.random.default_rng(1))
    assert cost <= best * 1.02


def test_labels_follow_centre_order(run):
    km, _ = run
    c = km.centroids().orderBy("rank").toPandas()
    assert list(c["cluster_segment"]) == ["High Value", "Loyal", "Potential", "At Risk", "Churn Risk"][:len(c)]
    assert list(c["recency"]) == sorted(c["recency"])
    # the five made-up groups are recovered: each label holds one group of 80
    assert sorted(c["size"]) == [80, 80, 80, 80, 80]


def test_sizes_add_up(run):
    km, metrics = run
    assert km.segments().count() == metrics.count()
    assert km.centroids().agg(F.sum("size")).first()[0] == metrics.count()


def test_invariants_hold_with_imputed_tenure(spark):
    metrics = metrics_frame(spark, np.random.default_rng(3), gaps=True)
    km = KMeansRun(spark, metrics, PARAMS.resolved(), new_run_dir(spark, "kmeans"))
    z = km.standardized.join(km.assigned, "customer_id").toPandas()
    x = z[list(Z_FEATURES)].to_numpy()
    centres = np.array(km.centers)
    a = z["cluster"].to_numpy()
    for j in np.unique(a):
        assert np.allclose(x[a == j].mean(0), centres[j], atol=1e-6)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), a] <= d.min(1) + 1e-9)


def test_identical_points_use_fewer_clusters(spark):
    rows = [(i, 10, 1, 5.0, 30.0) for i in range(1, 7)] + [(i, 400, 3, 50.0, 300.0) for i in range(7, 13)]
    metrics = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")
    km = KMeansRun(spark, metrics, PARAMS.resolved(), new_run_dir(spark, "kmeans"))
    seg = {r["customer_id"]: r["cluster_segment"] for r in km.segments().collect()}
    assert {seg[i] for i in range(1, 7)} == {"High Value"}
    assert {seg[i] for i in range(7, 13)} == {"Loyal"}


def test_no_known_tenure_is_an_error(spark):
    rows = [(i, i, 1, 5.0, None) for i in range(1, 10)]
    metrics = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")
    with pytest.raises(ValueError):
        KMeansRun(spark, metrics, PARAMS.resolved(), new_run_dir(spark, "kmeans"))


def test_stand_in_labels_rank_group_means(spark):
    rows = [(i, 100 - i, 1, 5.0, 30.0) for i in range(1, 11)]
    metrics = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")
    seg = {r["cluster"]: r["cluster_segment"] for r in stand_in_segments(metrics).collect()}
    # group 0 holds ids 5 and 10 (lowest recency), group 1 ids 1 and 6 (highest)
    assert seg[0] == "High Value" and seg[1] == "Churn Risk"


@pytest.mark.parametrize("seed", [1, 2, 42])
def test_one_extreme_account_among_many_customers(spark, seed):
    rng = np.random.default_rng(11)
    n = 110_000
    x = np.column_stack([rng.integers(0, 365, n), rng.geometric(0.2, n), rng.lognormal(4, 1, n), rng.integers(0, 900, n)]).astype(float)
    x[0], x[1] = [0, 30_000, 900_000, 800], [0, 6_000, 150_000, 700]
    table = pd.DataFrame(x, columns=FEATURES).assign(customer_id=np.arange(n))
    metrics = spark.createDataFrame(table)
    km = KMeansRun(spark, metrics, replace(PARAMS.resolved(), seed=seed), new_run_dir(spark, "kmeans"))
    z = (x - x.mean(0)) / x.std(0)
    cost = lambda centres: min_distances(z, np.array(centres)).sum()
    assert cost(km.centers) <= best_of_ten(z.tobytes(), z.shape) * 1.02


@lru_cache
def best_of_ten(data, shape):
    x = np.frombuffer(data).reshape(shape)
    return min(min_distances(x, lloyd_from(x, seed)).sum() for seed in range(10))


def min_distances(x, centres):
    return np.min([((x - c) ** 2).sum(1) for c in centres], axis=0)


def lloyd_from(x, seed, k=5):
    """One independent run from starts drawn by squared distance."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.integers(len(x))]]
    while len(centres) < k:
        d = min_distances(x, centres)
        centres = np.vstack([centres, x[rng.choice(len(x), p=d / d.sum())]])
    for _ in range(300):
        own = np.argmin([((x - c) ** 2).sum(1) for c in centres], axis=0)
        moved = np.array([x[own == j].mean(0) if (own == j).any() else centres[j] for j in range(k)])
        if np.abs(moved - centres).max() < 1e-3:
            break
        centres = moved
    return centres


def test_constant_spend_standardises_to_zero(spark):
    rows = [(i, i % 50, 1, 49.95, float(i)) for i in range(1000)]
    features = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")
    assert standardize_features(features).agg(F.max(F.abs("z_monetary")), F.max(F.abs("z_frequency"))).first() == (0, 0)
