"""Approximate reports against their exact counterparts."""

import os

import pytest
from pyspark.sql import functions as F

from tillsight.plans import jobs


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_branch_estimates_within_bounds(spark, sf01):
    approx = jobs.approx_customers_per_branch(spark, sf01)
    clean = jobs.L.clean_trx_lines(jobs._lines(spark, sf01), jobs.YEAR_2024)
    exact = clean.groupBy("branch").agg(F.count(F.lit(1)).alias("x_lines"),
                                        F.count_distinct("customer_id").alias("x_customers"),
                                        F.count_distinct("transaction_id").alias("x_receipts"))
    rows = approx.join(exact, approx["branch"].eqNullSafe(exact["branch"])).collect()
    assert len(rows) == exact.count() == approx.count()
    errors = []
    for r in rows:
        assert r["lines"] == r["x_lines"]
        for a, x in ((r["customers"], r["x_customers"]), (r["receipts"], r["x_receipts"])):
            errors.append(0.0 if x == 0 else abs(a - x) / x)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_median_fill_is_a_near_median(spark, sf01):
    filled = jobs.approx_median_tenure_fill(spark, sf01).toPandas()
    metrics = jobs.rfm_metrics(spark, sf01).toPandas()
    known = metrics["loyalty_days"].dropna().to_numpy()
    fill = filled.loc[filled["imputed"], "loyalty_days"].unique()
    assert len(fill) == 1
    v = fill[0]
    assert v in set(known)
    assert (known <= v).mean() >= 0.49 and (known >= v).mean() >= 0.49
    merged = filled.merge(metrics, on="customer_id", suffixes=("", "_raw"))
    kept = merged[~merged["imputed"]]
    assert (kept["loyalty_days"] == kept["loyalty_days_raw"]).all()


def test_spend_quartiles_rank_error(spark, sf01):
    q = jobs.approx_spend_quartiles(spark, sf01).toPandas().set_index("segment")
    scored = jobs._scored(spark, sf01, "test").toPandas()
    for seg, grp in scored.groupby("segment"):
        values = sorted(grp["monetary"])
        n = len(values)
        assert q.loc[seg, "customers"] == n
        assert q.loc[seg, "q1"] <= q.loc[seg, "q2"] <= q.loc[seg, "q3"]
        for p, col in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            v = q.loc[seg, col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
