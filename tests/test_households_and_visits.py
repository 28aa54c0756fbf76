"""Households, visits that clash and the comparison of cluster counts on small rows made up for the test."""

import datetime as dt

import numpy as np

from tillsight.operators.households import household_accounts
from tillsight.operators.kmeans import compare_counts
from tillsight.operators.visits import cohort_retention, shared_accounts


def test_households_follow_chains_of_contacts(spark, scratch):
    profiles = spark.createDataFrame([
        (5, "A@x.example", "+1 555 1"), (3, " a@X.example ", None), (9, None, "+15551"), (2, "b@x.example", "+1 555 2"),
        (7, "none", "unknown"), (8, "none", "unknown"), (4, None, None), (None, "b@x.example", None), (6, "", "")],
        "customer_id bigint, email string, phone string")
    buyers = spark.createDataFrame([(5,), (11,), (None,)], "customer_id bigint")
    found = {r.customer_id: r.household_id for r in household_accounts(profiles, buyers, scratch).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 2: 2, 7: 7, 8: 8, 4: 4, 6: 6, 11: 11}


def lines(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, date timestamp_ntz, branch int, line_value double")


def test_clashing_visits_at_the_limit_and_across_slots(spark):
    at = dt.datetime(2024, 5, 1, 5, 45)
    later = lambda **by: at + dt.timedelta(**by)
    found = shared_accounts(lines(spark, [
        (1, at, 1, 1.0), (1, later(minutes=30), 2, 1.0), (1, later(minutes=30), 2, 5.0), (1, later(days=1), 3, 1.0),
        (2, at, 1, 1.0), (2, later(minutes=30, microseconds=1), 2, 1.0),
        (3, at, 1, 1.0), (3, at, 2, 1.0), (3, later(minutes=5), 1, 1.0),
        (4, at, 1, 1.0), (4, later(minutes=1), 1, 1.0), (4, later(minutes=1), None, 1.0), (None, at, 1, 1.0), (None, at, 2, 1.0)]))
    assert {tuple(r) for r in found.collect()} == {(1, 3, 1, 3), (3, 3, 3, 2)}


def test_cohorts_cross_a_year_and_keep_months_without_value(spark):
    found = cohort_retention(lines(spark, [
        (1, dt.datetime(2023, 12, 31, 23), 1, 2.5), (1, dt.datetime(2024, 2, 1), 1, None), (2, dt.datetime(2023, 12, 1), 1, -1.0),
        (3, None, 1, 9.0), (None, dt.datetime(2024, 1, 1), 1, 9.0)]))
    december = dt.date(2023, 12, 1)
    assert {tuple(r) for r in found.collect()} == {(december, 0, 2, 2, 1.0, 1.5), (december, 2, 2, 1, 0.5, 0.0)}


def test_more_clusters_never_fit_worse(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, 0.3, (60, 2)) for c in ((0, 0), (5, 0), (0, 5), (6, 6))])
    points = spark.createDataFrame(x.tolist(), "a double, b double")
    found = compare_counts(points, ("a", "b"), 8, 1, 5, 100)
    within = [w for _, w, _ in found]
    assert [k for k, _, _ in found] == list(range(1, 9)) and within == sorted(within, reverse=True)
    assert np.isclose(within[0], ((x - x.mean(0)) ** 2).sum()) and found[0][2] == 240
    groups = x.reshape(4, 60, 2)
    assert np.isclose(within[3], ((groups - groups.mean(1, keepdims=True)) ** 2).sum()) and found[3][2] == 60


def test_few_different_points_are_met_exactly(spark):
    points = spark.createDataFrame([(0.0, 0.0)] * 5000 + [(1.0, 0.0), (0.0, 3.0)], "a double, b double")
    found = compare_counts(points, ("a", "b"), 5, 1, 3, 100)
    assert found[1][1] > 0.5 and all(w < 1e-6 for _, w, _ in found[2:]) and found[4][2] == 1
