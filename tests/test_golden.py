"""A hand-worked eight-customer case through the whole rules-only job.

All names, dates and amounts below are made up for the test.
"""

import datetime as dt

import pytest

from tillsight.config import RunParams
from tillsight.plans.segmentation import segment_customers
from tillsight.operators.reports import segment_distribution
from tillsight.sources.schemas import BRANCHES, FIRST_NAMES, LOYALTY, STATES, TRX_LINES
from tillsight.sources.tables import Inputs

T = dt.datetime
PARAMS = RunParams(as_of=T(2024, 12, 31, 12), start=T(2024, 1, 1), end=T(2024, 12, 31))

STATES_ROWS = [
    (1, "mr john o'neil", "1990-12-31", "1", "2023-12-31 12:00:00", "2023-12-31 12:00:00", "a@x", "1"),
    (2, "ALICE smith-jones", "not a date", None, "2024-09-02 12:00:00", "2024-09-02 12:00:00", None, None),
    (3, "Test User 3", "1980-01-01", "2", "2022-01-01 12:00:00", "2022-01-01 12:00:00", None, None),
    (4, "Mrs. Lee", "2000-02-29", "99", "2024-11-02 12:00:00", "2024-11-02 12:00:00", None, None),
    (5, None, None, "2", "garbage", "garbage", None, None),
    (6, "test user six", "1985-01-01", "1", "2024-12-21 12:00:00", "2024-12-21 12:00:00", None, None),
    (8, "Bob Idle", "1970-06-15", "1", "2020-01-01 12:00:00", "2020-01-01 12:00:00", None, None),
]
LOYALTY_ROWS = [(1, "2020-01-01 12:00:00", None), (3, "2024-10-31 12:00:00", None), (7, "2024-06-14 12:00:00", None)]
BRANCH_ROWS = [(1, "North"), (2, "South"), (10, "East")]
NAME_ROWS = [("alice", "female"), ("kim", "mostly_female"), ("bob", "male"), ("john", "male"),
             ("chris", "mostly_male"), ("pat", "andy")]
LOAD = T(2025, 1, 2)
LINES = [
    (1, T(2024, 12, 1), "Sale", 100.0, 2, 1, 1),
    (1, T(2024, 12, 1), "Sale", 100.0, 2, 1, 1),
    (1, T(2024, 12, 1), "Sale", 50.0, 1, 1, 1),
    (1, T(2024, 6, 1), "Sale", 300.0, 1, 2, 2),
    (1, T(2024, 7, 1), "Refund", 50.0, 1, 3, 2),
    (2, T(2024, 10, 1, 18), "Sale", 100.0, 1, 4, 10),
    (2, T(2024, 9, 15), "Sale", 99.75, 1, 5, 2),
    (3, T(2024, 7, 4, 12), "Sale", 50.0, 1, 6, 1),
    (4, T(2024, 12, 31), "Sale", 450.0, 2, 7, 77),
    (4, T(2024, 12, 31, 9), "Sale", 10.0, 1, 8, 1),
    (5, T(2024, 1, 1), "Refund", 20.0, 1, 9, 2),
    (6, T(2024, 11, 30, 12), "Sale", None, 1, 10, 1),
    (6, T(2024, 12, 30), "Void", 999.0, 1, 11, 1),
    (7, T(2024, 7, 3, 12), "Refund", 100.0, -2, 12, 10),
    (7, T(2023, 12, 31, 23, 59, 59), "Sale", 999.0, 1, 13, 1),
    (9, T(2024, 12, 30), "Sale", 49.75, 1, None, 2),
    (None, T(2024, 12, 30), "Sale", 5.0, 1, 14, 1),
]

EXPECTED = {
    # id: recency, frequency, monetary, loyalty_days, (r, f, m, l), rfm, total, segment
    1: (30, 3, 500.0, 366.0, (4, 3, 4, 4), 434, 15, "High Value"),
    2: (90, 2, 199.75, 120.0, (3, 2, 2, 3), 322, 10, "Active"),
    3: (180, 1, 50.0, 61.0, (2, 1, 2, 2), 212, 7, "Infrequent"),
    4: (0, 1, 900.0, 59.0, (4, 1, 4, 1), 414, 10, "Inactive"),
    5: (365, 1, -20.0, 90.5, (1, 1, 1, 2), 111, 5, "Inactive"),
    6: (31, 1, 0.0, 10.0, (3, 1, 1, 1), 311, 6, "Inactive"),
    7: (181, 1, 200.0, 200.0, (1, 1, 3, 4), 113, 9, "Infrequent"),
    9: (1, 0, 49.75, 90.5, (4, 1, 1, 2), 411, 8, "Inactive"),
}
ENRICHED = {
    1: ("Mr John O'Neil", "male", 34, "1", "North"),
    2: ("Alice Smith-Jones", "female", None, None, "South"),
    3: (None, None, None, None, "North"),
    4: ("Mrs. Lee", "unknown", 24, "99", None),
    5: (None, "unknown", None, "2", "South"),
    6: ("Test User Six", "unknown", 39, "1", "North"),
    7: (None, None, None, None, "East"),
    9: (None, None, None, None, "South"),
}


def golden_inputs(spark):
    return Inputs(
        states=spark.createDataFrame(STATES_ROWS, STATES),
        trx_lines=spark.createDataFrame([r + (LOAD,) for r in LINES], TRX_LINES),
        loyalty=spark.createDataFrame(LOYALTY_ROWS, LOYALTY),
        branches=spark.createDataFrame(BRANCH_ROWS, BRANCHES),
        first_names=spark.createDataFrame(NAME_ROWS, FIRST_NAMES),
    )


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return segment_customers(spark, golden_inputs(spark), PARAMS, out, with_clusters=False)


def test_metrics_scores_and_segments(golden):
    rows = {r["customer_id"]: r for r in golden.customers.collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (rec, freq, mon, ten, scores, rfm, total, seg) in EXPECTED.items():
        r = rows[cid]
        assert (r["recency"], r["frequency"], r["loyalty_days"]) == (rec, freq, ten), cid
        assert r["monetary"] == pytest.approx(mon), cid
        assert (r["r_score"], r["f_score"], r["m_score"], r["l_score"]) == scores, cid
        assert (r["rfm_score"], r["total_score"], r["segment"]) == (rfm, total, seg), cid


def test_enrichment(golden):
    rows = {r["customer_id"]: r for r in golden.customers.collect()}
    for cid, expected in ENRICHED.items():
        r = rows[cid]
        assert (r["name"], r["predicted_gender"], r["age"], r["branch_no"], r["branch_name"]) == expected, cid


def test_counts_and_distribution(golden):
    counts = [(r["segment"], r["count"], r["timestamp"]) for r in golden.counts.collect()]
    assert counts == [("Inactive", 4, "2024-12-31 12:00:00"), ("Infrequent", 2, "2024-12-31 12:00:00"),
                      ("Active", 1, "2024-12-31 12:00:00"), ("High Value", 1, "2024-12-31 12:00:00")]
    dist = [tuple(r) for r in segment_distribution(golden.customers).collect()]
    assert dist == [("High Value", 1, 12.5), ("Active", 1, 12.5), ("Infrequent", 2, 25.0), ("Inactive", 4, 50.0)]


def test_missing_or_empty_required_input_fails(spark, scratch):
    inputs = golden_inputs(spark)
    empty = Inputs(states=inputs.states.limit(0), trx_lines=inputs.trx_lines)
    with pytest.raises(ValueError):
        segment_customers(spark, empty, PARAMS, scratch, with_clusters=False)
    with pytest.raises(ValueError):
        segment_customers(spark, Inputs(states=inputs.states, trx_lines=None), PARAMS, scratch, with_clusters=False)


def test_without_branches_the_name_is_null(spark, scratch):
    i = golden_inputs(spark)
    no_branches = Inputs(states=i.states, trx_lines=i.trx_lines, loyalty=i.loyalty, first_names=i.first_names)
    result = segment_customers(spark, no_branches, PARAMS, scratch, with_clusters=False)
    assert {r["branch_name"] for r in result.customers.collect()} == {None}


def test_clustering_needs_five_customers(spark, scratch):
    i = golden_inputs(spark)
    few = Inputs(states=i.states, trx_lines=i.trx_lines.where("loyalty_account in (1, 2, 3)"),
                 loyalty=i.loyalty, branches=i.branches, first_names=i.first_names)
    with pytest.raises(ValueError):
        segment_customers(spark, few, PARAMS, scratch, with_clusters=True)


def test_missing_required_column_fails_before_writing(spark, scratch):
    import os
    i = golden_inputs(spark)
    broken = Inputs(states=i.states.drop("createdAt"), trx_lines=i.trx_lines, loyalty=i.loyalty)
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="createdAt"):
        segment_customers(spark, broken, PARAMS, out, with_clusters=False)
    assert not os.path.exists(out)
