"""Reports on clusters, worked out by hand for five made-up customers."""

import datetime as dt

import pytest

from tillsight.operators import clustering as C


@pytest.fixture(scope="module")
def segments(spark):
    rows = [(1, 0, "High Value"), (2, 0, "High Value"), (3, 1, "Loyal"), (4, 1, "Loyal"), (5, 2, "At Risk")]
    return spark.createDataFrame(rows, "customer_id bigint, cluster int, cluster_segment string")


def test_counts_are_sorted_and_stamped(segments):
    found = [tuple(r) for r in C.cluster_segment_counts(segments, dt.datetime(2025, 1, 1, 6)).collect()]
    assert found == [("High Value", 2, "2025-01-01 06:00:00", "day"), ("Loyal", 2, "2025-01-01 06:00:00", "day"),
                     ("At Risk", 1, "2025-01-01 06:00:00", "day")]


def test_report_keeps_gaps_and_customers_without_a_profile(spark, segments):
    metrics = spark.createDataFrame([(i, 10 * i, i, float(i) if i != 4 else None, None) for i in range(1, 6)],
                                    "customer_id bigint, recency bigint, frequency bigint, monetary double, loyalty_days double")
    profiles = spark.createDataFrame([(1, "female"), (3, None), (9, "male")], "customer_id bigint, predicted_gender string")
    found = sorted(tuple(r) for r in C.cluster_report(segments, metrics, profiles).collect())
    assert found == [(1, "female", 10, 1, 1.0, "High Value"), (2, None, 20, 2, 2.0, "High Value"), (3, None, 30, 3, 3.0, "Loyal"),
                     (4, None, 40, 4, None, "Loyal"), (5, None, 50, 5, 5.0, "At Risk")]


def test_crosstab_counts_pairs_of_labels(spark, segments):
    rules = spark.createDataFrame([(1, "Active"), (2, "Active"), (3, "Active"), (4, "Inactive"), (5, "Inactive")], "customer_id bigint, segment string")
    found = {tuple(r) for r in C.cluster_rule_crosstab(segments, rules).collect()}
    assert found == {("High Value", "Active", 2), ("Loyal", "Active", 1), ("Loyal", "Inactive", 1), ("At Risk", "Inactive", 1)}
