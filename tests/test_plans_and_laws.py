"""Plan shape checks and laws of the line-driven metrics."""

import os

import pytest
from pyspark.sql import functions as F

from tillsight.config import YEAR_2024
from tillsight.operators.lines import clean_trx_lines, receipt_summary
from tillsight.operators.metrics import customer_line_metrics
from tillsight.plans import jobs
from tillsight.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["rfm_scores", "segment_customers_rules_only", "backfill_branch_name",
                                  "customer_profiles", "monthly_segment_snapshots", "unknown_customers"])
def test_no_python_evaluation_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_and_types_reach_the_scan_and_unused_columns_are_pruned(spark, sf001):
    lines = read_table(spark, sf001, "trx_lines")
    text = formatted(customer_line_metrics(receipt_summary(clean_trx_lines(lines, YEAR_2024)), YEAR_2024.as_of))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed
    assert "In(trx_type" in pushed
    assert "loaded_at" not in schema


def test_one_exchange_of_line_data(spark, sf001):
    lines = read_table(spark, sf001, "trx_lines")
    text = plan_text(customer_line_metrics(receipt_summary(clean_trx_lines(lines, YEAR_2024)), YEAR_2024.as_of))
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2
    assert "loyalty_account" in exchanges[-1] and "transaction_id" in exchanges[-1]


def metrics_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicating_and_repartitioning_lines_changes_nothing(spark, sf001):
    lines = read_table(spark, sf001, "trx_lines")
    base = customer_line_metrics(receipt_summary(clean_trx_lines(lines, YEAR_2024)), YEAR_2024.as_of)
    doubled = lines.unionByName(lines.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3 DAYS")))
    shuffled = doubled.repartition(13)
    again = customer_line_metrics(receipt_summary(clean_trx_lines(shuffled, YEAR_2024)), YEAR_2024.as_of)
    assert metrics_rows(base) == metrics_rows(again)


def test_segment_counts_add_up(spark, sf001):
    customers = jobs.segment_customers_rules_only(spark, sf001)
    counts = jobs.segment_counts(spark, sf001)
    assert counts.agg(F.sum("count")).first()[0] == customers.count()
