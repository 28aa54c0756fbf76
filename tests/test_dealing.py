"""The number of tasks follows the rows, so no task grows with its table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.config import YEAR_2024, RunParams
from tillsight.operators import dealing
from tillsight.operators.customers import customer_directory, customer_profiles, dedup_customer_master
from tillsight.operators.lines import clean_trx_lines
from tillsight.operators.visits import cohort_retention
from tillsight.plans.history import SegmentHistory
from tillsight.plans.jobs import segment_history
from tillsight.plans.snapshots import month_end_runs, monthly_segment_sizes, segment_outcomes, segments_for_runs
from tillsight.sources.schemas import TRX_LINES
from tillsight.sources.tables import Inputs
from tillsight.streaming.line_store import LineStore


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)


def tasks_follow_rows(df, rows, key):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(key in line and f", {rows // 2}), REPARTITION_BY_NUM" in line for line in plan.splitlines())


def masters(spark, rows=400):
    """Half of the rows belong to customer 0; the latest row of an id has the highest number as its name."""
    stamps = [(dt.datetime(2020, 1, 1) + dt.timedelta(days=i)).strftime("%Y-%m-%d %H:%M:%S") for i in range(rows)]
    return spark.createDataFrame([(i % 2 * i, f"Name{i}", stamps[0], stamps[i]) for i in range(rows)],
                                 "customer_id long, name string, createdAt string, updatedAt string")


def test_latest_master_rows(spark):
    latest = dedup_customer_master(masters(spark))
    assert tasks_follow_rows(latest, 400, "customer_id")
    assert dict(latest.select("customer_id", "name").collect()) == {0: "Name398"} | {i: f"Name{i}" for i in range(1, 400, 2)}


def test_profiles_of_enrolled_customers(spark):
    loyalty = spark.createDataFrame([(i, "2021-05-01 00:00:00") for i in (0, 1, 2, 2, 500)], "account_no long, createdAt string")
    profiles = customer_profiles(masters(spark), loyalty, None, YEAR_2024.resolved())
    assert tasks_follow_rows(profiles, 400, "customer_id")
    assert sorted(r.customer_id for r in profiles.where("source = 'loyalty'").collect()) == [2, 500]
    assert profiles.where("source = 'master'").count() == 201


def test_enrolments(spark):
    """Accounts 0 to 199 enrol twice; the master has 0 and the odd ones."""
    loyalty = spark.createDataFrame([(i % 200, f"202{i // 200}-05-01 00:00:00") for i in range(400)], "account_no long, createdAt string")
    for table in customer_profiles(masters(spark), loyalty, None, YEAR_2024.resolved()), customer_directory(masters(spark), loyalty):
        assert tasks_follow_rows(table, 800, "hashpartitioning(customer_id")
        enrolled = table.where("source = 'loyalty'").select("customer_id", F.year("created_at")).collect()
        assert sorted(map(tuple, enrolled)) == [(i, 2020) for i in range(2, 200, 2)]


def till_lines(spark, rows=400):
    """Forty customers who buy once in each month from January to October 2024."""
    return spark.createDataFrame([(i % 40, dt.datetime(2024, 1 + i // 40, 5), "Sale", 2.0, 1, i, 7, dt.datetime(2025, 1, 1)) for i in range(rows)], TRX_LINES)


def test_cohorts(spark):
    cohorts = cohort_retention(clean_trx_lines(till_lines(spark), RunParams()))
    assert tasks_follow_rows(cohorts, 400, "transaction_id")
    assert sorted((r.months_since, r.customers, r.net_sales) for r in cohorts.collect()) == [(m, 40, 80.0) for m in range(10)]


def run_inputs(spark):
    profiles = spark.createDataFrame([(i, dt.datetime(2020, 1, 1)) for i in range(40)], "customer_id long, created_at timestamp_ntz")
    return Inputs(states=None, trx_lines=till_lines(spark)), profiles, month_end_runs(2024, YEAR_2024)


def test_monthly_sizes(spark):
    sizes = monthly_segment_sizes(spark, *run_inputs(spark))
    assert tasks_follow_rows(sizes, 400, "transaction_id")
    assert tasks_follow_rows(sizes, 400, "part")
    assert sorted((r.month.month, r.customers) for r in sizes.collect()) == [(m, 40) for m in range(1, 13)]


def test_history(spark, scratch):
    masters(spark).write.parquet(f"{scratch}/states.parquet")
    till_lines(spark).write.parquet(f"{scratch}/trx_lines.parquet")
    inputs, profiles, runs = run_inputs(spark)
    segments = segments_for_runs(spark, inputs, profiles, runs)
    assert tasks_follow_rows(segments, 400, "transaction_id")
    assert tasks_follow_rows(segments, 400, "hashpartitioning(customer_id")
    history = segment_history(spark, scratch)
    assert history.groupBy("customer_id").agg({"runs": "sum"}).where("`sum(runs)` = 12").count() == 40


def test_months_added_to_a_history(spark, scratch):
    history = SegmentHistory(spark, f"{scratch}/history")
    for month in 1, 2:
        history.add_run(dt.date(2024, month, 1), spark.range(200).selectExpr("id as customer_id", "'Active' as segment"))
    sizes = history.read().groupBy(F.input_file_name()).count().agg(F.sum("count").alias("customers"), F.max("count").alias("largest")).first()
    assert sizes.customers == 200 and sizes.largest < 20


def test_outcomes(spark):
    inputs, profiles, runs = run_inputs(spark)
    outcomes = segment_outcomes(spark, inputs, profiles, dict(list(runs.items())[:9]), 90)
    assert tasks_follow_rows(outcomes, 400, "transaction_id")
    assert tasks_follow_rows(outcomes, 400, "hashpartitioning(run")
    assert sorted((r.month.month, r.customers, r.buyers) for r in outcomes.collect()) == [(m, 40, 40) for m in range(1, 10)]


def test_stream_batches(spark, scratch):
    new = LineStore(spark, f"{scratch}/lines").ingest(till_lines(spark).union(till_lines(spark)), 0)
    sizes = new.groupBy(F.input_file_name()).count().agg(F.sum("count").alias("lines"), F.max("count").alias("largest")).first()
    assert sizes.lines == 400 and sizes.largest < 20
