"""Files with other columns, empty windows, run histories and hand-worked results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.operators.customers import first_row_customer_dedup
from tillsight.operators.reports import segment_distribution
from tillsight.plans import jobs
from tillsight.streaming import jobs as stream_jobs


@pytest.fixture()
def small(spark, data_root):
    return f"{data_root}/sf0.001"


def copy_tables(spark, source, target, **changed):
    for name in ("states", "loyalty", "trx_lines", "branches", "first_names"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda t: t)(table).write.parquet(f"{target}/{name}.parquet")
    return target


def test_missing_required_column_in_the_file_is_an_error(spark, small, scratch):
    copy_tables(spark, small, scratch, trx_lines=lambda t: t.drop("trx_type"))
    for job in (jobs.input_audit, jobs.segment_customers):
        with pytest.raises(ValueError, match="trx_type"):
            job(spark, scratch)


def test_home_branch_under_its_other_header(spark, small, scratch):
    copy_tables(spark, small, scratch, states=lambda t: t.withColumnRenamed("brand", "branch_no"))
    same = [sorted(map(str, jobs.normalize_branch_no(spark, d).collect())) for d in (small, scratch)]
    assert same[0] == same[1] and any("branch_no='" in r for r in same[0])


def test_empty_window_gives_empty_tables(spark, small):
    never = RunParams(as_of=dt.datetime(1990, 1, 1), start=dt.datetime(1989, 1, 1), end=dt.datetime(1989, 12, 31))
    assert jobs.segment_customers_rules_only(spark, small, never).count() == 0
    counts = jobs.segment_counts(spark, small, never)
    assert counts.columns == ["segment", "count", "timestamp"] and counts.count() == 0


def test_runs_build_one_history_and_reruns_replace_their_rows(spark, small, scratch):
    first = jobs.segment_counts(spark, small, output_dir=f"{scratch}/a").collect()
    july = RunParams(as_of=dt.datetime(2024, 7, 1), start=dt.datetime(2023, 7, 1), end=dt.datetime(2024, 6, 30))
    jobs.segment_counts(spark, small, july, output_dir=f"{scratch}/a")
    assert jobs.segment_counts(spark, small, output_dir=f"{scratch}/a").collect() == first
    history = spark.read.parquet(f"{scratch}/a/segment_counts")
    assert {r.timestamp for r in history.collect()} == {"2025-01-01 00:00:00", "2024-07-01 00:00:00"}
    never = RunParams(as_of=dt.datetime(2025, 1, 1), start=dt.datetime(1989, 1, 1), end=dt.datetime(1989, 12, 31))
    jobs.segment_counts(spark, small, never, output_dir=f"{scratch}/a")
    assert {r.timestamp for r in spark.read.parquet(f"{scratch}/a/segment_counts").collect()} == {"2024-07-01 00:00:00"}


def test_stream_resumes_in_its_folder(spark, small, scratch):
    first = stream_jobs.stream_dedup_lines(spark, small, f"{scratch}/out").count()
    assert stream_jobs.stream_dedup_lines(spark, small, f"{scratch}/out").count() == first > 0


def test_share_rounds_halves_to_even(spark):
    rows = [("Active",)] * 23 + [("Inactive",)] * 137
    assert {r.segment: r.pct for r in segment_distribution(spark.createDataFrame(rows, "segment string")).collect()} == {"Active": 14.38, "Inactive": 85.62}


def test_first_row_follows_file_order(spark, scratch):
    schema = "customer_id long, name string, dob string, brand string, createdAt string, updatedAt string"
    row = lambda i, name: (i, name, None, None, None, None)
    big = [row(i, "later" + "x" * 200) for i in range(1, 20_000)]
    for name, rows in (("a", [row(1, "first"), row(1, "second")]), ("b", big)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/states/part={name}")
    states = spark.read.schema(schema).parquet(f"{scratch}/states")
    assert first_row_customer_dedup(states, None).where("customer_id = 1").first().name == "first"


def test_one_huge_line_is_summed(spark, small, scratch):
    huge = lambda t: t.union(t.where("trx_type = 'Sale' AND date BETWEEN '2024-02-01' AND '2024-12-01' AND loyalty_account IS NOT NULL").limit(1)
                             .withColumn("sale_value", F.lit(6e12)).withColumn("qty", F.lit(1)).withColumn("transaction_id", F.lit(-1).cast("long")))
    copy_tables(spark, small, scratch, trx_lines=huge)
    assert jobs.monetary_per_customer(spark, scratch).agg(F.max("monetary")).first()[0] > 5.9e12


def test_watchlist_and_branch_profile(spark, data_root):
    folder = f"{data_root}/sf0.01"
    listed = jobs.churn_watchlist(spark, folder).toPandas()
    assert len(listed) and listed.recency.between(91, 211).all() and set(listed.previous_segment) <= {"High Value", "Active"}
    current = {r.customer_id: (r.recency, r.monetary) for r in jobs.rfm_metrics(spark, folder).collect()}
    assert all(current[r.customer_id] == (r.recency, r.monetary) for r in listed.itertuples())
    profile, scores = jobs.branch_rfm_profile(spark, folder).toPandas(), jobs.rfm_scores(spark, folder).toPandas()
    assert profile.customers.sum() == len(scores)
    assert (profile.avg_monetary * profile.customers).sum() == pytest.approx(scores.monetary.sum())


def test_rerun_of_a_month_without_customers_empties_it(spark, small, scratch):
    out = f"{scratch}/out"
    before = {r.month.month for r in jobs.monthly_segment_snapshots(spark, small, output_dir=out).collect()}
    copy_tables(spark, small, f"{scratch}/cut", trx_lines=lambda t: t.where("date < '2023-06-15'"))
    after = {r.month.month for r in jobs.monthly_segment_snapshots(spark, f"{scratch}/cut", output_dir=out).collect()}
    assert before == set(range(1, 13)) and after == set(range(1, 6))
