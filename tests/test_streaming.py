"""Streaming jobs over lines arriving in load order, across restarts and a failed batch."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import diff, duck
from tillsight.config import YEAR_2024
from tillsight.operators.customers import customer_profiles
from tillsight.plans.expected_sql import EXPECTED_SQL
from tillsight.sources.tables import read_inputs
from tillsight.streaming import jobs as S
from tillsight.streaming.incremental import CustomerActivity, DailyBranchSales
from tillsight.streaming.line_store import run_stream

PARTS = 6


@pytest.fixture(scope="module")
def source(data_root):
    path = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(path, "trx_lines.parquet"))
    return path, table.take(pc.sort_indices(table, [("loaded_at", "ascending")]))


def write_parts(table, folder, first, last):
    n = table.num_rows
    for i in range(first, last):
        lo, hi = n * i // PARTS, n * (i + 1) // PARTS
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:02d}.parquet"))


def assert_same(spark_df, con, sql):
    only_s, only_d = diff([tuple(r) for r in spark_df.collect()], con.execute(sql).fetchall())
    assert not only_s and not only_d, (list(only_s.items())[:3], list(only_d.items())[:3])


class FailOnce:
    """Raises on one batch, after the other handlers have written their output."""

    def __init__(self, batch_id):
        self.batch_id, self.fired = batch_id, False

    def __call__(self, new, batch_id, store):
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError("simulated failure")


def test_restart_and_replay_deliver_every_line_once(spark, source, scratch):
    data_dir, table = source
    src, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(src)
    con = duck(data_dir)
    write_parts(table, src, 0, 3)
    daily = DailyBranchSales(spark, f"{out}/daily")
    activity = CustomerActivity(spark, f"{out}/activity")
    with pytest.raises(Exception):
        run_stream(spark, src, out, [daily, activity, FailOnce(1)], max_files_per_trigger=1)
    run_stream(spark, src, out, [daily, activity], max_files_per_trigger=1)
    write_parts(table, src, 3, PARTS)
    store = run_stream(spark, src, out, [daily, activity], max_files_per_trigger=2)
    assert store.read().select("batch").distinct().count() >= 4
    assert_same(store.read().select(*S.LINE_COLUMNS), con, EXPECTED_SQL["stream_dedup_lines"])
    assert_same(daily.read(), con, EXPECTED_SQL["daily_branch_sales"])
    resumed = CustomerActivity(spark, f"{out}/activity")
    assert_same(resumed.read().withColumnRenamed("value", "lifetime_value"), con,
                EXPECTED_SQL["customer_activity_span"])


def test_incremental_metrics_and_counts_follow_the_stream(spark, source, scratch):
    data_dir, table = source
    src, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_parts(table, src, 0, PARTS)
    con = duck(data_dir)
    i = read_inputs(spark, data_dir)
    profiles = customer_profiles(i.states, i.loyalty, i.first_names, YEAR_2024)
    metrics = S.run_incremental_rfm(spark, src, f"{out}/rfm", profiles, max_files_per_trigger=1)
    assert_same(metrics, con, EXPECTED_SQL["incremental_rfm_metrics"])
    counts = S.run_streaming_segment_counts(spark, src, f"{out}/counts", profiles, max_files_per_trigger=2)
    assert_same(counts, con, EXPECTED_SQL["streaming_segment_counts"])


def test_one_late_line_touches_one_bucket_and_one_day(spark, source, scratch):
    _, table = source
    src, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(src)
    known = table.filter(pc.and_(pc.equal(table["trx_type"], "Sale"), pc.and_(pc.is_valid(table["loyalty_account"]), pc.is_valid(table["date"]))))
    pq.write_table(table, f"{src}/part-00.parquet")
    daily, activity = DailyBranchSales(spark, f"{out}/daily"), CustomerActivity(spark, f"{out}/activity")
    run_stream(spark, src, out, [daily, activity])
    before = {r.customer_id: r for r in activity.read().collect()}
    late = known.slice(0, 1).set_column(known.schema.get_field_index("transaction_id"), "transaction_id", [[-5]])
    pq.write_table(late, f"{src}/part-01.parquet")
    run_stream(spark, src, out, [daily, activity])
    after = {r.customer_id: r for r in activity.read().collect()}
    assert {i for i in after if after[i] != before[i]} == {late["loyalty_account"][0].as_py()}
    written = lambda path: {folder for folder, _, files in os.walk(path) if "batch=1" in folder and any(f.endswith(".parquet") for f in files)}
    assert len(written(f"{out}/activity/activity")) == len(written(f"{out}/activity/receipts")) == 1
    assert spark.read.parquet(f"{out}/daily/batch=1").select("day").distinct().count() == 1


def test_a_table_that_missed_batches_is_an_error(spark, source, scratch):
    _, table = source
    src, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_parts(table, src, 0, 1)
    run_stream(spark, src, out, [])
    write_parts(table, src, 1, 2)
    with pytest.raises(Exception, match="lacks batch 0"):
        run_stream(spark, src, out, [CustomerActivity(spark, f"{out}/activity")])


@pytest.fixture(scope="module")
def folder_tables(source, tmp_path_factory):
    """The same tables, with the lines in a folder of several files."""
    data_dir, table = source
    path = tmp_path_factory.mktemp("tables")
    os.makedirs(path / "trx_lines.parquet")
    write_parts(table, path / "trx_lines.parquet", 0, PARTS)
    for name in ("states", "loyalty", "first_names"):
        pq.write_table(pq.read_table(os.path.join(data_dir, f"{name}.parquet")), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", ["daily_branch_sales", "stream_dedup_lines", "streaming_segment_counts", "incremental_rfm_metrics"])
def test_lines_may_be_a_folder_of_files(spark, source, folder_tables, job):
    assert_same(getattr(S, job)(spark, folder_tables), duck(source[0]), EXPECTED_SQL[job])
