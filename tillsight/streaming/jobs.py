"""Streaming jobs: each reads ``trx_lines`` as a stream and keeps a table current.

``run_*`` functions take the folder the line files arrive in and an output
folder that holds the stream's progress and tables; calling one again with the
same output folder continues after the last committed batch.  The ``(spark,
data_dir)`` jobs at the bottom run a stream over ``data_dir/trx_lines.parquet``,
one file or a folder of them, into a fresh output folder and return the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import YEAR_2024, RunParams
from tillsight.functions.dates import ts_literal, whole_days
from tillsight.operators.customers import customer_profiles
from tillsight.operators.reports import segment_counts
from tillsight.operators.scoring import rfm_scores, with_rule_segment
from tillsight.session import new_run_dir, require_utc
from tillsight.sources.sinks import is_folder, write_and_read, write_table
from tillsight.sources.tables import read_inputs, table_path
from tillsight.streaming.incremental import CustomerActivity, DailyBranchSales
from tillsight.streaming.line_store import STORE_SCHEMA, run_stream

LINE_COLUMNS = [f.name for f in STORE_SCHEMA.fields if f.name not in ("month", "batch")]


def run_stream_dedup(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver each distinct line once; the store under ``out_dir/lines`` is the output table."""
    store = run_stream(spark, source_dir, out_dir, [], file_glob, max_files_per_trigger)
    return store.read().select(*LINE_COLUMNS)


def run_daily_branch_sales(spark, source_dir, out_dir, params: RunParams = YEAR_2024,
                           file_glob="*.parquet", max_files_per_trigger=None) -> DataFrame:
    daily = DailyBranchSales(spark, f"{out_dir}/daily_branch_sales", params.rules)
    run_stream(spark, source_dir, out_dir, [daily], file_glob, max_files_per_trigger)
    return daily.read()


def run_customer_activity(spark, source_dir, out_dir, params: RunParams = YEAR_2024,
                          file_glob="*.parquet", max_files_per_trigger=None) -> DataFrame:
    activity = CustomerActivity(spark, f"{out_dir}/customer_activity", params.rules)
    run_stream(spark, source_dir, out_dir, [activity], file_glob, max_files_per_trigger)
    return activity.read().select("customer_id", "first_date", "last_date", "receipts",
                                  F.col("value").alias("lifetime_value"))


def rfm_from_activity(activity: DataFrame, profiles: DataFrame, params: RunParams) -> DataFrame:
    """Customer metrics from windowed activity: recency from the latest line, receipts, net value, tenure."""
    return (activity.join(profiles.select("customer_id", F.col("loyalty_days").cast("double").alias("loyalty_days")),
                          "customer_id", "left")
                    .select("customer_id",
                            whole_days(F.col("last_date"), ts_literal(params.as_of)).alias("recency"),
                            F.col("receipts").alias("frequency"),
                            F.col("value").alias("monetary"),
                            "loyalty_days"))


def _static_profiles(spark, data_dir: str, out_dir: str, params: RunParams) -> DataFrame:
    i = read_inputs(spark, data_dir)
    return write_and_read(spark, customer_profiles(i.states, i.loyalty, i.first_names, params),
                          f"{out_dir}/profiles")


def run_incremental_rfm(spark, source_dir, out_dir, profiles: DataFrame, params: RunParams = YEAR_2024,
                        file_glob="*.parquet", max_files_per_trigger=None, on_metrics=None) -> DataFrame:
    """Keep customer metrics of the window current; ``on_metrics(metrics, batch_id)`` runs after each batch."""
    params = params.resolved()
    after = None
    if on_metrics is not None:
        def after(activity, batch_id):
            on_metrics(rfm_from_activity(activity, profiles, params), batch_id)
    activity = CustomerActivity(spark, f"{out_dir}/window_activity", params.rules, params.start, params.end,
                                after_update=after)
    run_stream(spark, source_dir, out_dir, [activity], file_glob, max_files_per_trigger)
    return rfm_from_activity(activity.read(), profiles, params)


def run_streaming_segment_counts(spark, source_dir, out_dir, profiles: DataFrame, params: RunParams = YEAR_2024,
                                 file_glob="*.parquet", max_files_per_trigger=None) -> DataFrame:
    """Replace the rule-segment count table after every batch."""
    params = params.resolved()
    path = f"{out_dir}/segment_counts"

    def replace_counts(metrics: DataFrame, batch_id: int) -> None:
        scored = with_rule_segment(rfm_scores(metrics, params.rules), params.rules)
        write_table(segment_counts(scored, params.as_of), path)

    run_incremental_rfm(spark, source_dir, out_dir, profiles, params, file_glob, max_files_per_trigger,
                        on_metrics=replace_counts)
    return (spark.read.parquet(path).select("segment", "count", "timestamp")
            .orderBy(F.col("count").desc(), F.col("segment").asc()))


# ---------------------------------------------------- (spark, data_dir) jobs

def _dir(spark, job, output_dir):
    """The given folder, where a stopped stream resumes, or a fresh one."""
    require_utc(spark)
    return output_dir or new_run_dir(spark, job)


def _arriving(spark, data_dir: str) -> tuple[str, str]:
    """The folder that holds the files of ``trx_lines``, and the names they have there."""
    path = table_path(data_dir, "trx_lines")
    return (path, "*") if is_folder(spark, path) else tuple(path.rsplit("/", 1))


def stream_dedup_lines(spark, data_dir, output_dir: str | None = None):
    source, names = _arriving(spark, data_dir)
    return run_stream_dedup(spark, source, _dir(spark, "stream_dedup_lines", output_dir), names)


def daily_branch_sales(spark, data_dir, params: RunParams = YEAR_2024, output_dir: str | None = None):
    source, names = _arriving(spark, data_dir)
    return run_daily_branch_sales(spark, source, _dir(spark, "daily_branch_sales", output_dir), params, names)


def customer_activity_span(spark, data_dir, params: RunParams = YEAR_2024, output_dir: str | None = None):
    source, names = _arriving(spark, data_dir)
    return run_customer_activity(spark, source, _dir(spark, "customer_activity_span", output_dir), params, names)


def incremental_rfm_metrics(spark, data_dir, params: RunParams = YEAR_2024, output_dir: str | None = None):
    out = _dir(spark, "incremental_rfm_metrics", output_dir)
    profiles = _static_profiles(spark, data_dir, out, params.resolved())
    source, names = _arriving(spark, data_dir)
    return run_incremental_rfm(spark, source, out, profiles, params, names)


def streaming_segment_counts(spark, data_dir, params: RunParams = YEAR_2024, output_dir: str | None = None):
    out = _dir(spark, "streaming_segment_counts", output_dir)
    profiles = _static_profiles(spark, data_dir, out, params.resolved())
    source, names = _arriving(spark, data_dir)
    return run_streaming_segment_counts(spark, source, out, profiles, params, names)
