"""Reports over scored and segmented customers and over the raw lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import ScoreRules
from tillsight.functions.dates import whole_days
from tillsight.functions.money import sum_decimals
from tillsight.functions.scores import age_band, round_half_even_2, rule_order
from tillsight.sources.schemas import LINE_IDENTITY


def run_stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def segment_counts(customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customers per rule segment with the run stamp; largest first, ties by label."""
    return (customers.groupBy("segment").agg(F.count(F.lit(1)).alias("count"))
                     .select("segment", "count", F.lit(run_stamp(as_of)).alias("timestamp"))
                     .orderBy(F.col("count").desc(), F.col("segment").asc()))


def segment_distribution(segmented: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Count and percentage share per occurring segment, in report order.

    The share is (count / total) * 100 rounded to two places, halves to even.
    The total comes from the at most four segment rows, so the window below is
    over a table of bounded size.
    """
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("pct", round_half_even_2(F.col("count") * 100.0 / total))
                  .orderBy(rule_order(F.col("segment"), rules))
                  .select("segment", "count", "pct"))


def segment_spend_summary(scored_segmented: DataFrame) -> DataFrame:
    return (scored_segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_decimals(F.col("monetary").cast("decimal(24,6)")).alias("total_monetary"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("loyalty_days").alias("avg_loyalty_days")))


def segment_demographics(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("segment", "predicted_gender", age_band(F.col("age")).alias("age_band"))
                     .agg(F.count(F.lit(1)).alias("customers")))


def branch_segment_mix(customers: DataFrame) -> DataFrame:
    """Customers per (branch name, segment) and their share of the branch's customers."""
    pairs = customers.groupBy("branch_name", "segment").agg(F.count(F.lit(1)).alias("customers"))
    branch_total = F.sum("customers").over(Window.partitionBy("branch_name"))
    return pairs.withColumn("share", F.col("customers") / branch_total)


def top_customers_by_spend(segmented_metrics: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest net spenders, ties by smaller id, ranked 1..n.

    A top-k report: ``orderBy().limit()`` plans a per-partition top-n followed
    by a merge of ``n`` rows per partition, never a global sort.
    """
    top = (segmented_metrics.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
                            .limit(n)
                            .select("customer_id", "monetary", "frequency", "segment"))
    rank = F.row_number().over(Window.orderBy(F.col("monetary").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "monetary", "frequency", "segment")


def preview_customers(customers: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the customer table by id."""
    return customers.orderBy("customer_id").limit(n)


def unknown_customers(receipts: DataFrame, states: DataFrame, loyalty: DataFrame | None) -> DataFrame:
    """Accounts buying in the window with neither a master row nor a loyalty enrolment."""
    per_customer = receipts.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        sum_decimals(F.col("value")).alias("monetary"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    known = states.select("customer_id")
    if loyalty is not None:
        known = known.unionByName(loyalty.select(F.col("account_no").alias("customer_id")))
    return (per_customer.join(known, "customer_id", "left_anti")
                        .select("customer_id", "lines", "monetary", "first_date", "last_date"))


def input_audit(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Stage row counts as a table."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "stage string, rows bigint")


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per load day: lines loaded, undated lines, lines over 48 hours late and the longest delay."""
    late = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("loaded_at")) > F.lit(48 * 3_600_000_000)
    return (lines.groupBy(F.to_date("loaded_at").alias("load_day"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("date").isNull()).alias("undated"),
                      F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
                      F.max(whole_days(F.col("date"), F.col("loaded_at"))).alias("max_delay_days")))


def approx_customers_per_branch(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of customers and receipts per branch.

    The sketches merge map-side, so a branch holding a large share of all lines
    costs one small sketch per task, not a distinct set.
    """
    return (clean.groupBy("branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("transaction_id", rsd).alias("receipts")))


def approx_spend_quartiles(scored_segmented: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate monetary quartiles per segment (rank error about 1/``accuracy``)."""
    q = F.percentile_approx("monetary", [0.25, 0.5, 0.75], accuracy)
    return (scored_segmented.groupBy("segment")
                            .agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
                            .select("segment", "customers",
                                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                                    F.col("q")[2].alias("q3")))


def branch_rfm_profile(customers: DataFrame) -> DataFrame:
    """Size and mean metrics of the customers of each branch name; those without one share a row."""
    return customers.groupBy("branch_name").agg(
        F.count("*").alias("customers"), *[F.avg(c).alias(f"avg_{c}") for c in ("recency", "frequency", "monetary", "loyalty_days")])
