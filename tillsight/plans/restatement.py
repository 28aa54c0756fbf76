"""A run as it was published, against the same run with the lines that came later.

The published run knows only lines that had arrived by its measurement time.
One pass over the lines gives every customer both sets of metrics; each run then
fills its gaps with its own median and scores its own customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.functions.dates import ts_literal, whole_days
from tillsight.functions.money import money, sum_decimals
from tillsight.operators.lines import clean_lines_with_arrival
from tillsight.operators.scoring import rfm_scores, with_rule_segment
from tillsight.sources.sinks import write_and_read

RUNS = ("published", "restated")


def metrics_by_arrival(lines: DataFrame, params: RunParams) -> DataFrame:
    """Per customer: ``late_lines`` and, for either run, a struct of metrics, NULL where the customer is absent.

    Receipts come first, so a receipt counts once per run and a house account
    is spread over its receipts.
    """
    late = F.col("loaded_at") > ts_literal(params.as_of)
    known = {"published": ~late, "restated": F.lit(True)}
    of = lambda run, value: F.when(known[run], value)
    receipts = lines.where("customer_id is not null").groupBy("customer_id", "transaction_id").agg(
        F.count_if(late).alias("late_lines"),
        *[F.struct(F.count_if(known[run]).alias("lines"), F.max(of(run, F.col("date"))).alias("last_date"),
                   F.sum(of(run, money(F.col("line_value")))).alias("value")).alias(run) for run in RUNS])

    def metrics(run: str) -> Column:
        present = F.col(f"{run}.lines") > 0
        values = F.struct(whole_days(F.max(f"{run}.last_date"), ts_literal(params.as_of)).alias("recency"),
                          F.count_if(present & F.col("transaction_id").isNotNull()).alias("frequency"),
                          sum_decimals(F.col(f"{run}.value")).alias("monetary"))
        return F.when(F.bool_or(present), values).alias(run)

    return receipts.groupBy("customer_id").agg(F.sum("late_lines").alias("late_lines"), *map(metrics, RUNS))


def restate(spark: SparkSession, lines: DataFrame, profiles: DataFrame, params: RunParams, work_dir: str) -> DataFrame:
    """Customers with a late line or another segment: late lines, and spend and segment as published and restated.

    A customer whom the published run did not have is 'Absent' there.
    """
    metrics = metrics_by_arrival(clean_lines_with_arrival(lines, params), params)
    tenure = profiles.select("customer_id", F.col("loyalty_days").cast("double").alias("loyalty_days"))
    both = write_and_read(spark, metrics.join(tenure, "customer_id", "left"), f"{work_dir}/metrics")
    result = both.select("customer_id", "late_lines")
    for run in RUNS:
        own = both.where(F.col(run).isNotNull()).select("customer_id", f"{run}.*", "loyalty_days")
        scored = with_rule_segment(rfm_scores(own, params.rules), params.rules)
        result = result.join(scored.select("customer_id", F.col("monetary").alias(f"monetary_{run}"), F.col("segment").alias(f"segment_{run}")),
                             "customer_id", "left")
    result = result.withColumn("segment_published", F.coalesce("segment_published", F.lit("Absent")))
    return result.where((F.col("late_lines") > 0) | (F.col("segment_published") != F.col("segment_restated"))) \
                 .select("customer_id", "late_lines", *[f"{value}_{run}" for value in ("monetary", "segment") for run in RUNS])
