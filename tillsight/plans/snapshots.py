"""Rule segmentation repeated for several measurement times in one pass.

Monthly snapshots and half-year comparisons run the same segmentation with
different ``as_of`` and windows.  Instead of one job per run, each dated
receipt is tagged with every run whose window contains it, and metrics,
medians, scores and counts are computed grouped by ``run``: one scan and one
line shuffle for any number of runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.functions.dates import ts_literal, whole_days
from tillsight.functions.money import money, sum_decimals
from tillsight.operators.dealing import deal
from tillsight.operators.lines import clean_trx_lines, window_condition
from tillsight.operators.scoring import with_rule_segment, with_scores
from tillsight.sources.tables import Inputs


# Parts that the receipts of one customer are spread over before they add up.
RECEIPT_PARTS = 256


def dated_receipts(clean: DataFrame) -> DataFrame:
    """Per (customer, receipt, line time): line count and exact value; anonymous lines dropped.

    All lines of one group share their time, so a group is either inside a
    window or outside it.
    """
    return (clean.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "transaction_id", "date")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(money(F.col("line_value"))).alias("value")))


def covering_params(runs: dict[str, RunParams]) -> RunParams:
    """One window covering every run's window (no bound if any run is open)."""
    first = next(iter(runs.values()))
    starts = [p.start for p in runs.values()]
    ends = [p.end for p in runs.values()]
    return RunParams(as_of=first.as_of, rules=first.rules,
                     start=None if any(s is None for s in starts) else min(starts),
                     end=None if any(e is None for e in ends) else max(ends))


def runs_frame(spark: SparkSession, runs: dict[str, RunParams]) -> DataFrame:
    rows = [(key, p.as_of) for key, p in runs.items()]
    return spark.createDataFrame(rows, "run string, as_of timestamp_ntz")


def per_run_and_customer(receipts: DataFrame, rows: int, runs: list[Column], **totals: Callable[[str], Column]) -> DataFrame:
    """Copy each row for its ``runs``, keys or NULL, and combine the copies per run and customer.

    ``totals`` names the columns to combine and how.  ``frequency`` counts the
    distinct receipts.  Copies are made in tasks that follow ``rows``, the number
    of till lines, and those of a house account meet only after each part of its
    receipts has been combined.
    """
    combined = lambda: [how(name).alias(name) for name, how in totals.items()]
    part = F.pmod(F.hash("transaction_id"), F.lit(RECEIPT_PARTS))
    dealt = deal(receipts.withColumn("part", part), rows, "customer_id", "part")
    copies = dealt.withColumn("run", F.explode(F.filter(F.array(*runs), lambda x: x.isNotNull())))
    parts = (copies.groupBy("run", "customer_id", "part", "transaction_id").agg(*combined())
                   .groupBy("run", "customer_id", "part").agg(F.count("transaction_id").alias("frequency"), *combined()))
    return deal(parts, rows, "customer_id").groupBy("run", "customer_id").agg(F.sum("frequency").alias("frequency"), *combined())


def segments_for_runs(spark: SparkSession, inputs: Inputs, profiles: DataFrame,
                      runs: dict[str, RunParams]) -> DataFrame:
    """Scores and rule segment of every customer in every run, keyed by ``run``."""
    rules = next(iter(runs.values())).rules
    rows = inputs.trx_lines.count()
    dated = dated_receipts(clean_trx_lines(inputs.trx_lines, covering_params(runs), rows))
    tags = [F.when(window_condition(F.col("date"), p.start, p.end) if (p.start or p.end) else F.lit(True),
                   F.lit(key)) for key, p in runs.items()]
    # Dealt like the metrics, so the join moves neither again.
    created = deal(profiles.select("customer_id", "created_at"), rows, "customer_id")
    # The run table has one row per run, so it is broadcast by construction.
    run_table = F.broadcast(runs_frame(spark, runs))
    metrics = (per_run_and_customer(dated, rows, tags, date=F.max, value=F.sum)
                     .join(run_table, "run")
                     .join(created, "customer_id", "left")
                     .select("run", "customer_id",
                             whole_days(F.col("date"), F.col("as_of")).alias("recency"),
                             "frequency", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("monetary"),
                             whole_days(F.col("created_at"), F.col("as_of")).cast("double").alias("loyalty_days")))
    medians = metrics.groupBy("run").agg(F.median("loyalty_days").alias("median_tenure"))
    filled = (metrics.join(F.broadcast(medians), "run")
                     .withColumn("loyalty_days", F.coalesce(F.col("loyalty_days"), F.col("median_tenure")))
                     .drop("median_tenure"))
    return with_rule_segment(with_scores(filled, rules), rules)


def month_end_runs(year: int, base: RunParams) -> dict[str, RunParams]:
    """One run per month of ``year``: as of the first instant of the next month,
    over the trailing year up to one day before."""
    runs = {}
    for m in range(1, 13):
        as_of = dt.datetime(year + (m == 12), m % 12 + 1, 1)
        runs[dt.date(year, m, 1).isoformat()] = RunParams(
            as_of=as_of, start=as_of.replace(year=as_of.year - 1), end=as_of - dt.timedelta(days=1),
            rules=base.rules)
    return runs


def monthly_segment_sizes(spark: SparkSession, inputs: Inputs, profiles: DataFrame,
                          runs: dict[str, RunParams]) -> DataFrame:
    segs = segments_for_runs(spark, inputs, profiles, runs)
    return (segs.groupBy(F.col("run").cast("date").alias("month"), "segment")
                .agg(F.count(F.lit(1)).alias("customers")))


def segment_migration(spark: SparkSession, inputs: Inputs, profiles: DataFrame,
                      before: RunParams, after: RunParams) -> DataFrame:
    """Customers per (segment before, segment after); 'Absent' where a customer is missing from a run."""
    segs = segments_for_runs(spark, inputs, profiles, {"before": before, "after": after})
    per_customer = segs.groupBy("customer_id").agg(
        F.max(F.when(F.col("run") == "before", F.col("segment"))).alias("segment_before"),
        F.max(F.when(F.col("run") == "after", F.col("segment"))).alias("segment_after"))
    return (per_customer.select(F.coalesce("segment_before", F.lit("Absent")).alias("segment_before"),
                                F.coalesce("segment_after", F.lit("Absent")).alias("segment_after"))
                        .groupBy("segment_before", "segment_after")
                        .agg(F.count(F.lit(1)).alias("customers")))


def churn_watchlist(spark: SparkSession, inputs: Inputs, profiles: DataFrame, before: RunParams, now: RunParams, days: int) -> DataFrame:
    """Customers of the two best segments before whose recency now exceeds ``days``."""
    segs = segments_for_runs(spark, inputs, profiles, {"before": before, "now": now})
    good = now.rules.rule_labels[:2]
    current = F.col("run") == "now"
    both = segs.groupBy("customer_id").agg(
        F.max(F.when(~current, F.col("segment"))).alias("previous_segment"),
        F.max(F.when(current, F.col("recency"))).alias("recency"), F.max(F.when(current, F.col("monetary"))).alias("monetary"))
    listed = both.where(F.col("previous_segment").isin(*good) & (F.col("recency") > days))
    return listed.join(profiles.select("customer_id", "name", "email", "phone"), "customer_id", "left")


def segment_outcomes(spark: SparkSession, inputs: Inputs, profiles: DataFrame, runs: dict[str, RunParams], days: int) -> DataFrame:
    """What the customers of each run's segments bought in the ``days`` days from the run's ``as_of`` on.

    One row per run and segment.  Sales make a buyer; net sales include refunds.
    """
    segs = segments_for_runs(spark, inputs, profiles, runs).select("run", "customer_id", "segment")
    until = {key: p.as_of + dt.timedelta(days=days) for key, p in runs.items()}
    rules = next(iter(runs.values())).rules
    rows = inputs.trx_lines.count()
    later = clean_trx_lines(inputs.trx_lines, RunParams(start=min(p.as_of for p in runs.values()), end=max(until.values()), rules=rules), rows)
    after = [F.when((F.col("date") >= ts_literal(p.as_of)) & (F.col("date") < ts_literal(until[key])), F.lit(key)) for key, p in runs.items()]
    # Lines add up per receipt and time first, so only these sums are copied for each run.
    sums = (later.where("customer_id is not null").groupBy("customer_id", "transaction_id", "date")
                 .agg(F.bool_or(F.col("trx_type") == rules.sale_type).alias("bought"), F.sum(money(F.col("line_value"))).alias("value")))
    bought = per_run_and_customer(sums, rows, after, bought=F.bool_or, value=F.sum).drop("frequency")
    key = ["run", "customer_id"]
    return (deal(segs, rows, *key).join(deal(bought, rows, *key), key, "left")
                .groupBy(F.col("run").cast("date").alias("month"), "segment")
                .agg(F.count(F.lit(1)).alias("customers"), F.count_if("bought").alias("buyers"), sum_decimals(F.col("value")).alias("net_sales"))
                .select("month", "segment", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("buyer_share"), "net_sales"))
