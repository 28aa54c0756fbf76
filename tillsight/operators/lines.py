"""Till line cleaning.

Raw lines are cut to the analysis window, double-posted and re-sent copies
are removed, other transaction types are dropped and every line gets its
signed value.  The per-receipt summary then lets customer metrics and branch
counts share one shuffle of the line data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import RunParams, ScoreRules, parse_bound
from tillsight.functions.dates import ts_literal
from tillsight.functions.money import line_value, money
from tillsight.operators.dealing import deal
from tillsight.sources.schemas import LINE_IDENTITY

CLEAN_COLUMNS = ("customer_id", "date", "trx_type", "sale_value", "qty", "transaction_id", "branch", "line_value")


def window_condition(date: Column, start=None, end=None) -> Column | None:
    """Inclusive window on a timestamp column; ``None`` when neither bound is set."""
    start, end = parse_bound(start), parse_bound(end)
    cond = None
    if start is not None:
        cond = date >= ts_literal(start)
    if end is not None:
        upper = date <= ts_literal(end)
        cond = upper if cond is None else cond & upper
    return cond


def filter_date_range(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Keep lines with ``start <= date <= end``; a NULL date drops when a bound is set.

    The predicate is on the raw timestamp column, so it reaches the parquet scan.
    """
    cond = window_condition(F.col("date"), start, end)
    return lines if cond is None else lines.where(cond)


def filter_transaction_types(lines: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Keep lines whose type is exactly a sale or a refund (case and spaces matter)."""
    return lines.where(F.col("trx_type").isin(rules.sale_type, rules.refund_type))


def dedup_trx_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line identity, with the earliest ``loaded_at`` of its copies.

    NULL equals NULL and NaN equals NaN in the grouping.  Partial aggregation
    before the shuffle removes most copies map-side.
    """
    return (lines.groupBy(*LINE_IDENTITY)
                 .agg(F.min("loaded_at").alias("loaded_at"))
                 .select(*LINE_IDENTITY, "loaded_at"))


def with_line_values(lines: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Add ``line_value``: price times quantity, negated for refunds."""
    return lines.withColumn(
        "line_value", line_value(F.col("sale_value"), F.col("qty"), F.col("trx_type"), rules.refund_type))


def clean_trx_lines(lines: DataFrame, params: RunParams, rows: int | None = None) -> DataFrame:
    """Window, dedup on the seven till columns, type filter and signed value.

    The rows are hash-partitioned on (account, receipt) before the dedup.  That
    single exchange serves the dedup and the per-receipt summary after it, and
    spreads a house account holding a large share of all lines over as many
    tasks as it has receipts.  The number of tasks follows ``rows``, the size of
    ``lines``, which is counted if not given; for parquet files that reads no data.
    """
    rules = params.rules
    kept = filter_transaction_types(filter_date_range(lines, params.start, params.end), rules)
    rows = lines.count() if rows is None else rows
    distinct = (deal(kept.select(*LINE_IDENTITY), rows, "loyalty_account", "transaction_id")
                .dropDuplicates(list(LINE_IDENTITY)))
    return (with_line_values(distinct, rules)
            .withColumnRenamed("loyalty_account", "customer_id")
            .select(*CLEAN_COLUMNS))


def clean_lines_with_arrival(lines: DataFrame, params: RunParams) -> DataFrame:
    """The rows of ``clean_trx_lines`` with ``loaded_at``, the first arrival of each line.

    A line that came in time and was sent again later keeps its first arrival.
    """
    kept = filter_transaction_types(filter_date_range(lines, params.start, params.end), params.rules)
    arrived = dedup_trx_lines(deal(kept, lines.count(), "loyalty_account", "transaction_id"))
    return with_line_values(arrived, params.rules).withColumnRenamed("loyalty_account", "customer_id").select(*CLEAN_COLUMNS, "loaded_at")


def receipt_summary(clean: DataFrame) -> DataFrame:
    """Per (customer, branch, receipt): line count, exact value, first and last line time.

    Anonymous lines are left out.  Everything the customer metrics and the
    branch counts need rolls up from this much smaller table.
    """
    return (clean.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "transaction_id", "branch")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(money(F.col("line_value"))).alias("value"),
                      F.min("date").alias("first_date"),
                      F.max("date").alias("last_date")))


QUARANTINE_REASONS = ("no_date", "bad_type", "no_value", "no_qty", "anonymous", "no_receipt")


def quarantine_reason(rules: ScoreRules = ScoreRules()) -> Column:
    """The first problem that makes a raw line unusable, or NULL."""
    ok_types = (rules.sale_type, rules.refund_type, rules.void_type)
    value = F.col("sale_value")
    return (F.when(F.col("date").isNull(), F.lit("no_date"))
             .when(F.col("trx_type").isNull() | ~F.col("trx_type").isin(*ok_types), F.lit("bad_type"))
             .when(value.isNull() | F.isnan(value), F.lit("no_value"))
             .when(F.col("qty").isNull(), F.lit("no_qty"))
             .when(F.col("loyalty_account").isNull(), F.lit("anonymous"))
             .when(F.col("transaction_id").isNull(), F.lit("no_receipt")))


def split_bad_lines(lines: DataFrame, rules: ScoreRules = ScoreRules()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted, quarantined-with-reason); duplicates are kept."""
    tagged = lines.withColumn("reason", quarantine_reason(rules))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined
