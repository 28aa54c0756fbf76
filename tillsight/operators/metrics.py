"""Per-customer recency, frequency, net spend and tenure, and their gap fills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import ts_literal, whole_days
from tillsight.functions.money import sum_decimals
from tillsight.operators.joins import with_one_row
from tillsight.operators.medians import exact_medians

METRIC_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "loyalty_days")
FEATURES = ("recency", "frequency", "monetary", "loyalty_days")


def customer_line_metrics(receipts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Roll the receipt summary up to one row per customer.

    ``frequency`` counts distinct non-NULL receipts (refunds included),
    ``monetary`` is the exact sum of line values (0.0 when all are NULL) and
    ``recency`` the whole days from the latest line to ``as_of``.
    """
    per_customer = receipts.groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"),
        F.min("first_date").alias("first_date"),
        F.count_distinct("transaction_id").alias("frequency"),
        sum_decimals(F.col("value")).alias("monetary"),
        F.sum("lines").alias("lines"))
    return per_customer.withColumn("recency", whole_days(F.col("last_date"), ts_literal(as_of)))


def rfm_metrics(receipts: DataFrame, profiles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency, net spend and raw tenure of every customer with a retained line.

    Customers without a profile (or without a parsed creation stamp) keep a
    NULL tenure; nothing is filled here.
    """
    line_metrics = customer_line_metrics(receipts, as_of)
    tenure = profiles.select("customer_id", F.col("loyalty_days").cast("double").alias("loyalty_days"))
    return (line_metrics.join(tenure, "customer_id", "left")
                        .select(*METRIC_COLUMNS))


def fill_with_medians(df: DataFrame, columns) -> DataFrame:
    """Replace NULLs in ``columns`` by each column's exact median over ``df``.

    One pass finds the columns with gaps, and only those get a median.
    """
    gaps = df.agg(*[F.bool_or(F.col(c).isNull()).alias(c) for c in columns]).first()
    medians = exact_medians(df, [c for c in columns if gaps[c]])
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in medians.items()})


def fill_score_inputs(metrics: DataFrame) -> DataFrame:
    """Median tenure for customers without one, zero for any other gap, and an ``imputed`` flag."""
    imputed = F.col("loyalty_days").isNull()
    filled = fill_with_medians(metrics.withColumn("imputed", imputed), ["loyalty_days"])
    return filled.select(
        "customer_id",
        F.coalesce(F.col("recency"), F.lit(0)).cast("bigint").alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0.0)).cast("double").alias("monetary"),
        F.col("loyalty_days").cast("double").alias("loyalty_days"),
        "imputed")


def impute_median_features(metrics: DataFrame) -> DataFrame:
    """All four clustering features as doubles, each NULL replaced by its column's exact median."""
    return fill_with_medians(metrics.select("customer_id", *FEATURES), list(FEATURES)) \
        .select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def tenure_fill_report(metrics: DataFrame) -> DataFrame:
    """Customer count, the median tenure used for the fill, and how many got it."""
    return metrics.agg(
        F.count(F.lit(1)).alias("customers"),
        F.median(F.col("loyalty_days").cast("double")).alias("median_tenure"),
        F.count_if(F.col("loyalty_days").isNull()).alias("imputed"))


def approx_median_tenure_fill(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fill missing tenure with an approximate median (rank error about 1/``accuracy``).

    ``percentile_approx`` keeps a bounded sketch per partial aggregate, so the
    fill stays cheap for any number of customers.  The result is always one of
    the observed tenures.
    """
    approx = metrics.agg(F.percentile_approx(F.col("loyalty_days").cast("double"), 0.5, accuracy)
                         .alias("approx_median"))
    out = with_one_row(metrics, approx)
    return out.select(
        "customer_id",
        F.coalesce(F.col("loyalty_days").cast("double"), F.col("approx_median")).alias("loyalty_days"),
        F.col("loyalty_days").isNull().alias("imputed"))
