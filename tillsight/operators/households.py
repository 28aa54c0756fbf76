"""Households: customer accounts joined by shared contact details.

Two accounts with the same email or the same phone belong to one household,
also through a chain of other accounts.  Each contact links its accounts to the
smallest of them, so a phone shared by many accounts costs one link each, and
the chains are followed as connected components.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import ScoreRules
from tillsight.operators.components import connected_components
from tillsight.operators.metrics import METRIC_COLUMNS, customer_line_metrics, fill_score_inputs
from tillsight.operators.scoring import with_rule_segment, with_scores
from tillsight.sources.sinks import write_and_read


def contact_key(col: Column, must_have: str) -> Column:
    """``col`` in lower case without white space; NULL unless it matches ``must_have``."""
    bare = F.lower(F.regexp_replace(col, r"(?U)\s+", ""))
    return F.when(bare.rlike(must_have), bare)


def household_accounts(profiles: DataFrame, buyers: DataFrame, work_dir: str) -> DataFrame:
    """``customer_id, household_id`` for every account of ``profiles`` or ``buyers``, written as a table.

    A household is named by its smallest account.  Accounts without a usable
    email or phone are households of their own; a NULL account is none.
    """
    spark = profiles.sparkSession
    keep = lambda df, name: write_and_read(spark, df, f"{work_dir}/{name}")
    kinds = F.array(F.struct(F.lit("email").alias("kind"), contact_key(F.col("email"), "@").alias("value")),
                    F.struct(F.lit("phone").alias("kind"), contact_key(F.col("phone"), "[0-9]").alias("value")))
    contacts = keep(profiles.where("customer_id is not null").select("customer_id", F.explode(kinds).alias("contact"))
                            .select("customer_id", "contact.*").where("value is not null"), "contacts")
    shared = keep(contacts.groupBy("kind", "value").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last"))
                          .where("a != last").drop("last"), "shared-contacts")
    links = contacts.join(shared, ["kind", "value"]).select("a", F.col("customer_id").alias("b"))
    named = connected_components(links, keep).select(F.col("id").alias("customer_id"), "component")
    accounts = profiles.select("customer_id").union(buyers.select("customer_id")).where("customer_id is not null").distinct()
    return keep(accounts.join(named, "customer_id", "left")
                        .select("customer_id", F.coalesce("component", "customer_id").alias("household_id")), "household_accounts")


def household_metrics(receipts: DataFrame, profiles: DataFrame, households: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts, recency, frequency, net spend and longest tenure of every household that buys."""
    together = receipts.join(households, "customer_id").drop("customer_id").withColumnRenamed("household_id", "customer_id")
    tenure = households.join(profiles.select("customer_id", "loyalty_days"), "customer_id", "left") \
                       .groupBy(F.col("household_id").alias("customer_id")) \
                       .agg(F.count(F.lit(1)).alias("accounts"), F.max("loyalty_days").cast("double").alias("loyalty_days"))
    return customer_line_metrics(together, as_of).join(tenure, "customer_id").select(*METRIC_COLUMNS, "accounts")


def household_segments(metrics: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """The rule segment of each household; a missing tenure is filled for its score only."""
    scored = with_rule_segment(with_scores(fill_score_inputs(metrics), rules), rules).select("customer_id", "segment")
    return metrics.join(scored, "customer_id").select(
        F.col("customer_id").alias("household_id"), "accounts", "recency", "frequency", "monetary", "loyalty_days", "segment")
