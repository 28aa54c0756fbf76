"""Branch names: the registered home branch, else the branch a customer uses most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import branch_key

# Parts that a customer's lines are spread over in a shuffled join.
LINE_PARTS = 16
# Customers whose ids may be broadcast to find their lines.
BROADCAST_CUSTOMERS = 200_000


def branch_lookup(branches: DataFrame) -> DataFrame:
    """Branch number as text ('17', never '17.0') to the smallest non-NULL name."""
    return (branches.where(F.col("no").isNotNull())
                    .groupBy(branch_key(F.col("no")).alias("branch_no"))
                    .agg(F.min("name").alias("branch_name")))


def attach_branch_name(customers: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Add the name of each customer's registered branch, matched as text.

    ``lookup`` should come through ``bounded_broadcast`` so the small side is
    broadcast only after its size was checked.
    """
    if lookup is None:
        return customers.withColumn("branch_name", F.lit(None).cast("string"))
    return customers.join(lookup, "branch_no", "left")


def branch_line_counts(receipts: DataFrame) -> DataFrame:
    """Cleaned line items per (customer, branch), both non-NULL; unlisted branches count too."""
    return (receipts.where(F.col("branch").isNotNull())
                    .groupBy("customer_id", "branch")
                    .agg(F.sum("lines").alias("lines")))


def home_branch(counts: DataFrame) -> DataFrame:
    """The branch with the most lines per customer; ties go to the smallest branch number."""
    best = F.min_by(F.struct("branch", "lines"), F.struct((-F.col("lines")).alias("n"), F.col("branch")))
    return (counts.groupBy("customer_id").agg(best.alias("b"))
                  .select("customer_id", F.col("b.branch").alias("branch"), F.col("b.lines").alias("lines")))


def unresolved_branch_lines(clean: DataFrame, unresolved: DataFrame, max_broadcast: int = BROADCAST_CUSTOMERS) -> DataFrame:
    """Cleaned lines of the ``unresolved`` customers, whose registered branch has no name.

    ``unresolved`` is read twice, so it should be a stored table.  The lines stay
    where they are while at most ``max_broadcast`` customers are sought.
    Otherwise each customer's lines spread over ``LINE_PARTS`` parts by receipt,
    so a house account does not meet in one task.
    """
    lines = clean.where(F.col("customer_id").isNotNull())
    if unresolved.limit(max_broadcast + 1).count() <= max_broadcast:
        return lines.join(F.broadcast(unresolved), "customer_id", "left_semi").select(clean.columns)
    parts = F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1)))
    # The files of these customers are small and hide how many rows the parts make, so the join is named.
    spread = unresolved.select("customer_id", parts.alias("part")).hint("merge")
    lines = lines.withColumn("part", F.pmod(F.hash("transaction_id"), F.lit(LINE_PARTS)))
    return lines.join(spread, ["customer_id", "part"], "left_semi").select(clean.columns)


def backfill_branch_name(attached: DataFrame, home: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Keep a registered name ('master'), else name the inferred home branch ('inferred').

    The runner-up branch is never tried and ``branch_no`` is never filled.
    Home branches are computed for all customers by aggregation and joined at
    customer grain, so no customer's lines are gathered into one task.
    """
    if lookup is None:
        return attached.withColumn("branch_source", F.lit(None).cast("string"))
    home_named = (home.select("customer_id", branch_key(F.col("branch")).alias("home_no"))
                      .join(lookup.withColumnRenamed("branch_no", "home_no")
                                  .withColumnRenamed("branch_name", "home_name"),
                            "home_no", "left")
                      .select("customer_id", "home_name"))
    joined = attached.join(home_named, "customer_id", "left")
    registered = F.col("branch_name").isNotNull()
    inferred = F.col("home_name").isNotNull()
    return (joined.withColumn("branch_source",
                              F.when(registered, F.lit("master")).when(inferred, F.lit("inferred")))
                  .withColumn("branch_name", F.coalesce(F.col("branch_name"), F.col("home_name")))
                  .drop("home_name"))


def branch_name_sources(backfilled: DataFrame, spark) -> DataFrame:
    """Customers per name source: 'master', 'inferred' or 'none', every source present."""
    sources = spark.createDataFrame([("master",), ("inferred",), ("none",)], "source string")
    counts = (backfilled.groupBy(F.coalesce(F.col("branch_source"), F.lit("none")).alias("source"))
                        .agg(F.count(F.lit(1)).alias("customers")))
    return (sources.join(F.broadcast(counts), "source", "left")
                   .select("source", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))
