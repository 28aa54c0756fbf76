"""Reports on when and where customers come back: cohorts and accounts that several people use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import money, sum_decimals

MICROS = 1_000_000
# Visits are searched for clashes slot by slot, so an account with very many visits spreads over tasks.
SLOT_MICROS = 6 * 3600 * MICROS


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Active customers and net sales per month of first purchase and month since.

    Lines without a date or an account are left out.  A customer is active in
    every calendar month with a line, refunds included.
    """
    active = (clean.where("customer_id is not null and date is not null")
                   .groupBy("customer_id", F.trunc("date", "month").alias("month"))
                   .agg(F.sum(money(F.col("line_value"))).alias("value")))
    # One row per customer and month, so a customer's window is as short as the calendar.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    cells = (active.withColumn("cohort", first).groupBy("cohort", since.cast("int").alias("months_since"))
                   .agg(F.count(F.lit(1)).alias("customers"), sum_decimals(F.col("value")).alias("net_sales")))
    # Everybody is active in the month of their first purchase.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "net_sales")


def shared_accounts(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """Accounts seen at two branches within ``minutes``, with their visits, clashing visits and branches.

    A visit is a distinct account, time and branch.  It clashes if the account
    was at another branch at the same time or up to ``minutes`` before.
    """
    reach = minutes * 60 * MICROS
    visits = clean.where("customer_id is not null and branch is not null and date is not null").select("customer_id", "date", "branch").distinct()
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("date"))
    slot = lambda micros: F.floor(micros / F.lit(SLOT_MICROS))
    # The visits at the end of a slot also stand in the slots they reach into, as evidence only.
    spread = visits.select("customer_id", "branch", at.alias("at")).withColumn("own", slot(F.col("at"))) \
                   .withColumn("slot", F.explode(F.sequence("own", slot(F.col("at") + reach))))
    before = Window.partitionBy("customer_id", "slot").orderBy("at").rangeBetween(-reach, 0)
    judged = spread.withColumn("clashes", F.min("branch").over(before) != F.max("branch").over(before)).where("slot = own")
    per_branch = judged.groupBy("customer_id", "branch").agg(F.count(F.lit(1)).alias("visits"), F.count_if("clashes").alias("clashes"))
    return (per_branch.groupBy("customer_id")
                      .agg(F.sum("visits").alias("visits"), F.sum("clashes").alias("clashes"), F.count(F.lit(1)).alias("branches"))
                      .where("clashes > 0"))
