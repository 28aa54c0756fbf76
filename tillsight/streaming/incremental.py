"""Tables kept current from the stream of new distinct lines, at a cost that follows the batch.

* ``DailyBranchSales`` recomputes the days that a batch touches, from the months
  of the line store that hold them, and writes them as a new version.
* ``CustomerActivity`` keeps per-customer first and latest line time, distinct
  receipts and net value.  Customers are dealt to buckets; a batch reads and
  rewrites only the buckets of its customers, so one late line touches one.
  The number of buckets stays the same for the life of a table.

Every version names its batch and reads only earlier ones, so a batch that is
repeated after a failure writes the same again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import ScoreRules
from tillsight.functions.money import money, sum_decimals
from tillsight.operators.lines import window_condition, with_line_values
from tillsight.sources.sinks import path_exists, read_back, replace_partitions, write_table, written_keys
from tillsight.streaming.line_store import LineStore

BUCKETS = 32
DAILY_SCHEMA = "day date, branch int, net_sales double, receipts bigint, customers bigint, lines bigint, batch bigint"
RECEIPTS_SCHEMA = "customer_id bigint, transaction_id bigint, bucket int, batch bigint"
ACTIVITY_SCHEMA = "customer_id bigint, first_date timestamp_ntz, last_date timestamp_ntz, receipts bigint, value decimal(28,6), bucket int, batch bigint"


def scoring_lines(lines: DataFrame, rules: ScoreRules, start=None, end=None) -> DataFrame:
    """Sale and refund lines with a date (inside the window if one is given), with signed value."""
    kept = lines.where(F.col("date").isNotNull() & F.col("trx_type").isin(rules.sale_type, rules.refund_type))
    cond = window_condition(F.col("date"), start, end)
    if cond is not None:
        kept = kept.where(cond)
    return with_line_values(kept, rules).withColumnRenamed("loyalty_account", "customer_id")


class DailyBranchSales:
    def __init__(self, spark: SparkSession, path: str, rules: ScoreRules = ScoreRules()):
        self.spark, self.path, self.rules = spark, path, rules

    def __call__(self, new: DataFrame, batch_id: int, store: LineStore) -> None:
        day = F.to_date("date")
        touched = new.where(F.col("month").isNotNull()).select("month", day.alias("day")).distinct()
        # The days of one batch are bounded by the calendar span of its lines.
        days = touched.collect()
        if not days:
            return
        stored = store.upto(batch_id).where(F.col("month").isin(sorted({r.month for r in days})) & day.isin([r.day for r in days]))
        daily = (scoring_lines(stored, self.rules).groupBy(day.alias("day"), "branch")
                 .agg(sum_decimals(money(F.col("line_value"))).alias("net_sales"),
                      F.count_distinct("transaction_id").alias("receipts"),
                      F.count_distinct("customer_id").alias("customers"),
                      F.count(F.lit(1)).alias("lines")))
        write_table(daily, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The latest version of every day."""
        versions = read_back(self.spark, self.path, DAILY_SCHEMA)
        latest = versions.groupBy("day").agg(F.max("batch").alias("batch"))
        return versions.join(latest, ["day", "batch"]).select("day", "branch", "net_sales", "receipts", "customers", "lines")


class CustomerActivity:
    """Per-customer activity over the stream, optionally restricted to a window of line times.

    ``path`` holds ``activity`` and ``receipts`` by bucket and batch, and under
    ``versions`` the newest version of every bucket after each batch.
    """

    def __init__(self, spark: SparkSession, path: str, rules: ScoreRules = ScoreRules(), start=None, end=None,
                 after_update=None, buckets: int = BUCKETS):
        self.spark, self.path, self.rules, self.buckets = spark, path, rules, buckets
        self.start, self.end = start, end
        self.after_update = after_update

    def _versions(self, batch_id: int) -> dict[int, int]:
        """The newest version of each bucket after ``batch_id``; an error if that batch never reached this table."""
        path = f"{self.path}/versions/batch={batch_id}"
        if not path_exists(self.spark, path):
            raise ValueError(f"the activity table lacks batch {batch_id}: '{path}' does not exist")
        return {r.bucket: r.version for r in read_back(self.spark, path, "bucket int, version bigint").collect()}

    def _activity(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], ACTIVITY_SCHEMA)
        folders = [f"{self.path}/activity/bucket={bucket}/batch={batch}" for bucket, batch in versions.items()]
        return self.spark.read.schema(ACTIVITY_SCHEMA).option("basePath", f"{self.path}/activity").parquet(*folders)

    def __call__(self, new: DataFrame, batch_id: int, store: LineStore) -> None:
        versions = self._versions(batch_id - 1) if batch_id else {}
        lines = scoring_lines(new, self.rules, self.start, self.end).where(F.col("customer_id").isNotNull()) \
            .withColumn("bucket", F.pmod(F.hash("customer_id"), F.lit(self.buckets)))
        touched = [r.bucket for r in lines.select("bucket").distinct().collect()]
        if touched:
            self._merge(lines, touched, {b: v for b, v in versions.items() if b in touched}, batch_id)
            versions |= {bucket: batch_id for bucket in touched}
        write_table(self.spark.createDataFrame(sorted(versions.items()), "bucket int, version bigint").coalesce(1), f"{self.path}/versions/batch={batch_id}")
        if self.after_update is not None:
            self.after_update(self.read(batch_id), batch_id)

    def _merge(self, lines: DataFrame, touched: list[int], versions: dict[int, int], batch_id: int) -> None:
        """Write the new receipts and the new version of the touched buckets."""
        key, path = ["bucket", "customer_id", "transaction_id"], f"{self.path}/receipts"
        receipts = lines.where(F.col("transaction_id").isNotNull()).select(*key).distinct()
        if path_exists(self.spark, path):
            seen = read_back(self.spark, path, RECEIPTS_SCHEMA).where((F.col("batch") < batch_id) & F.col("bucket").isin(touched))
            receipts = receipts.join(seen.select(*key), key, "left_anti")
        replace_partitions(receipts.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", F.col("bucket")), path, ["bucket", "batch"])
        fresh = read_back(self.spark, path, RECEIPTS_SCHEMA).where((F.col("batch") == batch_id) & F.col("bucket").isin(touched))

        zero = F.lit(0).cast("decimal(28,6)")
        parts = [
            self._activity(versions).select("bucket", "customer_id", "first_date", "last_date", "receipts", "value"),
            lines.select("bucket", "customer_id", "date", "date", F.lit(0), money(F.col("line_value"))),
            fresh.select("bucket", "customer_id", F.lit(None), F.lit(None), F.lit(1), zero)]
        merged = reduce(DataFrame.union, parts).groupBy("bucket", "customer_id").agg(
            F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
            F.sum("receipts").cast("bigint").alias("receipts"), F.coalesce(F.sum("value"), zero).cast("decimal(28,6)").alias("value"))
        replace_partitions(merged.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", F.col("bucket")), f"{self.path}/activity", ["bucket", "batch"])

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The table after a batch, the latest one if none is given."""
        if batch_id is None:
            done = written_keys(self.spark, f"{self.path}/versions", "batch")
            batch_id = max(map(int, done), default=None)
        versions = {} if batch_id is None else self._versions(batch_id)
        return self._activity(versions).select("customer_id", "first_date", "last_date", "receipts", F.col("value").cast("double").alias("value"))
