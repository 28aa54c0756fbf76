"""Each customer's rule segment over time, as dated intervals in a stored table.

Every run leaves one folder ``run=<date>`` with two partitions: the intervals
that it closed, and those that are open after it.  The history up to a run is the closed intervals
of all folders so far and the open ones of the last.  So a new month reads only
the open intervals of the run before and writes its own folder, and repeating
the latest month replaces that folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.dealing import deal
from tillsight.sources.sinks import write_table, written_keys

COLUMNS = ("customer_id", "segment", "valid_from", "valid_to", "runs")
SCHEMA = "customer_id bigint, segment string, valid_from date, valid_to date, runs int, run string, closed boolean"


class SegmentHistory:
    """The history stored below ``path``; runs are added in the order of their dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, run: str) -> str:
        return f"{self.path}/run={run}"

    def _intervals(self, runs: list[str], closed: bool) -> DataFrame:
        """The intervals that these runs closed, or left open."""
        rows = self.spark.createDataFrame([], SCHEMA)
        if runs:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        return rows.where(F.col("run").isin(runs) & (F.col("closed") == closed)).select(*COLUMNS)

    def run_dates(self) -> list[str]:
        return written_keys(self.spark, self.path, "run")

    def add_run(self, run: dt.date, segments: DataFrame) -> None:
        """Add the run of a date, given ``segments(customer_id, segment)`` with one row per customer.

        A customer who keeps the segment of the run before extends their
        interval; one who changes or is absent closes it.  Adding the latest run
        again replaces it; a run before the latest one is an error.
        """
        day = run.isoformat()
        earlier = self.run_dates()
        if earlier and day < earlier[-1]:
            raise ValueError(f"the history already reaches {earlier[-1]}; {day} cannot be added before it")
        earlier = [d for d in earlier if d < day]
        date = F.lit(run).cast("date")
        now = segments.select("customer_id", F.col("segment").alias("current"))
        if not earlier:
            grown = now.select("customer_id", F.col("current").alias("segment"), date.alias("valid_from"),
                               F.lit(None).cast("date").alias("valid_to"), F.lit(1).alias("runs"))
        else:
            before = self._intervals(earlier[-1:], closed=False)
            rows = before.unionByName(now, allowMissingColumns=True)
            # At most one row of either side per customer, so the maxima put the two side by side.
            both = (deal(rows, rows.count(), "customer_id").groupBy("customer_id")
                    .agg(*[F.max(name).alias(name) for name in ("segment", "valid_from", "runs", "current")]))
            had, has = F.col("segment").isNotNull(), F.col("current").isNotNull()
            same = had & has & (F.col("segment") == F.col("current"))
            interval = lambda segment, start, end, runs: F.struct(
                segment.alias("segment"), start.cast("date").alias("valid_from"), end.cast("date").alias("valid_to"), runs.cast("int").alias("runs"))
            none = F.lit(None)
            kept = F.when(same, interval(F.col("segment"), F.col("valid_from"), none, F.col("runs") + 1)) \
                    .when(had, interval(F.col("segment"), F.col("valid_from"), date, F.col("runs")))
            begun = F.when(has & ~same, interval(F.col("current"), date, none, F.lit(1)))
            changes = F.filter(F.array(kept, begun), lambda x: x.isNotNull())
            grown = both.select("customer_id", F.explode(changes).alias("interval")).select("customer_id", "interval.*")
        write_table(grown.withColumn("closed", F.col("valid_to").isNotNull()), self._folder(day), ["closed"])

    def read(self) -> DataFrame:
        """All intervals: ``customer_id, segment, valid_from, valid_to, runs``."""
        runs = self.run_dates()
        return self._intervals(runs, closed=True).union(self._intervals(runs[-1:], closed=False))

    def at(self, day: dt.date) -> DataFrame:
        """``customer_id, segment`` as the latest run up to ``day`` had it."""
        date = F.lit(day).cast("date")
        return self.read().where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))) \
                   .select("customer_id", "segment")
