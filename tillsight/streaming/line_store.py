"""Exactly-once ingestion of till lines from a stream into a store of distinct lines.

Each micro-batch is handled in ``foreachBatch``:

1. the batch is reduced to one row per line identity (the seven till columns)
   with the earliest ``loaded_at`` among its copies;
2. identities already stored by earlier batches are removed by an anti-join
   that reads only the month partitions the batch touches;
3. the new lines are written to partitions ``(month, batch)``.

Month partitions keep the directory count low (a late line lands at most a
few months back) while still pruning the anti-join to a small slice.

A replayed batch (after a failure between writing and committing the stream
offset) reads only batches before its own id and overwrites its own
partitions, so a restart neither loses nor double counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.dealing import deal_in_order
from tillsight.sources.schemas import LINE_IDENTITY, TRX_LINES
from tillsight.sources.sinks import path_exists, replace_partitions

STORE_SCHEMA = T.StructType(list(TRX_LINES.fields) + [
    T.StructField("month", T.DateType()),
    T.StructField("batch", T.LongType()),
])


def line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Till lines arriving as parquet files in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(TRX_LINES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


class LineStore:
    """Distinct lines delivered so far, partitioned by line month and batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def before(self, batch_id: int, months: list | None = None) -> DataFrame | None:
        """Lines of batches before ``batch_id``, optionally only of the given months."""
        store = self.read()
        if store is None:
            return None
        store = store.where(F.col("batch") < batch_id)
        if months is not None:
            known = [d for d in months if d is not None]
            cond = F.col("month").isin(known) if known else F.lit(False)
            if any(d is None for d in months):
                cond = cond | F.col("month").isNull()
            store = store.where(cond)
        return store

    def read_or_empty(self) -> DataFrame:
        store = self.read()
        return store if store is not None else self.spark.createDataFrame([], STORE_SCHEMA)

    def upto(self, batch_id: int) -> DataFrame:
        return self.read_or_empty().where(F.col("batch") <= batch_id)

    def ingest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the lines of ``batch`` not seen before; return them (read back from the store)."""
        lines = batch.withColumn("month", F.trunc(F.to_date("date"), "month"))
        # The months of one batch are bounded by the calendar span of its lines.
        sizes = {r["month"]: r["count"] for r in lines.groupBy("month").count().collect()}
        months = list(sizes)
        dealt = deal_in_order(lines, sum(sizes.values()), "month", "loyalty_account", "transaction_id")
        firsts = dealt.groupBy(*LINE_IDENTITY, "month").agg(F.min("loaded_at").alias("loaded_at"))
        prior = self.before(batch_id, months)
        if prior is not None:
            keys = [firsts[c].eqNullSafe(prior[c]) for c in LINE_IDENTITY]
            firsts = firsts.join(prior.select(*LINE_IDENTITY), keys, "left_anti")
        new = firsts.withColumn("batch", F.lit(batch_id).cast("bigint"))
        replace_partitions(new.select(*[f.name for f in STORE_SCHEMA.fields]), self.path, ["month", "batch"])
        return self.read_or_empty().where(F.col("batch") == batch_id)


def run_stream(spark: SparkSession, source_dir: str, out_dir: str, handlers, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> LineStore:
    """Process every file available in ``source_dir`` and stop.

    Progress lives in ``out_dir/_checkpoint``: a later call with the same
    ``out_dir`` continues after the last committed batch.  Each handler is
    called as ``handler(new_lines, batch_id, store)`` after ingestion.
    """
    store = LineStore(spark, f"{out_dir}/lines")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = store.ingest(df, batch_id)
        for handler in handlers:
            handler(new, batch_id, store)

    query = (line_stream(spark, source_dir, file_glob, max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store
