"""Intermediate tables of one run in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import new_run_dir


class Workspace:
    """A fresh folder for one run.

    ``keep`` writes a DataFrame and continues from the written table, which
    cuts the lineage: a lost executor costs a re-read.  ``drop`` deletes a
    table that this run wrote and no longer reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def keep(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        df.write.parquet(f"{self.path}/{name}", compression=compression)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
