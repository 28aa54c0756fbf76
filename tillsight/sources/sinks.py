"""Writing result tables.

Every table a job keeps goes through these helpers.  Results are written as
parquet; ``replace_partitions`` rewrites only the partitions present in the
new rows, which is how reruns of one month or one run stamp stay idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it contains."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and continue from the written table.

    This cuts the lineage: later steps start from the files, so a lost
    executor costs a re-read instead of a recomputation of everything before.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and the path as that file system knows it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = hadoop_path(spark, path)
    return bool(files.exists(located))


def is_folder(spark: SparkSession, path: str) -> bool:
    files, located = hadoop_path(spark, path)
    return bool(files.exists(located) and files.getFileStatus(located).isDirectory())


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path``, which appears only when it is complete.

    The rows go to a staging folder beside it first.  If a row cannot be
    computed, the staging folder is removed and ``path`` stays absent.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"'{path}' exists already")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    files, staged = hadoop_path(spark, staging)
    try:
        df.write.parquet(staging)
        if not files.rename(staged, hadoop_path(spark, path)[1]):
            raise OSError(f"could not publish '{path}'")
    except Exception:
        files.delete(staged, True)
        raise
    return spark.read.schema(df.schema).parquet(path)


def written_keys(spark: SparkSession, path: str, key: str) -> list[str]:
    """Sorted values of the complete ``key=value`` folders below ``path``."""
    files, root = hadoop_path(spark, path)
    if not files.exists(root):
        return []
    folders = [status.getPath() for status in files.listStatus(root)]
    return sorted(folder.getName().split("=", 1)[1] for folder in folders
                  if folder.getName().startswith(f"{key}=") and files.exists(folder.suffix("/_SUCCESS")))
