"""Importing till and master exports: typed, checked and published whole or not at all.

An import first fails on anything it cannot read, and only then does its table
appear: rows are written to a staging folder, which is renamed to the table's
path when the last row is in.  A reader never meets half an import, and a
refused export leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.dates import parse_exact_time
from tillsight.sources.schemas import TRX_LINES
from tillsight.sources.sinks import publish_table

# The combined master, and the columns that every export of it must have.
MASTER = T.StructType([T.StructField("customer_id", T.LongType())] + [
    T.StructField(c, T.StringType()) for c in ("name", "dob", "branch_no", "createdAt", "updatedAt", "email", "phone")])
MASTER_REQUIRED = ("customer_id", "name", "dob", "createdAt")
# Headers under which an export may hold the home branch; the first one present counts.
BRANCH_HEADERS = ("branch_no", "brand")


def _require(path: str, found: Sequence[str], required: Sequence[str]) -> None:
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"export '{path}' lacks required columns {missing}")


def import_till_export(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Read till lines whose ``date`` is text into the table at ``table_path``.

    ``date`` becomes the time as written, to the microsecond, whatever the
    session's time zone; empty text is NULL.  Any other text that is not a real
    date and time stops the import, and no table appears.  Repeated rows stay.
    """
    _require(export_path, spark.read.parquet(export_path).columns, TRX_LINES.names)
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "date" else f.dataType) for f in TRX_LINES])
    lines = spark.read.schema(as_text).parquet(export_path)
    typed = lines.withColumn("date", parse_exact_time(F.col("date")))
    return publish_table(typed.select(*TRX_LINES.names), table_path)


def read_master_export(spark: SparkSession, export_path: str) -> DataFrame:
    """One master export under the headers of the combined master; contact columns it lacks are NULL."""
    export = spark.read.parquet(export_path)
    _require(export_path, export.columns, MASTER_REQUIRED)
    source = {c: c for c in MASTER.names if c in export.columns}
    source["branch_no"] = next((c for c in BRANCH_HEADERS if c in export.columns), None)
    return export.select(*[
        (F.col(source[f.name]) if source.get(f.name) else F.lit(None)).cast(f.dataType).alias(f.name) for f in MASTER])


def import_master_exports(spark: SparkSession, export_paths: Sequence[str], table_path: str) -> DataFrame:
    """Combine master exports with differing headers into the table at ``table_path``.

    Every export's header is checked before a row is written.  The home branch
    may be called ``branch_no`` or ``brand``; ``updatedAt`` and contact columns
    may be absent.  Texts are copied as they are and repeated rows stay.
    """
    if not export_paths:
        raise ValueError("no master exports given")
    master = read_master_export(spark, export_paths[0])
    for path in export_paths[1:]:
        master = master.union(read_master_export(spark, path))
    return publish_table(master, table_path)
