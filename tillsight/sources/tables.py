"""Reading and checking the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight.sources.schemas import REQUIRED_COLUMNS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared types.

    The columns are those of the file itself, so a required one that is missing
    is an error and never reads as NULL.  A master whose home branch is called
    ``branch_no`` is read like one that calls it ``brand``; other columns that a
    file lacks are NULL.
    """
    path = table_path(data_dir, name)
    found = spark.read.parquet(path).columns
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in found]
    if missing:
        raise ValueError(f"'{name}' lacks required columns {missing}")
    declared = SCHEMAS[name]
    if name == "states" and "brand" not in found and "branch_no" in found:
        renamed = T.StructType([T.StructField("branch_no", f.dataType) if f.name == "brand" else f for f in declared])
        return spark.read.schema(renamed).parquet(path).withColumnRenamed("branch_no", "brand")
    return spark.read.schema(declared).parquet(path)


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an optional table, or ``None`` when it does not exist."""
    try:
        return read_table(spark, data_dir, name)
    except Exception as exc:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


@dataclass(frozen=True)
class Inputs:
    """The tables of one run.  ``loyalty``, ``branches`` and ``first_names`` are optional."""

    states: DataFrame | None
    trx_lines: DataFrame | None
    loyalty: DataFrame | None = None
    branches: DataFrame | None = None
    first_names: DataFrame | None = None


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        states=read_optional(spark, data_dir, "states"),
        trx_lines=read_optional(spark, data_dir, "trx_lines"),
        loyalty=read_optional(spark, data_dir, "loyalty"),
        branches=read_optional(spark, data_dir, "branches"),
        first_names=read_optional(spark, data_dir, "first_names"),
    )


def _missing_columns(df: DataFrame, name: str) -> list[str]:
    return [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]


def validate_inputs(inputs: Inputs) -> Inputs:
    """Fail early on unusable inputs.

    ``states`` and ``trx_lines`` must exist, carry their required columns and
    hold at least one row (each probe reads at most one row).  Optional tables
    are only checked for their columns: an empty one gives the same result as
    an absent one, so it needs no probe.
    """
    for name in ("states", "trx_lines"):
        df = getattr(inputs, name)
        if df is None:
            raise ValueError(f"'{name}' is required")
        missing = _missing_columns(df, name)
        if missing:
            raise ValueError(f"'{name}' lacks required columns {missing}")
        if df.isEmpty():
            raise ValueError(f"'{name}' must not be empty")
    optional = {}
    for name in ("loyalty", "branches", "first_names"):
        df = getattr(inputs, name)
        if df is not None:
            missing = _missing_columns(df, name)
            if missing:
                raise ValueError(f"'{name}' lacks required columns {missing}")
        optional[name] = df
    return Inputs(states=inputs.states, trx_lines=inputs.trx_lines, **optional)
