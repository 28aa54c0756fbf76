"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.workspace import Workspace

CELLS = 4096


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, work: Workspace, cells: int = CELLS) -> DataFrame:
    """Add ``name``: row numbers from 0 without gaps within ``groups``.

    The rows of a group are dealt to ``cells`` by a hash of ``order``; each cell
    starts where the sizes of the cells before it end.  Sorting thus never
    brings a whole group into one task.  Equal inputs get equal numbers.
    """
    dealt = df.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(*groups).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"__{g}") for g in groups] + [F.col(g).isNull().alias(f"__no_{g}") for g in groups]
    sizes = dealt.groupBy(*groups, "__cell").agg(F.count("*").alias("__size"))
    starts = work.keep(sizes.select(*keys, F.col("__cell"), F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start")), f"{name}-starts")
    joined = dealt.select("*", *keys).join(starts, [*(f"__{g}" for g in groups), *(f"__no_{g}" for g in groups), "__cell"])
    place = Window.partitionBy(*(f"__{g}" for g in groups), *(f"__no_{g}" for g in groups), "__cell").orderBy(*order)
    return joined.withColumn(name, F.col("__start") + F.row_number().over(place) - 1).select(*df.columns, name)
