"""Join helpers for lookup tables of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it is proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the side is
    returned unhinted and Spark plans a shuffle join (or, with adaptive
    execution, a broadcast if the runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df``.

    ``one_row`` must come from an ungrouped ``agg`` and so holds exactly one
    row; it is broadcast and joined on a constant key.
    """
    key = "__one_row_key"
    return (df.withColumn(key, F.lit(1))
              .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
              .drop(key))
