"""Exact medians of columns of any size by distributed selection.

Spark's ``median`` keeps every distinct value in one buffer.  Here each pass
sends back only a few numbers per column: a sketch gives two values close to
the middle, and exact counts tell on which side of them the median lies.  What
is left shrinks by a factor of about a thousand per pass, until its few
distinct values can be looked through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values left that a last pass may look through, and the sketch's accuracy.
SEARCHED_VALUES = 10_000
ACCURACY = 10_000


def _value_at(values: DataFrame, rank: int, low: float, high: float, below: int, inside: int, searched: int) -> float:
    """The value of ``rank`` (from 0) in column ``x``, known to be one of the ``inside`` values from ``low`` to ``high``."""
    while inside > searched and low < high:
        left = values.where(F.col("x").between(low, high))
        share, step = (rank - below) / inside, 2 / ACCURACY
        a, b = left.agg(F.percentile_approx("x", [max(share - step, 0.0), min(share + step, 1.0)], ACCURACY)).first()[0]
        x = F.col("x")
        zones = [x < a, x == a, (x > a) & (x < b), x == b, x > b]
        found = left.agg(*[F.struct(F.count_if(zone), F.min(F.when(zone, x)), F.max(F.when(zone, x))) for zone in zones]).first()
        for inside, low, high in found:
            if rank < below + inside:
                break
            below += inside
    if low == high:
        return low
    counts = values.where(F.col("x").between(low, high)).groupBy("x").count().collect()
    for row in sorted(counts):
        below += row["count"]
        if rank < below:
            break
    return row.x


def exact_medians(df: DataFrame, columns: Sequence[str], searched: int = SEARCHED_VALUES) -> dict[str, float | None]:
    """The median of each numeric column, the mean of the two middle values for even counts; None without values.

    NULL values do not count.
    """
    if not columns:
        return {}
    as_double: dict[str, Column] = {c: F.col(c).cast("double") for c in columns}
    spans = df.agg(*[F.struct(F.count(x), F.min(x), F.max(x)) for x in as_double.values()]).first()
    medians: dict[str, float | None] = {}
    for (name, x), (n, low, high) in zip(as_double.items(), spans):
        if not n:
            medians[name] = None
            continue
        values = df.select(x.alias("x")).where("x is not null")
        middle = _value_at(values, (n - 1) // 2, low, high, 0, n, searched)
        if n % 2 == 0 and low < high:
            after = values.agg(F.count_if(F.col("x") <= middle).alias("upto"), F.min(F.when(F.col("x") > middle, F.col("x"))).alias("next")).first()
            middle = middle if after.upto > n // 2 else (middle + after.next) / 2
        medians[name] = middle
    return medians
