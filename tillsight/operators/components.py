"""Connected components of a link table, as DataFrame jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``; a component is named by its smallest id.

    ``keep(df, name)`` writes a table and returns it as read back.

    Union-find by rounds: every root hooks onto its smallest neighbour, hooks
    are followed to their end, and the links are redrawn between the roots
    left.  Each round leaves at most half of the roots that still have links,
    so the number of rounds grows with the logarithm of a component's size.
    Every join reads written tables, which lets Spark split a root with many
    links over tasks.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    live = keep(both.filter("a != b").distinct(), "links-0")
    found = keep(live.groupBy(F.col("a").alias("id")).agg(F.min("a").alias("root")), "roots-0")
    turn = 0
    while not live.isEmpty():
        turn += 1
        hooks = live.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("root"))
        hooks = keep(hooks, f"hooks-{turn}-0")
        jump, moving = 0, True
        while moving:
            jump += 1
            ends = hooks.select(F.col("id").alias("root"), F.col("root").alias("next"))
            followed = hooks.join(ends, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
            followed = keep(followed, f"hooks-{turn}-{jump}")
            hooks, moving = followed.select("id", "root"), not followed.filter("moved").isEmpty()
        lifted = found.join(hooks.select(F.col("id").alias("root"), F.col("root").alias("to")), "root", "left")
        found = keep(lifted.select("id", F.coalesce("to", "root").alias("root")), f"roots-{turn}")
        root_of = lambda end: hooks.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
        redrawn = live.join(root_of("a"), "a").join(root_of("b"), "b").filter("root_a != root_b")
        live = keep(redrawn.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), f"links-{turn}")
    return found.select("id", F.col("root").alias("component"))
