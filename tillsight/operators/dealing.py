"""Dealing large tables to tasks of a fixed size.

Adaptive execution merges shuffle partitions by their compressed size until
there are about as many as cores, so a task's rows, and the memory to sort or
group them, grow with the table.  A number of tasks that follows the rows keeps
them level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def _tasks(df: DataFrame, rows: int) -> int | None:
    """The number of tasks for ``rows`` rows, or None with less than ``ROWS_PER_TASK`` rows for each core."""
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > df.sparkSession.sparkContext.defaultParallelism else None


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, for a table of ``rows`` rows.

    Tables with less than ``ROWS_PER_TASK`` rows for each core are left to adaptive execution.
    """
    tasks = _tasks(df, rows)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def deal_in_order(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys``, so a task that writes by the first key writes few partitions.

    Small tables, as in ``deal``, stay as they are.
    """
    tasks = _tasks(df, rows)
    return df.repartitionByRange(tasks, *keys) if tasks else df
