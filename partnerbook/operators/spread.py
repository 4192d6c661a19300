"""Dealing rows to so many tasks that none has to hold too many, however large the tables are."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks so many rows need."""
    return -(-rows // ROWS_PER_TASK)


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Put the rows of each key together, over ``tasks`` tasks if the session's usual number is too small."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks and tasks > usual else df.repartition(*keys)
