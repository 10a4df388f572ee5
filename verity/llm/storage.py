"""Joins with stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stored tables of at most this many narrow rows are sent to every executor.
BROADCAST_ROWS = 500_000


def with_table(rows: DataFrame, table: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join a stored, narrow table: sent to every executor if small, else by moving both sides."""
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, on, how)
