"""Lasting shifts in a table's daily volume, by dynamic programming over its dates."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_STRETCH = 7
STRETCH_COST = 1.0


def spreads_from(values: np.ndarray) -> np.ndarray:
    """For each prefix of ``values``: the sum of absolute differences from its median."""
    low: list[float] = []
    high: list[float] = []
    below = above = 0.0
    out = np.zeros(len(values) + 1)
    for n, value in enumerate(map(float, values), 1):
        moved = -heapq.heappushpop(low, -value)
        below, above = below + value - moved, above + moved
        heapq.heappush(high, moved)
        if len(high) > len(low):
            moved = heapq.heappop(high)
            heapq.heappush(low, -moved)
            below, above = below + moved, above - moved
        out[n] = above - below + (-low[0] if n % 2 else 0.0)
    return out


def cut_points(values: np.ndarray, shortest: int = SHORTEST_STRETCH, price: float = STRETCH_COST) -> list[int]:
    """Where the cheapest cut into stretches begins each one. Short series are one stretch."""
    size = len(values)
    if size < 2 * shortest:
        return [0]
    best, start = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    best[0] = 0.0
    for first in range(size - shortest + 1):
        if np.isfinite(best[first]):
            cost = best[first] + price + spreads_from(values[first:])[shortest:]
            ends = np.arange(first + shortest, size + 1)
            better = cost < best[ends]
            best[ends[better]], start[ends[better]] = cost[better], first
    cuts = [int(start[size])]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[::-1]


def level_shifts(history: DataFrame) -> DataFrame:
    """Stretches of days on which each table's record count keeps one level.

    ``history`` has ``table_name``, ``load_date`` and ``record_count``. NULL and negative
    counts are left out; of several counts of a day the largest holds. A stretch has seven
    dates or more, and the cut minimises the distance of ``ln(1 + count)`` from each
    stretch's median plus 1 per stretch. A group holds one row per date of one table.
    """
    days = history.filter("record_count >= 0 AND load_date IS NOT NULL").groupBy("table_name", "load_date")
    days = days.agg(F.max("record_count").alias("record_count"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("load_date")
        counts, dates = rows["record_count"].to_numpy(), rows["load_date"].to_numpy()
        starts = cut_points(np.log1p(counts))
        ends = [*starts[1:], len(rows)]
        medians = [float(np.median(counts[a:b])) for a, b in zip(starts, ends)]
        changes = [None, *(b / a - 1 if a else None for a, b in zip(medians, medians[1:]))]
        return pd.DataFrame({
            "table_name": rows["table_name"].iloc[0],
            "first_day": dates[starts],
            "last_day": dates[[end - 1 for end in ends]],
            "days": np.subtract(ends, starts),
            "median_count": medians,
            "change": pd.Series(changes, dtype="Float64"),
        })

    schema = "table_name string, first_day date, last_day date, days long, median_count double, change double"
    return days.groupBy("table_name").applyInPandas(cut, schema)
