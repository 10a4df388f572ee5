"""How the mix of values in categorical columns changes from load day to load day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stacked_values(columns: Sequence[str], name: str = "column_name", value: str = "value"):
    """One row per column: its name and its value as text."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]))


def share_drift(df: DataFrame, columns: Sequence[str], date_col: str, as_of: dt.date, days: int = 7) -> DataFrame:
    """Per column and load day: half the summed difference between the day's value
    shares and those of the ``days`` load days before it, taken together.

    Rows are counted once per day and value. Each count then joins its own day
    and, as baseline, the next ``days`` load days, so no day is read twice.
    NULL is a value of its own; the first load day has no baseline and no row.
    """
    counts = (
        df.filter(F.col(date_col) <= F.lit(as_of))
        .select(F.col(date_col).alias("load_date"), stacked_values(columns))
        .groupBy("column_name", "load_date", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dates = (
        df.filter(F.col(date_col) <= F.lit(as_of)).select(F.col(date_col).alias("load_date")).distinct()
        .withColumn("day", F.row_number().over(Window.orderBy("load_date")))  # one row per calendar day
    )
    spread = counts.join(dates, on="load_date").select(
        "column_name", "value", "n", F.posexplode(F.sequence(F.col("day"), F.col("day") + days)).alias("age", "day")
    )
    own, before = F.when(F.col("age") == 0, F.col("n")), F.when(F.col("age") > 0, F.col("n"))
    per_value = spread.groupBy("column_name", "day", "value").agg(
        F.coalesce(F.sum(own), F.lit(0)).alias("own"), F.coalesce(F.sum(before), F.lit(0)).alias("before")
    )
    totals = per_value.groupBy("column_name", "day").agg(F.sum("own").alias("rows"), F.sum("before").alias("baseline_rows"))
    totals = totals.filter((F.col("rows") > 0) & (F.col("baseline_rows") > 0))
    gap = F.abs(F.col("own") / F.col("rows") - F.col("before") / F.col("baseline_rows"))
    return (
        per_value.join(totals, on=["column_name", "day"])
        .groupBy("column_name", "day", "rows", "baseline_rows")
        .agg((F.sum(gap) / 2).alias("distance"))
        .join(dates, on="day")
        .select("column_name", "load_date", "rows", "baseline_rows", "distance")
    )
