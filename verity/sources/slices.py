"""Daily slices and whole-table totals.

A daily slice keeps the rows whose load date equals the run date. The filter is
an equality on the date column, so it reaches the Parquet reader as a pushed
filter and prunes partitions of tables partitioned by load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DATE_COLUMN = "load_date"

#: Load day of rows whose date column holds times; added for grouping and never shown.
RUN_DAY = "_run_day"


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def daily_slice(df: DataFrame, as_of: str | dt.date, date_column: str = DEFAULT_DATE_COLUMN) -> DataFrame:
    """Rows loaded on ``as_of``; NULL dates drop out.

    A DATE column is compared directly; a timestamp is compared by its date.
    """
    day = as_date(as_of)
    field = df.schema[date_column].dataType.typeName()
    column = F.col(date_column)
    if field != "date":
        column = F.to_date(column)
    return df.filter(column == F.lit(day))


def total_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table name and its row count, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("total_record_count")).select(
        F.lit(table_name).alias("table_name"), F.col("total_record_count")
    )
