"""Row-volume measures: daily counts, day-over-day drops, trailing averages,
anomalies, missing days, history conflicts and late arrivals.

Daily counts are partial aggregates (one number per day per task before the
shuffle), so even a day holding a third of all rows costs one small record per
task. Calendars are generated by Spark (``sequence`` + ``explode``), never by
the driver. Per-table windows over the history see one row per recorded day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.sources.tables import resolve_column


def calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "load_date") -> DataFrame:
    """One row per calendar day of ``[start, end]``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def daily_counts(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Rows per non-NULL load date, repeats included."""
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def drop_fraction(yesterday: Column, today: Column) -> Column:
    """(yesterday - today) / yesterday, or 0 when yesterday is 0."""
    return F.when(yesterday > 0, (yesterday - today).cast("double") / yesterday.cast("double")).otherwise(F.lit(0.0))


def volume_drop(df: DataFrame, start: dt.date, end: dt.date, date_col: str = "load_date") -> DataFrame:
    """For each calendar day of the span: today's and yesterday's counts and the drop."""
    spark = df.sparkSession
    counts = daily_counts(df, date_col)
    today = counts.select(F.col("load_date"), F.col("record_count").alias("_today"))
    before = counts.select(F.date_add("load_date", 1).alias("load_date"), F.col("record_count").alias("_yesterday"))
    days = calendar(spark, start, end)
    joined = days.join(today, on="load_date", how="left").join(before, on="load_date", how="left")
    t = F.coalesce(F.col("_today"), F.lit(0)).cast("bigint")
    y = F.coalesce(F.col("_yesterday"), F.lit(0)).cast("bigint")
    return joined.select("load_date", t.alias("today_count"), y.alias("yesterday_count"), drop_fraction(y, t).alias("volume_drop"))


def volume_fluctuation(df: DataFrame, table_name: str, as_of: dt.date, window_rows: int = 7, date_col: str = "load_date") -> DataFrame:
    """One row: today's and yesterday's counts, the drop and the mean of the
    latest ``window_rows`` days with rows on or before ``as_of``.

    The latest days come from a take-ordered limit over the day counts (one
    row per loaded day); both parts are tagged and merged by one aggregate.
    """
    counts = daily_counts(df, date_col).filter(F.col("load_date") <= F.lit(as_of))
    yesterday_date = as_of - dt.timedelta(days=1)
    latest = counts.orderBy(F.desc("load_date")).limit(window_rows).select(
        F.lit(None).cast("date").alias("load_date"), F.lit(None).cast("bigint").alias("record_count"),
        F.col("record_count").alias("_recent"),
    )
    tagged = counts.select("load_date", "record_count", F.lit(None).cast("bigint").alias("_recent")).unionByName(latest)
    summary = tagged.agg(
        F.coalesce(F.sum(F.when(F.col("load_date") == F.lit(as_of), F.col("record_count"))), F.lit(0)).cast("bigint").alias("today_count"),
        F.coalesce(F.sum(F.when(F.col("load_date") == F.lit(yesterday_date), F.col("record_count"))), F.lit(0)).cast("bigint").alias("yesterday_count"),
        F.avg("_recent").alias("trailing_average"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.lit(as_of).alias("as_of"),
        "today_count",
        "yesterday_count",
        drop_fraction(F.col("yesterday_count"), F.col("today_count")).alias("volume_drop"),
        "trailing_average",
    )


def _recent(history: DataFrame, as_of: dt.date, rows: int) -> DataFrame:
    w = Window.partitionBy("table_name").orderBy(F.desc("load_date"), F.desc_nulls_last("record_count"))
    return (
        history.filter(F.col("load_date") <= F.lit(as_of))
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= rows)
    )


def recent_history(history: DataFrame, as_of: dt.date, rows: int = 7) -> DataFrame:
    """The latest ``rows`` recorded counts of each table on or before ``as_of``."""
    return _recent(history, as_of, rows).select(
        "table_name", F.col("position").cast("bigint"), "load_date", "record_count"
    )


def trailing_average(history: DataFrame, as_of: dt.date, rows: int = 7) -> DataFrame:
    """Mean of the non-NULL counts among each table's latest ``rows`` records."""
    return _recent(history, as_of, rows).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_used"), F.avg("record_count").alias("trailing_average")
    )


def daily_volume_counts(df: DataFrame, date_col: str = "load_date", id_col: str = "record_id", arrival_col: str = "loaded_at") -> DataFrame:
    """Per load date (NULL included): rows, distinct records and on-time rows."""
    on_time = F.to_date(F.col(arrival_col)) == F.col(date_col)
    return df.groupBy(F.col(date_col).alias("load_date")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct(id_col).alias("distinct_records"),
        F.count_if(on_time).alias("on_time"),
    )


def anomaly_days(history: DataFrame, ratio: float = 0.5, window_rows: int = 7) -> DataFrame:
    """Days whose count falls below ``ratio`` times the mean of the table's
    ``window_rows`` preceding recorded days (one count per table-day: the largest)."""
    per_day = (
        history.groupBy("table_name", "load_date")
        .agg(F.max("record_count").alias("record_count"))
        .filter(F.col("record_count").isNotNull())
    )
    w = Window.partitionBy("table_name").orderBy("load_date").rowsBetween(-window_rows, -1)
    scored = per_day.withColumn("baseline", F.avg("record_count").over(w))
    return (
        scored.filter(F.col("baseline").isNotNull() & (F.col("record_count") < F.lit(ratio) * F.col("baseline")))
        .select("table_name", "load_date", "record_count", "baseline", (F.col("record_count") / F.col("baseline")).alias("ratio"))
    )


def missing_days(df: DataFrame, start: dt.date, end: dt.date, date_col: str = "load_date") -> DataFrame:
    """Calendar days of the span on which no row carries that load date."""
    loaded = df.select(F.col(date_col).alias("load_date")).filter(F.col("load_date").isNotNull()).distinct()
    return calendar(df.sparkSession, start, end).join(loaded, on="load_date", how="left_anti")


def history_conflicts(history: DataFrame) -> DataFrame:
    """Table-days recorded more than once, and whether their counts disagree."""
    return (
        history.groupBy("table_name", "load_date")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("record_count").alias("distinct_counts"))
        .filter(F.col("copies") >= 2)
        .withColumn("conflicting", F.col("distinct_counts") > 1)
    )


def late_arrival_profile(df: DataFrame, date_col: str = "load_date", arrival_col: str = "loaded_at") -> DataFrame:
    """Per load date: rows, rows arrived after the day ended, and the largest delay in days."""
    next_midnight = F.date_add(F.col(date_col), 1).cast("timestamp_ntz")
    delay = F.greatest(F.datediff(F.to_date(F.col(arrival_col)), F.col(date_col)), F.lit(0))
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(arrival_col) >= next_midnight).alias("late_rows"),
            F.coalesce(F.max(delay), F.lit(0)).cast("bigint").alias("max_days_late"),
        )
    )


def upsert_counts(history: DataFrame, counts: DataFrame, table_name: str) -> DataFrame:
    """Replace a table's recorded counts for the dates in ``counts`` and add new dates.

    Rows of other tables, and of this table on other dates, are kept as they
    are (repeats and NULL counts included). Applying the same counts again
    gives the same history.
    """
    mine = F.upper(F.col("table_name")) == F.lit(table_name.upper())
    dates = counts.select("load_date").distinct()
    kept_mine = history.filter(mine).join(dates, on="load_date", how="left_anti")
    others = history.filter(~mine | F.col("table_name").isNull())
    fresh = counts.select(F.lit(table_name).alias("table_name"), "load_date", F.col("record_count").cast("bigint"))
    return others.unionByName(kept_mine.select("table_name", "load_date", "record_count")).unionByName(fresh)


def freshness(frames: dict[str, DataFrame | None], as_of: dt.date, date_col: str = "load_date", arrival_col: str = "loaded_at") -> DataFrame | None:
    """Per table: whether it exists, its latest load date and arrival, and how
    many days the latest load date lies before ``as_of``. All tables are
    aggregated in one job (a union of one-row aggregates)."""
    parts = []
    for name, df in frames.items():
        if df is None:
            continue
        load = resolve_column(df, date_col)
        arrival = resolve_column(df, arrival_col)
        parts.append(
            df.agg(
                (F.max(load) if load else F.lit(None)).cast("date").alias("latest_load_date"),
                (F.max(arrival) if arrival else F.lit(None)).cast("timestamp_ntz").alias("latest_loaded_at"),
            ).select(F.lit(name).alias("table_name"), F.lit(True).alias("table_exists"), "latest_load_date", "latest_loaded_at")
        )
    if not parts:
        return None
    found = reduce(lambda a, b: a.unionByName(b), parts)
    return found.withColumn("days_behind", F.datediff(F.lit(as_of), F.col("latest_load_date")).cast("bigint"))
