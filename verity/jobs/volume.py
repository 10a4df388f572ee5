"""Volume jobs: day-over-day drops, trailing averages, history upkeep,
anomalies, missing days, late arrivals and silent feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.operators import volume
from verity.schemas import CONFIG_SCHEMA
from verity.sources import config as cfg
from verity.session import scratch_dir
from verity.sources.slices import as_date
from verity.sources.tables import open_catalog
from verity.streaming import silence

SPAN_START = "2024-01-01"
SPAN_END = "2024-03-31"


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_catalog(spark, source_dir).table("item_loads")


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_catalog(spark, source_dir).table("volume_history")


def volume_drop(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per calendar day of the span: the fraction by which the item-load count fell."""
    return volume.volume_drop(_items(spark, source_dir), as_date(start), as_date(end))


def volume_fluctuation_check(spark: SparkSession, source_dir: str, as_of: str = "2024-03-15") -> DataFrame:
    """Day-over-day drop at ``as_of`` and the mean of the latest seven daily counts."""
    return volume.volume_fluctuation(_items(spark, source_dir), "ITEM_LOADS", as_date(as_of))


def volume_trailing_average(spark: SparkSession, source_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """Mean of each table's latest seven recorded counts up to ``as_of``."""
    return volume.trailing_average(_history(spark, source_dir), as_date(as_of))


def volume_recent_history(spark: SparkSession, source_dir: str, as_of: str = SPAN_END) -> DataFrame:
    """Each table's latest seven recorded counts up to ``as_of``, numbered."""
    return volume.recent_history(_history(spark, source_dir), as_date(as_of))


def daily_volume_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-load rows, distinct records and on-time rows per load date."""
    return volume.daily_volume_counts(_items(spark, source_dir))


def volume_anomaly_days(spark: SparkSession, source_dir: str, r: float = 0.5) -> DataFrame:
    """Days whose count falls below ``r`` times the mean of the seven preceding recorded days."""
    return volume.anomaly_days(_history(spark, source_dir), r)


def missing_load_days(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Calendar days of the span without item loads."""
    return volume.missing_days(_items(spark, source_dir), as_date(start), as_date(end))


def volume_history_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table-days recorded more than once and whether their counts disagree."""
    return volume.history_conflicts(_history(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: late rows and the largest delay in days."""
    return volume.late_arrival_profile(_items(spark, source_dir))


def volume_history_upsert(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the item loads' daily counts into the volume history.

    The merged history is written as a new table version at ``out_path`` (which
    must not exist yet; a fresh folder under the checkpoint directory by
    default) and read back.
    """
    counts = volume.daily_counts(_items(spark, source_dir))
    merged = volume.upsert_counts(_history(spark, source_dir), counts, "ITEM_LOADS")
    out_path = out_path or scratch_dir(spark, "volume_history")
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select("table_name", "load_date", F.col("record_count").cast("bigint"))


def feed_silence_alarm(
    spark: SparkSession,
    source_dir: str,
    limit: dt.timedelta = dt.timedelta(hours=48),
    as_of: str = SPAN_END,
    state_path: str | None = None,
) -> DataFrame:
    """Storerooms whose stock movements stayed away for longer than ``limit``, from a stream of the table.

    A later run with the same ``state_path``, ``limit`` and ``as_of`` reads only files that are new.
    """
    folder = source_dir.rstrip("/")
    until = dt.datetime.combine(as_date(as_of), dt.time()) + dt.timedelta(days=1)
    state_path = state_path or scratch_dir(spark, "silence")
    schema = spark.read.parquet(f"{folder}/stock_moves.parquet").schema
    source = f"{folder}/{{stock_moves.parquet}}"  # a stream takes one file only as a pattern
    silence.start(spark, source, schema, f"{state_path}/state", f"{state_path}/alarms", limit, until).awaitTermination()
    return silence.alarms(spark, f"{state_path}/alarms", until, limit).withColumnRenamed("feed", "storeroom")


# Expected-result SQL (DuckDB dialect) stating what each job returns.
DAILY_COUNTS_CTE = """
WITH counts AS (SELECT load_date, count(*) AS n FROM item_loads WHERE load_date IS NOT NULL GROUP BY load_date)
"""
VOLUME_DROP_SQL = DAILY_COUNTS_CTE + """
, days AS (SELECT CAST(d AS DATE) AS load_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT days.load_date, coalesce(t.n, 0) AS today_count, coalesce(y.n, 0) AS yesterday_count,
       CASE WHEN coalesce(y.n, 0) > 0 THEN (y.n - coalesce(t.n, 0)) / y.n ELSE 0.0 END AS volume_drop
FROM days LEFT JOIN counts t ON t.load_date = days.load_date
LEFT JOIN counts y ON y.load_date = days.load_date - INTERVAL 1 DAY
"""
VOLUME_FLUCTUATION_CHECK_SQL = DAILY_COUNTS_CTE + """
, t AS (SELECT coalesce(sum(n) FILTER (WHERE load_date = DATE '2024-03-15'), 0) AS today,
               coalesce(sum(n) FILTER (WHERE load_date = DATE '2024-03-14'), 0) AS yesterday FROM counts),
  r AS (SELECT avg(n) AS trail FROM (SELECT n FROM counts WHERE load_date <= DATE '2024-03-15'
                                       ORDER BY load_date DESC LIMIT 7))
SELECT 'ITEM_LOADS' AS table_name, DATE '2024-03-15' AS as_of, today AS today_count, yesterday AS yesterday_count,
       CASE WHEN yesterday > 0 THEN (yesterday - today) / yesterday ELSE 0.0 END AS volume_drop,
       trail AS trailing_average
FROM t, r
"""
RECENT_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY load_date DESC, record_count DESC NULLS LAST) AS position
  FROM volume_history WHERE load_date <= DATE '2024-03-31')
"""
VOLUME_RECENT_HISTORY_SQL = RECENT_CTE + """
SELECT table_name, position, load_date, record_count FROM ranked WHERE position <= 7
"""
VOLUME_TRAILING_AVERAGE_SQL = RECENT_CTE + """
SELECT table_name, count(*) AS rows_used, avg(record_count) AS trailing_average FROM ranked
WHERE position <= 7 GROUP BY table_name
"""
DAILY_VOLUME_COUNTS_SQL = """
SELECT load_date, count(*) AS record_count, count(DISTINCT record_id) AS distinct_records,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) = load_date) AS on_time
FROM item_loads GROUP BY load_date
"""
VOLUME_ANOMALY_DAYS_SQL = """
WITH per_day AS (SELECT table_name, load_date, max(record_count) AS record_count FROM volume_history
                 GROUP BY table_name, load_date HAVING max(record_count) IS NOT NULL),
     scored AS (SELECT *, avg(record_count) OVER (PARTITION BY table_name ORDER BY load_date
                                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
                FROM per_day)
SELECT table_name, load_date, record_count, baseline, record_count / baseline AS ratio FROM scored
WHERE baseline IS NOT NULL AND record_count < 0.5 * baseline
"""
MISSING_LOAD_DAYS_SQL = """
SELECT CAST(d AS DATE) AS load_date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT load_date FROM item_loads WHERE load_date IS NOT NULL)
"""
VOLUME_HISTORY_CONFLICTS_SQL = """
SELECT table_name, load_date, count(*) AS copies, count(DISTINCT record_count) AS distinct_counts,
       count(DISTINCT record_count) > 1 AS conflicting
FROM volume_history GROUP BY table_name, load_date HAVING count(*) >= 2
"""
LATE_ARRIVAL_PROFILE_SQL = """
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(load_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_rows,
       coalesce(max(greatest(date_diff('day', load_date, CAST(loaded_at AS DATE)), 0)), 0) AS max_days_late
FROM item_loads WHERE load_date IS NOT NULL GROUP BY load_date
"""
VOLUME_HISTORY_UPSERT_SQL = """
WITH counts AS (SELECT 'ITEM_LOADS' AS table_name, load_date, count(*) AS record_count
                FROM item_loads WHERE load_date IS NOT NULL GROUP BY load_date)
SELECT h.* FROM volume_history h
WHERE NOT (upper(h.table_name) = 'ITEM_LOADS' AND h.load_date IN (SELECT load_date FROM counts))
UNION ALL SELECT * FROM counts
"""


def table_freshness(spark: SparkSession, source_dir: str, as_of: str = "2024-03-15") -> DataFrame:
    """Per table named by the active rule config: whether it exists, its latest
    load date and arrival time, and how many days its latest load lies before
    ``as_of`` (negative when loads are dated after it)."""
    tables = open_catalog(spark, source_dir)
    config = cfg.active_rules(cfg.conform(tables.table("dq_config"), CONFIG_SCHEMA))
    names = sorted({r[0].upper() for r in config.select("table_name").distinct().collect() if r[0]})
    frames = {name: (tables.table(name) if tables.exists(name) else None) for name in names}
    day = as_date(as_of)
    found = volume.freshness(frames, day)
    missing = [(name, False, None, None, None) for name, df in frames.items() if df is None]
    schema = "table_name string, table_exists boolean, latest_load_date date, latest_loaded_at timestamp_ntz, days_behind bigint"
    absent = spark.createDataFrame(missing, schema)
    return absent if found is None else found.unionByName(absent)


TABLE_FRESHNESS_SQL = """
SELECT 'ITEM_LOADS' AS table_name, true AS table_exists, max(load_date) AS latest_load_date,
       max(loaded_at) AS latest_loaded_at, date_diff('day', max(load_date), DATE '2024-03-15') AS days_behind
FROM item_loads
UNION ALL
SELECT 'SAFETY_SHEETS', true, max(load_date), NULL, date_diff('day', max(load_date), DATE '2024-03-15') FROM safety_sheets
UNION ALL
SELECT 'LEGACY_PARTS', false, NULL, NULL, NULL
"""

FEED_SILENCE_ALARM_SQL = """
WITH times AS (SELECT DISTINCT storeroom, received_at AS t FROM stock_moves
               WHERE storeroom IS NOT NULL AND received_at < TIMESTAMP '2024-04-01'),
gaps AS (SELECT *, lead(t) OVER (PARTITION BY storeroom ORDER BY t) AS following FROM times)
SELECT storeroom, t AS silent_from, following AS silent_until,
       epoch_us(coalesce(following, TIMESTAMP '2024-04-01') - t) / 3600000000 AS silent_hours
FROM gaps WHERE coalesce(following, TIMESTAMP '2024-04-01') - t > INTERVAL 48 HOUR
"""
