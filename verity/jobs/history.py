"""Jobs over the result log (``dq_results``): dedup, latest status, streaks,
flips, trends and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verity.operators import result_log
from verity.sources.tables import open_catalog


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_catalog(spark, source_dir).table("dq_results")


def latest_rule_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent record of every rule in the result log."""
    return result_log.latest_rule_status(_log(spark, source_dir))


def result_log_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per rule and run day: the latest rerun of the day."""
    return result_log.dedup_by_day(_log(spark, source_dir))


def breach_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive failing days per rule."""
    return result_log.breach_streaks(_log(spark, source_dir))


def status_flips(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each rule's daily status changed."""
    return result_log.status_flips(_log(spark, source_dir))


def failure_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily failure fraction per rule with its trailing seven-run-day mean."""
    return result_log.failure_trend(_log(spark, source_dir))


def severity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules passed, failed and errored per run day and severity."""
    return result_log.severity_summary(_log(spark, source_dir))


def table_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of passing rules per table and run day."""
    return result_log.table_health_daily(_log(spark, source_dir))


def error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERROR records grouped by table and message."""
    return result_log.error_summary(_log(spark, source_dir))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, statuses and run time per run day and execution mode."""
    return result_log.run_summary(_log(spark, source_dir))


# Expected-result SQL (DuckDB dialect). A rule's identity is compared with NULL equal
# to NULL (GROUP BY / PARTITION BY semantics); the day's record is the latest
# by start_time, end_time, query_id.
IDENTITY = "database_name, schema_name, table_name, column_name, rule_id, rule_expression"
DEDUP_CTE = f"""
WITH ranked AS (
  SELECT *, CAST(start_time AS DATE) AS run_day,
         row_number() OVER (PARTITION BY {IDENTITY}, CAST(start_time AS DATE)
                            ORDER BY start_time DESC, end_time DESC, query_id DESC NULLS LAST) AS rn
  FROM dq_results),
dedup AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""
RESULT_LOG_DEDUP_SQL = DEDUP_CTE + "SELECT * EXCLUDE (run_day) FROM dedup"
LATEST_RULE_STATUS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {IDENTITY}
                               ORDER BY start_time DESC, end_time DESC, query_id DESC NULLS LAST) AS rn
  FROM dq_results)
SELECT {IDENTITY}, rule_status, failure_percentage, total_record_count, start_time FROM ranked WHERE rn = 1
"""
BREACH_STREAKS_SQL = DEDUP_CTE + f"""
, fails AS (SELECT {IDENTITY}, run_day,
                   run_day - CAST(row_number() OVER (PARTITION BY {IDENTITY} ORDER BY run_day) AS INTEGER) AS island
            FROM dedup WHERE rule_status = 'FAIL')
SELECT {IDENTITY}, min(run_day) AS first_day, max(run_day) AS last_day, count(*) AS days
FROM fails GROUP BY {IDENTITY}, island
"""
STATUS_FLIPS_SQL = DEDUP_CTE + f"""
, seq AS (SELECT {IDENTITY}, rule_status,
                 lag(rule_status) OVER (PARTITION BY {IDENTITY} ORDER BY run_day) AS prev FROM dedup)
SELECT {IDENTITY}, count(*) AS run_days, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> rule_status) AS flips
FROM seq GROUP BY {IDENTITY}
"""
FAILURE_TREND_SQL = DEDUP_CTE + f"""
SELECT {IDENTITY}, run_day, failure_percentage,
       avg(failure_percentage) OVER (PARTITION BY {IDENTITY} ORDER BY run_day
                                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM dedup
"""
SEVERITY_SUMMARY_SQL = DEDUP_CTE + """
SELECT run_day, upper(trim(severity)) AS severity,
       count(*) FILTER (WHERE rule_status = 'PASS') AS passed,
       count(*) FILTER (WHERE rule_status = 'FAIL') AS failed,
       count(*) FILTER (WHERE rule_status = 'ERROR') AS errored
FROM dedup GROUP BY run_day, upper(trim(severity))
"""
TABLE_HEALTH_DAILY_SQL = DEDUP_CTE + """
SELECT database_name, schema_name, table_name, run_day, count(*) AS rules,
       count(*) FILTER (WHERE rule_status = 'PASS') AS passed,
       count(*) FILTER (WHERE rule_status = 'PASS') / count(*) AS pass_share
FROM dedup GROUP BY database_name, schema_name, table_name, run_day
"""
ERROR_SUMMARY_SQL = """
SELECT table_name, error_message, count(*) AS records, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM dq_results WHERE rule_status = 'ERROR' GROUP BY table_name, error_message
"""
RUN_SUMMARY_SQL = """
SELECT CAST(start_time AS DATE) AS run_day, execution_mode, count(*) AS records,
       count(*) FILTER (WHERE rule_status = 'PASS') AS passed,
       count(*) FILTER (WHERE rule_status = 'FAIL') AS failed,
       count(*) FILTER (WHERE rule_status = 'ERROR') AS errored,
       sum(execution_duration_sec) AS duration
FROM dq_results GROUP BY CAST(start_time AS DATE), execution_mode
"""


def failure_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run days whose failure fraction jumps away from the rule's recent runs."""
    return result_log.failure_drift(_log(spark, source_dir))


FAILURE_DRIFT_SQL = DEDUP_CTE + f"""
, scored AS (
  SELECT {IDENTITY}, run_day, failure_percentage,
         avg(failure_percentage) OVER w AS baseline_mean,
         stddev_samp(failure_percentage) OVER w AS baseline_std,
         count(failure_percentage) OVER w AS prior
  FROM dedup WHERE failure_percentage IS NOT NULL
  WINDOW w AS (PARTITION BY {IDENTITY} ORDER BY run_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT {IDENTITY}, run_day, failure_percentage, baseline_mean, baseline_std FROM scored
WHERE prior >= 2 AND ((coalesce(baseline_std, 0) = 0 AND abs(failure_percentage - baseline_mean) > 0)
                      OR abs(failure_percentage - baseline_mean) > 3 * baseline_std)
"""
