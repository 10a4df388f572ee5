"""Analytics over the result log of audit records.

A rule's identity is (database, schema, table, column, rule id, rule
expression), compared exactly with NULL equal to NULL; a run day is the date of
``start_time``. Reruns on one day are resolved to the latest record by
``max(struct(start_time, end_time, query_id, ...))``: a plain aggregate, so it
is computed partially before the shuffle and a table holding a large share of
the log (a hot key) never lands whole in one task. Per-identity windows only
ever see one row per run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verity.schemas import RESULT_COLUMNS, RULE_IDENTITY

LATEST_ORDER = ["start_time", "end_time", "query_id"]


def run_day() -> F.Column:
    return F.to_date(F.col("start_time"))


def _latest(log: DataFrame, group: list) -> DataFrame:
    rest = [c for c in RESULT_COLUMNS if c not in LATEST_ORDER]
    ranked = F.struct(*[F.col(c) for c in LATEST_ORDER + rest])
    return log.groupBy(*group).agg(F.max(ranked).alias("_latest"))


def dedup_by_day(log: DataFrame) -> DataFrame:
    """One record per rule identity and run day: the latest one, all columns unchanged."""
    latest = _latest(log.withColumn("_run_day", run_day()), [*RULE_IDENTITY, "_run_day"])
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in RESULT_COLUMNS])


def daily_status(log: DataFrame) -> DataFrame:
    """Deduplicated log reduced to identity, run day, status and failure fraction."""
    return dedup_by_day(log).select(
        *RULE_IDENTITY,
        run_day().alias("run_day"),
        "rule_status",
        "failure_percentage",
        "severity",
    )


def latest_rule_status(log: DataFrame) -> DataFrame:
    """Per rule identity, its most recent record's status, fraction, total and start."""
    latest = _latest(log, RULE_IDENTITY)
    return latest.select(
        *RULE_IDENTITY,
        F.col("_latest.rule_status").alias("rule_status"),
        F.col("_latest.failure_percentage").alias("failure_percentage"),
        F.col("_latest.total_record_count").alias("total_record_count"),
        F.col("_latest.start_time").alias("start_time"),
    )


def _by_identity() -> Window:
    return Window.partitionBy(*RULE_IDENTITY).orderBy("run_day")


def breach_streaks(log: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days on which a rule's day record is FAIL."""
    fails = daily_status(log).filter(F.col("rule_status") == "FAIL")
    island = F.date_sub(F.col("run_day"), F.row_number().over(_by_identity()).cast("int"))
    return (
        fails.withColumn("_island", island)
        .groupBy(*RULE_IDENTITY, "_island")
        .agg(
            F.min("run_day").alias("first_day"),
            F.max("run_day").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
        )
        .drop("_island")
    )


def status_flips(log: DataFrame) -> DataFrame:
    """Per rule: run days and how often the status changed from one run day to the next."""
    days = daily_status(log).withColumn("_prev", F.lag("rule_status").over(_by_identity()))
    return days.groupBy(*RULE_IDENTITY).agg(
        F.count(F.lit(1)).alias("run_days"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("rule_status"))).alias("flips"),
    )


def failure_trend(log: DataFrame, window_days: int = 7) -> DataFrame:
    """Per rule and run day: the day's failure fraction and its mean over the
    rule's latest ``window_days`` run days up to that day."""
    w = _by_identity().rowsBetween(-(window_days - 1), Window.currentRow)
    return daily_status(log).select(
        *RULE_IDENTITY,
        "run_day",
        "failure_percentage",
        F.avg("failure_percentage").over(w).alias("trailing_mean"),
    )


def _status_counts() -> list:
    return [
        F.count_if(F.col("rule_status") == "PASS").alias("passed"),
        F.count_if(F.col("rule_status") == "FAIL").alias("failed"),
        F.count_if(F.col("rule_status") == "ERROR").alias("errored"),
    ]


def severity_summary(log: DataFrame) -> DataFrame:
    """Per run day and normalized severity: passed, failed and errored rules."""
    return (
        daily_status(log)
        .withColumn("severity", F.upper(F.trim(F.col("severity"))))
        .groupBy("run_day", "severity")
        .agg(*_status_counts())
    )


def table_health_daily(log: DataFrame) -> DataFrame:
    """Per table and run day: rules scored, rules passed and the pass share."""
    return (
        daily_status(log)
        .groupBy("database_name", "schema_name", "table_name", "run_day")
        .agg(F.count(F.lit(1)).alias("rules"), F.count_if(F.col("rule_status") == "PASS").alias("passed"))
        .withColumn("pass_share", F.col("passed") / F.col("rules"))
    )


def error_summary(log: DataFrame) -> DataFrame:
    """ERROR records grouped by table and message, with first and last occurrence."""
    return (
        log.filter(F.col("rule_status") == "ERROR")
        .groupBy("table_name", "error_message")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Per run day and execution mode: records by status and total run time."""
    return (
        log.withColumn("run_day", run_day())
        .groupBy("run_day", "execution_mode")
        .agg(
            F.count(F.lit(1)).alias("records"),
            *_status_counts(),
            F.sum("execution_duration_sec").alias("duration"),
        )
    )


def failure_drift(log: DataFrame, window_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Run days whose failure fraction departs from the mean of the rule's
    previous ``window_days`` run days by more than ``sigmas`` sample standard
    deviations (a spread of zero flags any change)."""
    w = _by_identity().rowsBetween(-window_days, -1)
    scored = (
        daily_status(log)
        .filter(F.col("failure_percentage").isNotNull())
        .withColumn("baseline_mean", F.avg("failure_percentage").over(w))
        .withColumn("baseline_std", F.stddev_samp("failure_percentage").over(w))
        .withColumn("_prior", F.count("failure_percentage").over(w))
    )
    gap = F.abs(F.col("failure_percentage") - F.col("baseline_mean"))
    drifted = (F.col("_prior") >= 2) & (
        (F.coalesce(F.col("baseline_std"), F.lit(0.0)) == 0) & (gap > 0)
        | (gap > F.lit(sigmas) * F.col("baseline_std"))
    )
    return scored.filter(drifted).select(
        *RULE_IDENTITY, "run_day", "failure_percentage", "baseline_mean", "baseline_std"
    )
