"""Threshold verdicts and small JSON helpers, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def failure_fraction(failed: Column, total: Column) -> Column:
    """failed / total as an unrounded fraction; 0 when total is 0."""
    return F.when(total > 0, failed.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def verdict_columns(total: Column, failed: Column, threshold: Column) -> dict[str, Column]:
    """passed, fraction, breach flag and status; the breach is strict (equal passes)."""
    thr = F.coalesce(threshold.cast("double"), F.lit(0.0))
    ratio = failure_fraction(failed, total)
    breached = ratio > thr
    return {
        "passed_record_count": (total - failed).cast("bigint").alias("passed_record_count"),
        "failure_percentage": ratio.alias("failure_percentage"),
        "is_threshold_breached": breached.alias("is_threshold_breached"),
        "rule_status": F.when(breached, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("rule_status"),
    }


def quoted(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_json(columns: list[str]) -> Column:
    """A row as a JSON object text, NULL fields kept."""
    return F.to_json(F.struct(*[quoted(c) for c in columns]), {"ignoreNullFields": "false"})
