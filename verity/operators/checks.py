"""Single-rule operators: violation rows and a one-row score.

``violations`` filters a table to the rows breaking one check; ``score`` turns
a check (a predicate, or a user function returning one or a DataFrame of
violations) into total, failed, passed, fraction, breach flag and status, all
computed by Spark as a one-row aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.predicates import violation
from verity.functions.verdict import verdict_columns
from verity.rules import Rule
from verity.sources.tables import resolve_column

UserCheck = Callable[[DataFrame], "Column | DataFrame"]


def check_predicate(df: DataFrame, rule_type: str, column: str, as_of: dt.date | None = None, **params) -> Column:
    """Violation predicate of a row check, with the column matched case-insensitively."""
    actual = resolve_column(df, column)
    if actual is None:
        raise ValueError(f"Column {column} not found")
    rule = Rule(
        ordinal=0,
        rule_id=None,
        rule_type=rule_type,
        database_name=None,
        schema_name=None,
        table_name=None,
        column_names=column,
        min_value=params.get("min_value"),
        max_value=params.get("max_value"),
        pattern=params.get("pattern"),
    )
    return violation(rule_type, F.col(actual), rule, as_of)


def violations(df: DataFrame, rule_type: str, column: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Every row of ``df`` breaking the check, values unchanged, repeats kept."""
    return df.filter(check_predicate(df, rule_type, column, as_of, **params))


def score(df: DataFrame, check: Column | UserCheck, threshold: float | None, label: str) -> DataFrame:
    """One-row score of a check on ``df`` against ``threshold`` (NULL counts as 0).

    A ``Column`` or a function returning one is counted inside a single
    aggregate; a function returning a DataFrame counts that DataFrame's rows
    as the violations (a custom rule).
    """
    flagged = check(df) if callable(check) and not isinstance(check, Column) else check
    if isinstance(flagged, DataFrame):
        # Both counts from one aggregate over the union of the two inputs.
        tagged = df.select(F.lit(1).alias("_t"), F.lit(0).alias("_f")).unionByName(
            flagged.select(F.lit(0).alias("_t"), F.lit(1).alias("_f"))
        )
        counts = tagged.agg(
            F.coalesce(F.sum("_t"), F.lit(0)).alias("total_record_count"),
            F.coalesce(F.sum("_f"), F.lit(0)).alias("failed_record_count"),
        )
    else:
        counts = df.agg(
            F.count(F.lit(1)).alias("total_record_count"),
            F.count_if(flagged).alias("failed_record_count"),
        )
    thr = F.lit(0.0 if threshold is None else float(threshold))
    verdict = verdict_columns(F.col("total_record_count"), F.col("failed_record_count"), thr)
    return counts.select(
        F.lit(label).alias("rule_expression"),
        thr.alias("threshold"),
        F.col("total_record_count").cast("bigint"),
        F.col("failed_record_count").cast("bigint"),
        verdict["passed_record_count"],
        verdict["failure_percentage"],
        verdict["rule_status"],
        verdict["is_threshold_breached"],
    )


def scores_at(df: DataFrame, predicate: Column, thresholds: Sequence[float | None]) -> DataFrame:
    """Score one check at several thresholds from a single aggregate.

    The thresholds are exploded from an array literal next to the one-row
    aggregate, so the table is scanned once.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("total_record_count"),
        F.count_if(predicate).alias("failed_record_count"),
    )
    values = F.array(*[F.lit(t).cast("double") for t in thresholds])
    per = counts.select(F.explode(values).alias("threshold"), "*")
    v = verdict_columns(F.col("total_record_count"), F.col("failed_record_count"), F.col("threshold"))
    return per.select(
        F.col("threshold"),
        F.col("total_record_count").cast("bigint"),
        F.col("failed_record_count").cast("bigint"),
        v["passed_record_count"],
        v["failure_percentage"],
        v["is_threshold_breached"],
        v["rule_status"],
    )
