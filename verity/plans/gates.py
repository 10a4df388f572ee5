"""Quality gates: split rows or whole delivery batches into clean and quarantined.

Both gates use the planned row checks of a table. The row gate tags each row
with the labels of the checks it fails (one projection, no shuffle); the batch
gate scores every check on every batch in one grouped aggregate and decides per
batch with plain column arithmetic, then routes the rows with one join on the
batch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.operators.scoring import wide_check_metrics
from verity.plans.scoring import PatternCheck, PlannedRule, malformed_count, plan_rule, row_measures
from verity.rules import ROW_CHECK_TYPES, Rule
from verity.sources.versioned import replace_partitions


def plan_row_checks(spark: SparkSession, df: DataFrame, rules: Sequence[Rule], as_of) -> list[PlannedRule]:
    """Plan the row-check rules; rules that cannot run keep kind ``error``."""
    patterns = PatternCheck(spark)
    patterns.prime([r.pattern for r in rules if r.rule_type == "REGEX_CHECK" and r.pattern])
    return [plan_rule(spark, r, df, as_of, patterns, ROW_CHECK_TYPES) for r in rules if r.rule_type in ROW_CHECK_TYPES]


def readable_checks(df: DataFrame, planned: Sequence[PlannedRule]) -> list[PlannedRule]:
    """The row checks that can run on all rows of ``df``: none of its values defies their comparison."""
    runnable = [p for p in planned if p.kind == "row"]
    doubtful = [p for p in runnable if p.malformed is not None]
    if not doubtful:
        return runnable
    found = wide_check_metrics(df, row_measures(doubtful)).select(*[malformed_count(p) for p in doubtful]).first()
    broken = {p.rule.ordinal for p, n in zip(doubtful, found) if n}
    return [p for p in runnable if p.rule.ordinal not in broken]


def tag_failures(df: DataFrame, planned: Sequence[PlannedRule], name: str = "failed_rules") -> DataFrame:
    """Add the sorted, distinct labels of the runnable checks each row fails."""
    runnable = [p for p in planned if p.kind == "row"]
    labels = F.array(*[F.when(p.predicate, F.lit(p.label)) for p in runnable]) if runnable else F.array().cast("array<string>")
    return df.withColumn(name, F.array_sort(F.array_distinct(F.filter(labels, lambda x: x.isNotNull()))))


GATE = "gate"


def gate_rows(df: DataFrame, planned: Sequence[PlannedRule]) -> DataFrame:
    """Rows tagged with their failed labels and a ``gate`` of clean or quarantine."""
    tagged = tag_failures(df, planned)
    return tagged.withColumn(
        GATE, F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )


def write_gated_day(tagged: DataFrame, path: str, day: dt.date, date_col: str = "load_date") -> None:
    """One pass: replace the day's clean rows under ``<path>/gate=clean`` and its
    quarantined rows under ``<path>/gate=quarantine``, also where there are none."""
    replace_partitions(tagged, path, date_col, [day], above=(GATE,))


def batch_verdicts(df: DataFrame, planned: Sequence[PlannedRule], batch_col: str = "batch_id") -> DataFrame:
    """Per batch: rows, rules failed (a FAIL verdict, or a rule that cannot
    run) and whether the batch is accepted."""
    runnable = [p for p in planned if p.kind == "row"]
    broken = sum(1 for p in planned if p.kind == "error")
    metrics = wide_check_metrics(df, row_measures(runnable), [batch_col])
    total = F.col("_total")
    fails = [
        F.when(
            (malformed_count(p) > 0) | (F.col(f"_f{p.rule.ordinal}") / total > F.lit(p.rule.effective_threshold)), F.lit(1)
        ).otherwise(F.lit(0))
        for p in runnable
    ]
    failed = sum(fails, F.lit(broken)) if fails else F.lit(broken)
    return metrics.select(
        F.col(batch_col),
        total.cast("bigint").alias("rows"),
        failed.cast("bigint").alias("failed_rules"),
    ).withColumn("accepted", F.col("failed_rules") == 0)


def route_batches(df: DataFrame, verdicts: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Write every row once, to ``<path>/accepted=true`` or ``<path>/accepted=false``
    by its batch's verdict.

    The verdicts hold one row per batch and no hint: Spark broadcasts them while
    they are small, and splits skewed batches of a shuffle join otherwise.
    """
    flagged = df.join(verdicts.select(batch_col, "accepted"), on=batch_col, how="inner").select(*df.columns, "accepted")
    flagged.write.mode("errorifexists").partitionBy("accepted").parquet(path)
