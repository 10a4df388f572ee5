"""Rule suggestions from a table's data profile and from past results.

The profile is one aggregate over the table: NULL and blank fractions,
approximate length and value percentiles, approximate distinct counts and the
most common value shapes (letters as ``A``, digits as ``9``) of text columns.
Each measured fact becomes a proposed rule. Every proposed rule is then scored
on the same table by the engine itself, and its threshold is raised to the
observed failure fraction plus headroom, so no suggestion fails on the data it
came from. Past results add, per rule already
run, a threshold near the 95th percentile of its recorded failure fractions.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.operators.profiling import approx_distinct
from verity.plans.scoring import PatternCheck, plan_rule, score_table
from verity.rules import Rule

SUGGESTION_DDL = (
    "table_name STRING, column_name STRING, rule_type STRING, min_value DOUBLE, max_value DOUBLE, "
    "pattern STRING, threshold DOUBLE, basis STRING, evidence STRING"
)
HEADROOM = 1.2
TAIL = 0.001
SHAPE_COVERAGE = 0.8


def _ceil4(x: float) -> float:
    return math.ceil(x * 10000) / 10000


def shape_pattern(shape: str) -> str:
    """Regex of a value shape: runs of ``A`` and ``9`` become classes with counts."""
    parts = []
    for run in re.finditer(r"A+|9+|[^A9]+", shape):
        text = run.group(0)
        if text[0] == "A":
            parts.append(f"[A-Z]{{{len(text)}}}" if len(text) > 1 else "[A-Z]")
        elif text[0] == "9":
            parts.append(f"[0-9]{{{len(text)}}}" if len(text) > 1 else "[0-9]")
        else:
            parts.append(re.escape(text))
    return "".join(parts)


def value_shape(c) -> F.Column:
    return F.regexp_replace(F.regexp_replace(c, "[A-Z]", "A"), "[0-9]", "9")


def profile_suggestions(df: DataFrame, table_name: str) -> list[tuple]:
    """Suggested rules from one profiling pass over ``df``."""
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, kind in fields.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if kind == "string":
            aggs.append(F.count_if(F.trim(c) == "").alias(f"{c}__blank"))
            aggs.append(F.percentile_approx(F.length(c), [TAIL, 1 - TAIL], 1000).alias(f"{c}__len"))
        elif kind in ("long", "integer", "double", "short"):
            aggs.append(F.percentile_approx(c, [TAIL, 1 - TAIL], 1000).alias(f"{c}__val"))
            aggs.append(F.count_if(F.col(c) <= 0).alias(f"{c}__nonpos"))
    stats = df.agg(*aggs).collect()[0]
    distinct = {r["column_name"]: r["approx_distinct"] for r in approx_distinct(df, 0.02).collect()}
    rows = stats["_rows"] or 0
    out: list[tuple] = []
    if rows == 0:
        return out

    def add(column, kind, lo=None, hi=None, pattern=None, threshold=0.0, evidence=""):
        out.append((table_name, column, kind, lo, hi, pattern, float(threshold), "profile", evidence))

    text_columns = [c for c, kind in fields.items() if kind == "string"]
    shapes = {}
    if text_columns:
        stacked = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("_c"), value_shape(F.col(c)).alias("_s")) for c in text_columns]))
        ).filter(F.col("_s").isNotNull())
        top = (
            stacked.groupBy("_c", "_s").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("_c").agg(F.max(F.struct("_n", "_s")).alias("_top"))
            .collect()
        )
        shapes = {r["_c"]: (r["_top"]["_s"], r["_top"]["_n"]) for r in top}

    for c, kind in fields.items():
        nulls = stats[f"{c}__nulls"] / rows
        present = rows - stats[f"{c}__nulls"]
        if nulls < 0.5:
            add(c, "NULL_CHECK", threshold=_ceil4(nulls * HEADROOM), evidence=f"null fraction {nulls:.4f}")
        if present and distinct[c] >= 0.98 * present:
            add(c, "DUPLICATE_CHECK", threshold=0.0, evidence=f"about {distinct[c]} distinct of {present} values")
        if kind == "string" and present:
            blank = stats[f"{c}__blank"] / rows
            add(c, "EMPTY_STRING_CHECK", threshold=_ceil4(blank * HEADROOM), evidence=f"blank fraction {blank:.4f}")
            lo, hi = stats[f"{c}__len"]
            if lo is not None:
                add(c, "MIN_LENGTH_CHECK", lo=float(max(lo, 1)), threshold=0.005, evidence=f"{TAIL:.1%} of lengths below {lo}")
                add(c, "MAX_LENGTH_CHECK", hi=float(hi), threshold=0.005, evidence=f"{TAIL:.1%} of lengths above {hi}")
            shape = shapes.get(c)
            if shape and shape[1] >= SHAPE_COVERAGE * present:
                share = shape[1] / present
                add(c, "REGEX_CHECK", pattern=shape_pattern(shape[0]), threshold=_ceil4((1 - share) * HEADROOM),
                    evidence=f"shape {shape[0]} covers {share:.4f} of values")
        elif kind in ("long", "integer", "double", "short") and present:
            lo, hi = stats[f"{c}__val"]
            if lo is not None:
                add(c, "RANGE_CHECK", lo=float(lo), hi=float(hi), threshold=0.005, evidence=f"{TAIL:.1%} tails at {lo} and {hi}")
            nonpos = stats[f"{c}__nonpos"] / rows
            if lo is not None and lo > 0:
                add(c, "POSITIVE_CHECK", threshold=_ceil4(nonpos * HEADROOM), evidence=f"non-positive fraction {nonpos:.4f}")
        elif kind in ("date", "timestamp", "timestamp_ntz"):
            add(c, "NOT_FUTURE_DATE_CHECK", threshold=0.0, evidence="date column")
    return calibrate(df, out)


def calibrate(df: DataFrame, suggested: list[tuple]) -> list[tuple]:
    """Score every suggested rule on ``df`` with the shared-scan engine and raise
    its threshold to at least the observed failure fraction with headroom, so
    that each suggestion passes on the data it was derived from."""
    rules = [
        Rule(i, None, kind, None, None, table, column, min_value=lo, max_value=hi, threshold=thr, pattern=pattern)
        for i, (table, column, kind, lo, hi, pattern, thr, _basis, _evidence) in enumerate(suggested)
    ]
    patterns = PatternCheck(df.sparkSession)
    planned = [plan_rule(df.sparkSession, r, df, dt.date.today(), patterns) for r in rules]
    scores = score_table(df, planned, sample=False)
    total = scores.totals.get((), 0)
    calibrated = []
    for rule, row in zip(rules, suggested):
        score = scores.scores.get(((), rule.ordinal))
        if score is None or score.error is not None:
            continue
        observed = score.failed / total if total else 0.0
        threshold = max(row[6], _ceil4(observed * HEADROOM))
        calibrated.append(row[:6] + (threshold,) + row[7:])
    return calibrated


def history_suggestions(log: DataFrame) -> DataFrame:
    """Per rule already run (table, column, type): a threshold near the 95th
    percentile of its recorded failure fractions, with how often it failed."""
    scored = log.filter(F.col("rule_status").isin("PASS", "FAIL"))
    grouped = scored.groupBy("table_name", "column_name", "rule_type").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(F.col("rule_status") == "FAIL").alias("_fails"),
        F.percentile_approx("failure_percentage", 0.95, 1000).alias("_p95"),
        F.max("threshold").alias("_current"),
    )
    return grouped.select(
        "table_name",
        "column_name",
        "rule_type",
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        F.lit(None).cast("string").alias("pattern"),
        (F.ceil(F.col("_p95") * 10000) / 10000).cast("double").alias("threshold"),
        F.lit("history").alias("basis"),
        F.format_string(
            "failed %d of %d runs; current threshold %s", F.col("_fails"), F.col("_runs"), F.col("_current").cast("string")
        ).alias("evidence"),
    )


def suggestions(df: DataFrame, table_name: str, log: DataFrame) -> DataFrame:
    """Profile suggestions for ``df`` followed by history suggestions from ``log``."""
    spark = df.sparkSession
    profiled = spark.createDataFrame(profile_suggestions(df, table_name), SUGGESTION_DDL)
    return profiled.unionByName(history_suggestions(log))
