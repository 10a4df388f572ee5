"""Whole validation runs: rules grouped by table, scored, turned into audit records.

A run collects its (small) rule list, groups the rules by target table and
scores each table with ``score_table``: one scan for the total and every row
check, one aggregation per duplicate key set, one count per custom query, and
one more pass for samples only when something failed. A table that cannot be
opened gives ERROR records with a NULL total; a rule that cannot run gives an
ERROR record while the other rules still score.

Runs come in three shapes:

- daily (``as_of``): each table sliced to its rows loaded that day; an empty
  day yields no records;
- full: whole tables; an empty table passes with ratio 0;
- per day (``by`` a date column): many days scored in the same single pass,
  as for backfills and late-arrival rechecks.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.operators.duplicates import duplicate_diagnostic
from verity.plans.scoring import PatternCheck, plan_rule, score_table
from verity.rules import MODULAR_TYPES, RULE_TYPES, Rule, rule_label
from verity.schemas import RESULT_COLUMNS, RESULT_SCHEMA
from verity.sources.slices import RUN_DAY, as_date, daily_slice
from verity.sources.tables import MissingTable, TableCatalog, resolve_column

DATE_COLUMN = "load_date"


@dataclass
class Outcome:
    """The score of one rule on one group (a day, or the whole table)."""

    rule: Rule
    label: str
    group: tuple
    total: int | None
    failed: int = 0
    error: str | None = None
    sample: str = "[]"
    started: dt.datetime | None = None
    ended: dt.datetime | None = None

    @property
    def status(self) -> str:
        if self.error is not None:
            return "ERROR"
        return "FAIL" if self.breached else "PASS"

    @property
    def ratio(self) -> float:
        if self.error is not None or not self.total:
            return 0.0
        return self.failed / self.total

    @property
    def breached(self) -> bool:
        return self.error is None and self.ratio > self.rule.effective_threshold

    @property
    def passed(self) -> int | None:
        if self.error is not None:
            return 0
        return None if self.total is None else self.total - self.failed


@dataclass
class RunSpec:
    """How a run slices tables and scores rules."""

    as_of: dt.date
    daily: bool = True
    by_day: bool = False
    supported: Sequence[str] = RULE_TYPES
    only_types: Sequence[str] | None = None
    force_groups: bool = False
    sample: bool = True
    diagnostics: bool = False
    execution_mode: str = "INCREMENTAL"
    day_filter: Callable[[DataFrame, str], DataFrame] | None = None
    error_days: Sequence[dt.date] = ()
    date_columns: Mapping[str, str] = field(default_factory=dict)  # by upper-case three-part name
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:16])


def _prepare(df: DataFrame, spec: RunSpec, date_column: str) -> tuple[DataFrame, tuple[str, ...], object]:
    """Slice a table for the run; return the frame, group columns and run date."""
    if not (spec.daily or spec.by_day):
        return df, (), spec.as_of
    date_col = resolve_column(df, date_column)
    if date_col is None:
        raise MissingTable(f"Table has no {date_column} column to slice by")
    if spec.by_day:
        if df.schema[date_col].dataType.typeName() != "date":
            df, date_col = df.withColumn(RUN_DAY, F.to_date(F.col(date_col))), RUN_DAY
        sliced = spec.day_filter(df, date_col) if spec.day_filter else df.filter(F.col(date_col).isNotNull())
        return sliced, (date_col,), F.col(date_col)
    return daily_slice(df, spec.as_of, date_col), (), spec.as_of


def _score_table_rules(spark: SparkSession, catalog: TableCatalog, table_rules: list[Rule], spec: RunSpec, patterns: PatternCheck) -> list[Outcome]:
    """Outcomes of the rules of one target table."""
    first = table_rules[0]
    started = dt.datetime.now()
    outcomes: list[Outcome] = []
    try:
        df = catalog.resolve(first.database_name, first.schema_name, first.table_name)
        frame, by, run_date = _prepare(df, spec, spec.date_columns.get(first.table_key, DATE_COLUMN))
    except MissingTable as exc:
        groups = [(d,) for d in spec.error_days] if spec.by_day else [()]
        ended = dt.datetime.now()
        for rule in table_rules:
            for g in groups:
                outcomes.append(Outcome(rule, rule_label(rule), g, None, error=str(exc), started=started, ended=ended))
        return outcomes
    planned = [plan_rule(spark, r, frame, run_date, patterns, spec.supported, catalog) for r in table_rules]
    scores = score_table(frame, planned, by, sample=spec.sample)
    ended = dt.datetime.now()
    for g, total in scores.totals.items():
        if spec.daily and not spec.by_day and total == 0:
            continue
        for p in planned:
            s = scores.scores[(g, p.rule.ordinal)]
            outcomes.append(Outcome(p.rule, p.label, g, s.total, s.failed, s.error, s.sample, started, ended))
    return outcomes


def evaluate(
    spark: SparkSession,
    catalog: TableCatalog,
    rules: Sequence[Rule],
    spec: RunSpec,
    parallel_tables: int = 4,
) -> list[Outcome]:
    """Score every rule; return outcomes in rule order (by day within a rule).

    Target tables are scored concurrently (up to ``parallel_tables`` at a
    time): each table's jobs are independent, and Spark's scheduler runs jobs
    submitted from several threads side by side.
    """
    if spec.only_types is not None:
        rules = [r for r in rules if r.rule_type in spec.only_types]
    if spec.force_groups:
        rules = [r.with_(duplicate_mode="groups") if r.rule_type == "DUPLICATE_CHECK" else r for r in rules]
    patterns = PatternCheck(spark)
    patterns.prime([r.pattern for r in rules if r.rule_type == "REGEX_CHECK" and r.pattern])
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table_key, []).append(rule)
    groups = list(by_table.values())
    for table_rules in groups:
        try:
            catalog.resolve(table_rules[0].database_name, table_rules[0].schema_name, table_rules[0].table_name)
        except MissingTable:
            pass

    outcomes: list[Outcome] = []
    workers = max(1, min(parallel_tables, len(groups)))
    if workers == 1:
        for table_rules in groups:
            outcomes.extend(_score_table_rules(spark, catalog, table_rules, spec, patterns))
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for found in pool.map(lambda t: _score_table_rules(spark, catalog, t, spec, patterns), groups):
                outcomes.extend(found)
    outcomes.sort(key=lambda o: (o.rule.ordinal, o.group))
    return outcomes


def record(outcome: Outcome, spec: RunSpec, app_name: str) -> dict:
    """The 29-column audit record of one outcome."""
    rule = outcome.rule
    error = outcome.error
    if error is None and spec.diagnostics and rule.rule_type == "DUPLICATE_CHECK" and outcome.total is not None:
        found = duplicate_diagnostic(outcome.failed, outcome.total, rule.effective_threshold, rule.column_names)
        if found:
            error = json.dumps(found)
    ended = outcome.ended or dt.datetime.now()
    started = outcome.started or ended
    suffix = "-".join(str(v) for v in outcome.group)
    query_id = f"{spec.run_id}-{rule.ordinal:05d}" + (f"-{suffix}" if suffix else "")
    return {
        "rule_id": rule.rule_id,
        "rule_type": rule.rule_type,
        "database_name": rule.database_name,
        "schema_name": rule.schema_name,
        "table_name": rule.table_name,
        "column_name": rule.column_names,
        "rule_expression": outcome.label,
        "threshold": rule.effective_threshold,
        "severity": rule.severity,
        "total_record_count": outcome.total,
        "failed_record_count": 0 if outcome.error is not None else outcome.failed,
        "passed_record_count": outcome.passed,
        "failure_percentage": outcome.ratio,
        "rule_status": outcome.status,
        "is_threshold_breached": outcome.breached,
        "start_time": started,
        "end_time": ended,
        "execution_duration_sec": (ended - started).total_seconds(),
        "query_id": query_id,
        "warehouse_name": app_name,
        "source_type": "TABLE",
        "source_location": rule.source_location,
        "failed_sample_data": "[]" if outcome.error is not None else outcome.sample,
        "error_message": error,
        "is_active": rule.is_active,
        "executed_by": rule.created_by,
        "execution_mode": spec.execution_mode,
        "created_timestamp": ended,
        "updated_timestamp": ended,
    }


def records_frame(spark: SparkSession, outcomes: Sequence[Outcome], spec: RunSpec, extra: dict[str, Callable[[Outcome], object]] | None = None) -> DataFrame:
    """Audit records of a run as a DataFrame (one row per outcome)."""
    app = spark.conf.get("spark.app.name", "verity")
    rows = []
    for o in outcomes:
        rec = record(o, spec, app)
        rows.append(tuple(rec[c] for c in RESULT_COLUMNS) + tuple(fn(o) for fn in (extra or {}).values()))
    fields = list(RESULT_SCHEMA.fields) + [T.StructField(name, T.DateType()) for name in extra or {}]
    return spark.createDataFrame(rows, T.StructType(fields))


def extended_spec(as_of, **kw) -> RunSpec:
    return RunSpec(as_of=as_date(as_of), **kw)


def modular_spec(as_of, **kw) -> RunSpec:
    return RunSpec(as_of=as_date(as_of), only_types=MODULAR_TYPES, force_groups=True, **kw)


def full_spec(as_of=None, **kw) -> RunSpec:
    return RunSpec(
        as_of=as_date(as_of or dt.date.today()),
        daily=False,
        force_groups=True,
        diagnostics=True,
        execution_mode="FULL",
        **kw,
    )


def day_column(outcome: Outcome):
    return outcome.group[0] if outcome.group else None

