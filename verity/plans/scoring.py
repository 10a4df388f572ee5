"""Plan and score the rules of one table.

Planning turns each rule into one of four shapes: a row check (a violation
predicate), a duplicate check (a key list), a custom SQL check (a DataFrame of
violations), or an error found before any data is read (missing column,
missing parameter, bad pattern, non-query SQL, unsupported type).

Scoring then runs one shared aggregate for all row checks of the table, one
grouped aggregation per distinct duplicate key set and one count per distinct
SQL text. If the shared aggregate fails at run time (a malformed value that
fails an expression, say), the table's row checks are retried one by one so that
only the broken rule becomes an ERROR.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.functions.predicates import comparable, full_match_pattern, violation
from verity.functions.verdict import quoted, row_json
from verity.operators.duplicates import duplicate_groups, duplicate_metrics, keys_present, metrics_from_groups
from verity.operators.sampling import SAMPLE_SIZE, check_samples, json_array, row_order_key
from verity.operators.scoring import wide_check_metrics
from verity.rules import RULE_TYPES, Rule, missing_parameter, rule_label
from verity.sources.slices import RUN_DAY
from verity.sources.tables import MissingTable, TableCatalog, resolve_column

log = logging.getLogger(__name__)


@dataclass
class PlannedRule:
    rule: Rule
    label: str
    kind: str  # "row", "dup", "sql" or "error"
    predicate: Column | None = None
    keys: tuple[str, ...] = ()
    sql: DataFrame | None = None
    error: str | None = None
    malformed: Column | None = None  # true on values the check cannot compare

    @property
    def unreadable(self) -> str:
        return f"{self.rule.column_names} holds values that {self.rule.rule_type} cannot compare"


@dataclass
class Score:
    """Counts of one rule for one group (an empty tuple when not grouped)."""

    total: int | None
    failed: int = 0
    error: str | None = None
    sample: str = "[]"


@dataclass
class TableScores:
    totals: dict[tuple, int] = field(default_factory=dict)
    scores: dict[tuple[tuple, int], Score] = field(default_factory=dict)


def _query_text(query: str) -> tuple[str, str]:
    """A user query without its final semicolon, bare and wrapped as a subquery."""
    text = query.strip().rstrip(";").strip()
    return text, "SELECT * FROM (\n" + text + "\n) AS custom_rule_rows"


def query_error(spark: SparkSession, query: str) -> str | None:
    """Why a text is not exactly one query, or None; the tables it names need not exist.

    As a subquery, Spark's parser takes queries only (CTEs included). The bare
    text must parse as well, so that it cannot close the subquery itself.
    """
    text, wrapped = _query_text(query)
    for statement in (wrapped, text):
        try:
            spark.sql("EXPLAIN " + statement)
        except ParseException as exc:
            return first_line(exc)
        except PySparkException:  # it parses, but cannot be analyzed
            continue
    return None


def custom_sql_frame(spark: SparkSession, query: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """A user query as a DataFrame of violations.

    ``tables`` are bound as common table expressions, so that the query reads
    them whatever views of the same names the session holds.
    """
    problem = query_error(spark, query)
    if problem:
        raise ValueError(problem)
    wrapped = _query_text(query)[1]
    if not tables:
        return spark.sql(wrapped)
    frames = {f"source_{i}": frame for i, frame in enumerate(tables.values())}
    bound = ", ".join(f"`{name}` AS (SELECT * FROM {{source_{i}}})" for i, name in enumerate(tables))
    return spark.sql(f"WITH {bound} " + wrapped.replace("{", "{{").replace("}", "}}"), **frames)


def catalog_query(catalog: TableCatalog, query: str, database: str | None = None, schema: str | None = None) -> DataFrame:
    """A user query over the tables of a catalog, named in one, two or three parts."""
    problem = query_error(catalog.spark, query)
    if problem:
        raise ValueError(problem)
    return custom_sql_frame(catalog.spark, *catalog.bind(query, database, schema))


# Validity of a pattern depends only on its text, so results are shared by runs.
_PATTERN_ERRORS: dict[str, str | None] = {}


def _compiles(pattern: str) -> Column:
    """Fails unless the pattern is valid both by itself and anchored to the whole value."""
    return F.lit("").rlike(pattern) | F.lit("").rlike(full_match_pattern(pattern))


class PatternCheck:
    """Validates Java regular expressions once each, with a tiny Spark query."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._seen = _PATTERN_ERRORS

    def prime(self, patterns: Sequence[str]) -> None:
        """Validate many patterns in one query; fall back to one by one on error."""
        fresh = [p for p in dict.fromkeys(patterns) if p and p not in self._seen]
        if not fresh:
            return
        try:
            self.spark.range(1).select(*[_compiles(p) for p in fresh]).collect()
            self._seen.update({p: None for p in fresh})
        except Exception:
            for p in fresh:
                self.error(p)

    def error(self, pattern: str) -> str | None:
        if pattern not in self._seen:
            try:
                self.spark.range(1).select(_compiles(pattern)).collect()
                self._seen[pattern] = None
            except Exception as exc:  # the regex engine reports a syntax error
                self._seen[pattern] = f"Invalid pattern {pattern!r}: {first_line(exc)}"
        return self._seen[pattern]


def first_line(exc: BaseException) -> str:
    text = str(exc).strip()
    return text.splitlines()[0] if text else type(exc).__name__


def plan_rule(
    spark: SparkSession,
    rule: Rule,
    df: DataFrame,
    as_of: dt.date | Column | None,
    patterns: PatternCheck,
    supported: Sequence[str] = RULE_TYPES,
    catalog: TableCatalog | None = None,
) -> PlannedRule:
    """Turn one rule into a predicate, key list, SQL frame or planning error."""
    label = rule_label(rule)
    kind = rule.rule_type
    if kind not in supported:
        return PlannedRule(rule, label, "error", error=f"Unsupported rule type {kind}")
    problem = missing_parameter(rule)
    if problem:
        return PlannedRule(rule, label, "error", error=problem)
    if kind == "CUSTOM_SQL":
        try:
            frame = catalog_query(catalog, rule.custom_sql, rule.database_name, rule.schema_name)
        except MissingTable as exc:
            return PlannedRule(rule, label, "error", error=str(exc))
        except Exception as exc:
            return PlannedRule(rule, label, "error", error=f"CUSTOM SQL must be a single query: {first_line(exc)}")
        return PlannedRule(rule, label, "sql", sql=frame)
    actual = []
    for name in rule.columns:
        found = resolve_column(df, name)
        if found is None:
            return PlannedRule(rule, label, "error", error=f"Column {name} not found in {rule.table_name}")
        actual.append(found)
    if kind == "DUPLICATE_CHECK":
        return PlannedRule(rule, label, "dup", keys=tuple(actual))
    if len(actual) != 1:
        return PlannedRule(rule, label, "error", error=f"{kind} checks exactly one column")
    if kind == "REGEX_CHECK":
        bad = patterns.error(rule.pattern)
        if bad:
            return PlannedRule(rule, label, "error", error=bad)
    try:
        value, malformed = comparable(kind, df, actual[0])
        predicate = violation(kind, value, rule, as_of)
        df.select(F.count_if(predicate)).schema  # analysis: types must fit
    except Exception as exc:
        return PlannedRule(rule, label, "error", error=first_line(exc))
    return PlannedRule(rule, label, "row", predicate=predicate, malformed=malformed)


def row_measures(planned: Sequence[PlannedRule]) -> list[tuple[int | str, Column]]:
    """What the shared aggregate counts for row checks: violations, and values a check cannot compare."""
    found: list[tuple[int | str, Column]] = []
    for p in planned:
        found.append((p.rule.ordinal, p.predicate))
        if p.malformed is not None:
            found.append((f"{p.rule.ordinal}_malformed", p.malformed))
    return found


def malformed_count(p: PlannedRule) -> Column:
    """The aggregate's count of values the check cannot compare."""
    return (F.lit(0) if p.malformed is None else F.col(f"_f{p.rule.ordinal}_malformed")).cast("bigint")


def _group_key(row, by: Sequence[str]) -> tuple:
    return tuple(row[c] for c in by)


def _typed_nulls(df: DataFrame, by: Sequence[str]) -> list[Column]:
    return [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in by]


def _metric_branches(
    df: DataFrame,
    planned: Sequence[PlannedRule],
    by: Sequence[str],
    dup_groups: dict[tuple, DataFrame] | None = None,
) -> dict[tuple, DataFrame]:
    """One small frame per metric source, all with the schema
    ``(_kind, _key, by..., _total, _a, _b)``; they are evaluated together.
    ``dup_groups`` may hold already built duplicate groups per key set."""
    branches: dict[tuple, DataFrame] = {}
    row_rules = [p for p in planned if p.kind == "row"]
    wide = wide_check_metrics(df, row_measures(row_rules), by)
    entries = [F.struct(F.lit("total").alias("_kind"), F.lit(-1).alias("_key"), F.lit(None).cast("bigint").alias("_a"), F.lit(0).cast("bigint").alias("_b"))]
    entries += [
        F.struct(F.lit("row").alias("_kind"), F.lit(p.rule.ordinal).alias("_key"), F.col(f"_f{p.rule.ordinal}").cast("bigint").alias("_a"), malformed_count(p).alias("_b"))
        for p in row_rules
    ]
    branches[("row",)] = wide.select(*by, F.col("_total").cast("bigint").alias("_total"), F.inline(F.array(*entries))).select(
        "_kind", "_key", *by, "_total", "_a", "_b"
    )
    key_sets = list(dict.fromkeys(p.keys for p in planned if p.kind == "dup"))
    for i, keys in enumerate(key_sets):
        groups = (dup_groups or {}).get(keys)
        metrics = metrics_from_groups(groups, keys, by) if groups is not None else duplicate_metrics(df, list(keys), by)
        branches[("dup", keys)] = metrics.select(
            F.lit("dup").alias("_kind"), F.lit(i).alias("_key"), *by,
            F.lit(None).cast("bigint").alias("_total"),
            F.col("groups").cast("bigint").alias("_a"), F.col("rows").cast("bigint").alias("_b"),
        )
    texts = list(dict.fromkeys(p.rule.custom_sql for p in planned if p.kind == "sql"))
    frames = {p.rule.custom_sql: p.sql for p in planned if p.kind == "sql"}
    for j, text in enumerate(texts):
        branches[("sql", text)] = frames[text].agg(F.count(F.lit(1)).cast("bigint").alias("_a")).select(
            F.lit("sql").alias("_kind"), F.lit(j).alias("_key"), *_typed_nulls(df, by),
            F.lit(None).cast("bigint").alias("_total"), "_a", F.lit(None).cast("bigint").alias("_b"),
        )
    return branches


def _collect_branches(branches: dict[tuple, DataFrame], row_rules: Sequence[PlannedRule], df, by) -> tuple[list, dict[tuple, str], dict[int, str]]:
    """Rows of all branches in one job; on failure, branch by branch so that
    only the failing source is marked broken (row checks one rule at a time)."""
    try:
        union = reduce(lambda a, b: a.unionByName(b), branches.values())
        return union.collect(), {}, {}
    except Exception:
        pass
    rows, broken, broken_rules = [], {}, {}
    for name, frame in branches.items():
        if name != ("row",):
            try:
                rows.extend(frame.collect())
            except Exception as exc:
                broken[name] = first_line(exc)
            continue
        try:
            rows.extend(frame.collect())
        except Exception:
            good = []
            for p in row_rules:
                try:
                    wide_check_metrics(df, row_measures([p]), by).collect()
                    good.append(p)
                except Exception as exc:
                    broken_rules[p.rule.ordinal] = first_line(exc)
            rows.extend(_metric_branches(df, good, by)[("row",)].collect())
    return rows, broken, broken_rules


def score_table(
    df: DataFrame,
    planned: Sequence[PlannedRule],
    by: Sequence[str] = (),
    sample: bool = True,
    sample_order: Sequence[str] = (),
    k: int = SAMPLE_SIZE,
) -> TableScores:
    """Score all planned rules of one table (optionally per group of ``by``).

    All counts come back from one Spark job (a union of the shared row-check
    aggregate, one aggregation per duplicate key set and one count per custom
    query); returned counts are tiny, one number per rule and group.
    """
    out = TableScores()
    row_rules = [p for p in planned if p.kind == "row"]
    cached: list[DataFrame] = []
    dup_groups: dict[tuple, DataFrame] = {}
    if sample:
        # Counts and samples read the same duplicate groups: keep those of each
        # key set for the run (memory, spilling to disk; lost blocks recompute).
        for keys in dict.fromkeys(p.keys for p in planned if p.kind == "dup"):
            dup_groups[keys] = duplicate_groups(df, list(keys), by, "_n").persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(dup_groups[keys])
    try:
        return _score(df, planned, by, sample, sample_order, k, out, row_rules, dup_groups)
    finally:
        for frame in cached:
            frame.unpersist()


def _score(df, planned, by, sample, sample_order, k, out: TableScores, row_rules, dup_groups) -> TableScores:
    branches = _metric_branches(df, planned, by, dup_groups)
    rows, broken, broken_rules = _collect_branches(branches, row_rules, df, by)
    key_sets = list(dict.fromkeys(p.keys for p in planned if p.kind == "dup"))
    texts = list(dict.fromkeys(p.rule.custom_sql for p in planned if p.kind == "sql"))
    row_failed: dict[tuple, tuple[int, int]] = {}
    dup_counts: dict[tuple, tuple] = {}
    sql_counts: dict[int, int] = {}
    for r in rows:
        g = _group_key(r, by)
        if r["_kind"] == "total":
            out.totals[g] = r["_total"]
        elif r["_kind"] == "row":
            row_failed[(g, r["_key"])] = (r["_a"], r["_b"])
        elif r["_kind"] == "dup":
            dup_counts[(g, r["_key"])] = (r["_a"], r["_b"])
        else:
            sql_counts[r["_key"]] = r["_a"]

    for g, total in out.totals.items():
        for p in planned:
            o = p.rule.ordinal
            score = Score(total)
            if p.kind == "error":
                score.error = p.error
            elif p.kind == "row":
                if o in broken_rules:
                    score.error = broken_rules[o]
                else:
                    score.failed, unreadable = row_failed.get((g, o), (0, 0))
                    score.error = p.unreadable if unreadable else None
            elif p.kind == "dup":
                if ("dup", p.keys) in broken:
                    score.error = broken[("dup", p.keys)]
                else:
                    groups, dup_rows = dup_counts.get((g, key_sets.index(p.keys)), (0, 0))
                    score.failed = int(dup_rows if p.rule.counts_rows else groups)
            elif p.kind == "sql":
                text = p.rule.custom_sql
                if ("sql", text) in broken:
                    score.error = broken[("sql", text)]
                else:
                    score.failed = sql_counts.get(texts.index(text), 0)
            out.scores[(g, o)] = score

    if sample:
        _attach_samples(df, planned, out, by, sample_order, k, dup_groups)
    return out


def _attach_samples(df, planned, out: TableScores, by, sample_order, k, dup_groups=None) -> None:
    """Fill in samples for rules with at least one violation, in one job."""
    failing = {o for (g, o), s in out.scores.items() if s.error is None and s.failed and s.failed > 0}
    branches = []
    row_checks = [(p.rule.ordinal, p.predicate) for p in planned if p.kind == "row" and p.rule.ordinal in failing]
    if row_checks:
        shown = [c for c in df.columns if c != RUN_DAY]
        branches.append(check_samples(df, row_checks, by, sample_order, k, shown).select(*by, F.col("check").alias("_rule"), "sample"))
    done = set()
    for p in planned:
        o = p.rule.ordinal
        if o not in failing:
            continue
        if p.kind == "dup":
            shape = (p.keys, p.rule.counts_rows)
            if shape in done:
                continue
            done.add(shape)
            frame = duplicate_sample_frame(df, list(p.keys), by, p.rule.counts_rows, k, (dup_groups or {}).get(p.keys))
            branches.append(frame.select(*by, F.lit(o).alias("_rule"), "sample"))
        elif p.kind == "sql":
            frame = sql_sample_frame(p.sql, k)
            branches.append(frame.select(*_typed_nulls(df, by), F.lit(o).alias("_rule"), "sample"))
    if not branches:
        return
    rows = _sample_rows(branches)
    by_rule = {}
    for r in rows:
        by_rule[(_group_key(r, by), r["_rule"])] = r["sample"]
    any_group = {}
    for (g, o), text in by_rule.items():
        any_group.setdefault(o, text)
    first_of_shape = {}
    for p in planned:
        if p.kind == "dup" and p.rule.ordinal in failing:
            first_of_shape.setdefault((p.keys, p.rule.counts_rows), p.rule.ordinal)
    for p in planned:
        o = p.rule.ordinal
        if o not in failing:
            continue
        source = first_of_shape[(p.keys, p.rule.counts_rows)] if p.kind == "dup" else o
        for g in out.totals:
            score = out.scores.get((g, o))
            if score is None or score.error is not None or not score.failed:
                continue
            if p.kind == "sql":
                score.sample = any_group.get(o, "[]")
            else:
                score.sample = by_rule.get((g, source), "[]")


def _sample_rows(branches: list[DataFrame]) -> list:
    """All samples in one job; if it fails, rule by rule, so that one broken sample costs no other.

    Rows arrive partition by partition, so that together they may exceed the driver's result limit.
    """
    try:
        return list(reduce(lambda a, b: a.unionByName(b), branches).toLocalIterator())
    except PySparkException as exc:
        if len(branches) == 1:
            log.warning("A rule's sample could not be taken: %s", exc)
            return []
    return [row for branch in branches for row in _sample_rows([branch])]


def sql_sample_frame(frame: DataFrame, k: int) -> DataFrame:
    """Any ``k`` rows of a custom query (it stops once it has them), as one JSON array text; repeated column names are numbered."""
    names = frame.columns
    frame = frame.toDF(*(n if names.count(n) == 1 else f"{n}_{i + 1}" for i, n in enumerate(names)))
    body = frame.limit(k).select(row_json(frame.columns).alias("_json"))
    return body.agg(json_array(F.array_sort(F.collect_list("_json"))).alias("sample"))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows per group of ``by`` (all rows when ungrouped) with a rank ``_rn``.

    Grouped, Spark plans a partial window group limit before the shuffle;
    ungrouped, a take-ordered limit. Neither moves more than ``k`` rows per
    task and group.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))


def duplicate_sample_frame(
    df: DataFrame, keys: list[str], by: Sequence[str], rows_mode: bool, k: int, groups: DataFrame | None = None
) -> DataFrame:
    """``(by..., sample)``: up to ``k`` duplicate keys (groups mode) or rows (rows mode).

    Rows are ranked first (by key, then by a row hash) and only the survivors
    are turned into JSON.
    """
    key_order = [F.col(c).asc_nulls_first() for c in keys]
    if groups is None:
        groups = duplicate_groups(df, keys, by, "_n")
    if rows_mode:
        full = list(dict.fromkeys([*by, *keys]))
        counts = groups.filter(keys_present(keys))
        first_keys = top_per_group(counts, by, key_order, k).select(*full)
        rows = df.join(F.broadcast(first_keys), on=full, how="left_semi").select(*[quoted(c) for c in df.columns])
        body = rows.withColumn("_h", row_order_key(df))
        top = top_per_group(body, by, [*key_order, F.col("_h")], k)
        top = top.withColumn("_json", row_json(df.columns))
    else:
        named = groups.withColumnRenamed("_n", "count")
        top = top_per_group(named, by, key_order, k).withColumn("_json", row_json([*keys, "count"]))
    return top.groupBy(*by).agg(
        json_array(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_json"))), lambda s: s["_json"])).alias("sample")
    )
