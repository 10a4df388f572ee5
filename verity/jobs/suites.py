"""Suite runs over a source folder: config-driven daily runs, nested-suite full
runs, resumable runs, backfills and late-arrival rechecks.

The folder holds the control tables (``dq_config``, ``dq_rules``,
``dq_suites``) next to the source tables they target. Runs that write take a
``log_path``; when it is omitted a fresh folder under the session's checkpoint
directory is used, so a job never writes into its input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.plans import runs
from verity.rules import Rule
from verity.schemas import RUN_INDEPENDENT_COLUMNS, SCORE_COLUMNS
from verity.session import scratch_dir
from verity.sources import config as cfg
from verity.sources.results_log import append_records, read_log, run_records
from verity.sources.slices import as_date
from verity.sources.tables import open_catalog
from verity.sources.versioned import VERSION, read_replaced, replace_partitions, write_version

DEFAULT_AS_OF = "2024-03-15"
ITEM_TABLE = "ITEM_LOADS"


def config_rule_list(spark: SparkSession, source_dir: str) -> list[Rule]:
    """Active config rules with their catalog types, in config order."""
    catalog = open_catalog(spark, source_dir)
    config = cfg.conform(catalog.table("dq_config"), cfg.CONFIG_SCHEMA)
    return cfg.config_rules(config, catalog.table("dq_rules"))


def suite_rule_list(spark: SparkSession, source_dir: str) -> list[Rule]:
    """Rules of the active nested suites, typed by the catalog or inline."""
    catalog = open_catalog(spark, source_dir)
    return _active_suite_rules(catalog.table("dq_suites"), catalog.table("dq_rules"))


def _active_suite_rules(nested: DataFrame, catalog: DataFrame) -> list[Rule]:
    flat = cfg.suite_rules(nested).filter(F.col("is_active") == F.lit(True))
    return cfg.suite_rule_list(cfg.resolve_suite_rules(flat, catalog))


def _records(spark, source_dir, rules, spec) -> DataFrame:
    outcomes = runs.evaluate(spark, open_catalog(spark, source_dir), rules, spec)
    return runs.records_frame(spark, outcomes, spec)


def _run_and_append(spark, source_dir, rules, spec, log_path) -> DataFrame:
    log_path = log_path or scratch_dir(spark, "dq_results")
    append_records(_records(spark, source_dir, rules, spec), log_path)
    return run_records(spark, log_path, spec.run_id)


def extended_daily_run(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, log_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """All eleven rule types on each target's rows of ``as_of``; one audit record
    per active config rule is appended to the result log and returned."""
    spec = runs.extended_spec(as_of, **({"run_id": run_id} if run_id else {}))
    return _run_and_append(spark, source_dir, config_rule_list(spark, source_dir), spec, log_path)


def modular_daily_run(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, log_path: str | None = None) -> DataFrame:
    """Only null, range, minimum-length and duplicate rules (duplicates count key
    groups); other types are skipped."""
    spec = runs.modular_spec(as_of)
    return _run_and_append(spark, source_dir, config_rule_list(spark, source_dir), spec, log_path)


def json_suite_run(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """Each active nested suite on its whole table, column rules then table rules."""
    spec = runs.full_spec()
    return _run_and_append(spark, source_dir, suite_rule_list(spark, source_dir), spec, log_path)


def json_file_suite_run(spark: SparkSession, source_dir: str, suites: str, catalog: str, log_path: str | None = None) -> DataFrame:
    """``json_suite_run`` with the suites read from JSON files (one suite each, below
    the path ``suites``) and the rule catalog from the JSON file ``catalog``."""
    rules = _active_suite_rules(cfg.read_suites(spark, suites, "json"), cfg.read_json_catalog(spark, catalog))
    return _run_and_append(spark, source_dir, rules, runs.full_spec(), log_path)


def daily_suite(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scores of all active config rules on the day, without samples or writes."""
    spec = runs.extended_spec(as_of, sample=False)
    return _records(spark, source_dir, config_rule_list(spark, source_dir), spec).select(*SCORE_COLUMNS)


def full_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all active suite rules on whole tables, without samples or writes."""
    spec = runs.full_spec(sample=False)
    return _records(spark, source_dir, suite_rule_list(spark, source_dir), spec).select(*SCORE_COLUMNS)


def audit_records(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run-independent columns of the daily run's audit records."""
    spec = runs.extended_spec(as_of)
    return _records(spark, source_dir, config_rule_list(spark, source_dir), spec).select(*RUN_INDEPENDENT_COLUMNS)


def rule_errors(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ERROR records of the daily run: rules that cannot run."""
    spec = runs.extended_spec(as_of, sample=False)
    records = _records(spark, source_dir, config_rule_list(spark, source_dir), spec)
    return records.select(*RUN_INDEPENDENT_COLUMNS).filter(F.col("rule_status") == "ERROR")


def resume_daily_run(spark: SparkSession, source_dir: str, as_of: str, run_id: str, log_path: str) -> DataFrame:
    """Finish a stopped daily run: write only the records the log lacks.

    Every record of a run carries ``<run_id>-<rule position>`` as query id, so
    the records already written are found by id and only the missing rules are
    evaluated and appended. Running it again writes nothing.
    """
    rules = config_rule_list(spark, source_dir)
    done = {
        r["query_id"]
        for r in run_records(spark, log_path, run_id).select("query_id").distinct().collect()
    }
    spec = runs.extended_spec(as_of, run_id=run_id)
    missing = [r for r in rules if f"{run_id}-{r.ordinal:05d}" not in done]
    if missing:
        outcomes = runs.evaluate(spark, open_catalog(spark, source_dir), missing, spec)
        if outcomes:
            append_records(runs.records_frame(spark, outcomes, spec), log_path)
    return run_records(spark, log_path, run_id)


PER_DAY_COLUMNS = [c for c in RUN_INDEPENDENT_COLUMNS] + ["run_date"]


def _per_day_records(spark, source_dir, rules, spec) -> DataFrame:
    outcomes = runs.evaluate(spark, open_catalog(spark, source_dir), rules, spec)
    frame = runs.records_frame(spark, outcomes, spec, extra={"run_date": runs.day_column})
    return frame.select(*PER_DAY_COLUMNS)


def backfill_daily_runs(
    spark: SparkSession,
    source_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-03-31",
    out_path: str | None = None,
) -> DataFrame:
    """The daily run for every date of ``[start, end]``, scored in one pass.

    All days of a table are scored by the same grouped aggregate (grouped by
    load date), with each day's future-date check compared with that day. The
    records are written partitioned by run date; a rerun supersedes only the
    dates it covers.
    """
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

    def in_range(df, date_col):
        return df.filter(F.col(date_col).between(F.lit(first), F.lit(last)))

    spec = runs.RunSpec(as_of=last, daily=False, by_day=True, day_filter=in_range, error_days=days)
    records = _per_day_records(spark, source_dir, config_rule_list(spark, source_dir), spec)
    out_path = out_path or scratch_dir(spark, "backfill")
    replace_partitions(records.repartition("run_date"), out_path, "run_date", days)
    current = read_replaced(spark, out_path, "run_date")
    return current.filter(F.col("run_date").between(F.lit(first), F.lit(last))).select(*PER_DAY_COLUMNS)


def late_days(df: DataFrame, as_of: dt.date) -> list[dt.date]:
    """Load days before ``as_of`` that received rows after their day ended and
    before the end of ``as_of`` (a bounded list: at most one per calendar day)."""
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    late = df.filter(
        (F.col("load_date") < F.lit(as_of))
        & (F.col("loaded_at") >= F.date_add(F.col("load_date"), 1).cast("timestamp_ntz"))
        & (F.col("loaded_at") < F.lit(end))
    )
    return sorted(r[0] for r in late.select("load_date").distinct().collect())


def late_arrival_recheck(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, log_path: str | None = None) -> DataFrame:
    """Re-score earlier item-load days that received late rows, using every row
    arrived by the end of ``as_of``. The new records are appended to the log as
    one version folder and returned (earlier rechecks in the log are not)."""
    day = as_date(as_of)
    items = open_catalog(spark, source_dir).table("item_loads")
    days = late_days(items, day)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    rules = [r for r in config_rule_list(spark, source_dir) if (r.table_name or "").upper() == ITEM_TABLE]

    def arrived(df, date_col):
        return df.filter(F.col(date_col).isin(days) & (F.col("loaded_at") < F.lit(end)))

    spec = runs.RunSpec(as_of=day, daily=False, by_day=True, day_filter=arrived, error_days=days)
    records = _per_day_records(spark, source_dir, rules, spec) if days else None
    log_path = log_path or scratch_dir(spark, "late_recheck")
    if records is None:
        return spark.createDataFrame([], runs.records_frame(spark, [], spec, extra={"run_date": runs.day_column}).select(*PER_DAY_COLUMNS).schema)
    version = write_version(records.coalesce(1), log_path)
    written = spark.read.parquet(log_path).filter(F.col(VERSION) == F.lit(version))
    return written.select(*PER_DAY_COLUMNS)


__all__ = [
    "audit_records",
    "backfill_daily_runs",
    "config_rule_list",
    "daily_suite",
    "extended_daily_run",
    "full_suite",
    "json_file_suite_run",
    "json_suite_run",
    "late_arrival_recheck",
    "modular_daily_run",
    "read_log",
    "resume_daily_run",
    "rule_errors",
    "suite_rule_list",
]
