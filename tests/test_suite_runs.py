"""Whole runs: scores equal brute-force counts, errors stay isolated, logs append."""

import datetime as dt
import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ITEMS_DDL, ITEM_ROWS
from verity.jobs import checks, suites
from verity.operators import duplicates
from verity.operators.checks import violations
from verity.plans import runs
from verity.schemas import CONFIG_SCHEMA, RESULT_COLUMNS, RUN_INDEPENDENT_COLUMNS
from verity.sources.results_log import append_records, read_log
from verity.sources.slices import daily_slice
from verity.sources.tables import ParquetCatalog

D = dt.date


def test_daily_scores_equal_brute_force(spark, sf001):
    records = suites.audit_records(spark, sf001).collect()
    catalog = ParquetCatalog(spark, sf001)
    rules = {(r.rule_id, r.table_name, r.column_names, r.duplicate_mode): r for r in suites.config_rule_list(spark, sf001)}
    checked = 0
    for rec in records:
        if rec["rule_status"] == "ERROR":
            assert rec["failed_record_count"] == 0 and rec["error_message"]
            continue
        assert rec["passed_record_count"] + rec["failed_record_count"] == rec["total_record_count"]
        day = daily_slice(catalog.table(rec["table_name"]), "2024-03-15")
        kind, column = rec["rule_type"], rec["column_name"]
        if kind == "CUSTOM_SQL":
            expected = checks.custom_sql_check(spark, sf001).count()
        elif kind == "DUPLICATE_CHECK":
            keys = [c.strip().lower() for c in column.split(",")]
            rule = next(r for k, r in rules.items() if k[0] == rec["rule_id"] and k[2] == column)
            if rule.counts_rows:
                expected = duplicates.duplicate_rows(day, keys).count()
            else:
                expected = duplicates.duplicate_groups(day, keys).count()
        else:
            rule = next(r for k, r in rules.items() if k[0] == rec["rule_id"] and k[2] == column)
            expected = violations(
                day, kind, column.strip(), as_of=D(2024, 3, 15),
                min_value=rule.min_value, max_value=rule.max_value, pattern=rule.pattern,
            ).count()
        assert rec["failed_record_count"] == expected, rec
        checked += 1
    assert checked > 15


def _folder(spark, config_rows, catalog_rows, items_rows=ITEM_ROWS):
    root = tempfile.mkdtemp(prefix="verity-suite-")
    spark.createDataFrame(items_rows, ITEMS_DDL).coalesce(1).write.parquet(f"{root}/pump_parts.parquet")
    spark.createDataFrame(config_rows, CONFIG_SCHEMA).coalesce(1).write.parquet(f"{root}/dq_config.parquet")
    spark.createDataFrame(catalog_rows, "rule_id STRING, rule_name STRING").coalesce(1).write.parquet(f"{root}/dq_rules.parquet")
    return ParquetCatalog(spark, root, "PLANT_DB.STAGE")


def cfg(rule_id, column, table="PUMP_PARTS", lo=None, hi=None, threshold=0.0, pattern=None, sql=None, mode=None, active=True):
    lo = None if lo is None else float(lo)
    hi = None if hi is None else float(hi)
    return ("PLANT", "PLANT_DB", "STAGE", table, rule_id, column, lo, hi, threshold, "HIGH", active, "loader", None, pattern, sql, mode)


CATALOG = [
    ("DQ_001", "NULL_CHECK"), ("DQ_002", "DUPLICATE_CHECK"), ("DQ_003", "RANGE_CHECK"),
    ("DQ_004", "MIN_LENGTH_CHECK"), ("DQ_009", "REGEX_CHECK"), ("DQ_011", "CUSTOM_SQL"),
    ("DQ_012", "FRESHNESS_CHECK"),
]


def test_broken_rules_do_not_disturb_others(spark):
    good = [cfg("DQ_001", "MSDSNUM", threshold=0.2), cfg("DQ_003", "msdsnum", lo=800, hi=1000)]
    broken = [
        cfg("DQ_009", "ITEMNUM", pattern="A([0-9]"),
        cfg("DQ_001", "NO_SUCH_COLUMN"),
        cfg("DQ_011", None, sql="DELETE FROM pump_parts"),
        cfg("DQ_004", "ITEMNUM"),
        cfg("DQ_012", "LOAD_DATE"),
    ]
    alone = suites.daily_suite(spark, _folder(spark, good, CATALOG), "2024-01-15").collect()
    mixed = suites.daily_suite(spark, _folder(spark, good + broken, CATALOG), "2024-01-15").collect()
    assert [r.asDict() for r in mixed[:2]] == [r.asDict() for r in alone]
    errors = [r for r in mixed if r["rule_status"] == "ERROR"]
    assert len(errors) == 5
    assert all(r["total_record_count"] == 10 and r["failed_record_count"] == 0 for r in errors)
    assert [r["failed_record_count"] for r in alone] == [2, 2]
    assert [r["rule_status"] for r in alone] == ["PASS", "FAIL"]


def test_repeated_rule_gives_two_records_and_unknown_id_none(spark):
    rows = [cfg("DQ_001", "MSDSNUM"), cfg("DQ_001", "MSDSNUM"), cfg("DQ_777", "MSDSNUM"), cfg("DQ_001", "MSDSNUM", active=None)]
    out = suites.daily_suite(spark, _folder(spark, rows, CATALOG), "2024-01-15").collect()
    assert len(out) == 2 and out[0].asDict() == out[1].asDict()


def test_missing_table_and_empty_day(spark):
    rows = [cfg("DQ_001", "MSDSNUM"), cfg("DQ_001", "PART_NO", table="LEGACY_PARTS")]
    root = _folder(spark, rows, CATALOG)
    day = suites.daily_suite(spark, root, "2024-01-15").collect()
    legacy = [r for r in day if r["table_name"] == "LEGACY_PARTS"]
    assert len(legacy) == 1 and legacy[0]["rule_status"] == "ERROR" and legacy[0]["total_record_count"] is None
    empty = suites.daily_suite(spark, root, "2024-01-20").collect()
    assert [r["table_name"] for r in empty] == ["LEGACY_PARTS"]


def test_duplicate_modes(spark):
    rows = [cfg("DQ_002", "ITEMNUM"), cfg("DQ_002", "ITEMNUM", mode="rows")]
    root = _folder(spark, rows, CATALOG)
    ext = suites.daily_suite(spark, root, "2024-01-15").collect()
    assert [r["failed_record_count"] for r in ext] == [2, 3]
    log = tempfile.mkdtemp(prefix="verity-log-")
    mod = suites.modular_daily_run(spark, root, "2024-01-15", log_path=log).orderBy("query_id").collect()
    assert [r["failed_record_count"] for r in mod] == [2, 2]


def test_samples_are_json_arrays_of_violations(spark):
    rows = [cfg("DQ_001", "MSDSNUM"), cfg("DQ_002", "ITEMNUM", mode="rows"), cfg("DQ_003", "MSDSNUM", lo=800, hi=1000)]
    root = _folder(spark, rows, CATALOG)
    recs = suites.audit_records(spark, root, "2024-01-15").collect()
    nulls = json.loads(recs[0]["failed_sample_data"])
    assert len(nulls) == 2 and all(s["msdsnum"] is None for s in nulls)
    dup_rows = json.loads(recs[1]["failed_sample_data"])
    assert len(dup_rows) == 3 and {s["itemnum"] for s in dup_rows} == {"A100"}
    ranged = json.loads(recs[2]["failed_sample_data"])
    assert sorted(s["msdsnum"] for s in ranged) == [799, 1001]


def test_result_log_appends_and_resume_completes(spark):
    rows = [cfg("DQ_001", "MSDSNUM"), cfg("DQ_003", "MSDSNUM", lo=800, hi=1000), cfg("DQ_001", "ITEMNUM")]
    root = _folder(spark, rows, CATALOG)
    log = tempfile.mkdtemp(prefix="verity-log-") + "/log"
    suites.extended_daily_run(spark, root, "2024-01-15", log_path=log)
    suites.extended_daily_run(spark, root, "2024-01-15", log_path=log)
    assert read_log(spark, log).count() == 6
    assert read_log(spark, log).select(*RUN_INDEPENDENT_COLUMNS).distinct().count() == 3

    resume_log = tempfile.mkdtemp(prefix="verity-log-") + "/log"
    rules = suites.config_rule_list(spark, root)
    spec = runs.extended_spec("2024-01-15", run_id="r1")
    first = runs.records_frame(spark, runs.evaluate(spark, root, rules[:1], spec), spec)
    append_records(first, resume_log)
    before = read_log(spark, resume_log).collect()[0]
    suites.resume_daily_run(spark, root, "2024-01-15", "r1", resume_log)
    again = suites.resume_daily_run(spark, root, "2024-01-15", "r1", resume_log).collect()
    assert len(again) == 3
    kept = [r for r in again if r["query_id"] == before["query_id"]][0]
    assert kept["start_time"] == before["start_time"]


def test_backfill_equals_daily_runs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="verity-backfill-") + "/out"
    cols = [c for c in RUN_INDEPENDENT_COLUMNS if c != "failed_sample_data"]
    back = suites.backfill_daily_runs(spark, sf0001, "2024-03-10", "2024-03-16", out_path=out)
    for day in ["2024-03-10", "2024-03-15"]:
        daily = suites.audit_records(spark, sf0001, day).select(*cols)
        per_day = back.filter(F.col("run_date") == F.lit(day)).select(*cols)
        assert sorted(map(str, daily.collect())) == sorted(map(str, per_day.collect()))
    total = back.count()
    tail = back.filter(F.col("run_date") >= F.lit("2024-03-15")).count()
    again = suites.backfill_daily_runs(spark, sf0001, "2024-03-15", "2024-03-16", out_path=out)
    assert again.count() == tail
    from verity.sources.versioned import read_replaced

    assert read_replaced(spark, out, "run_date").count() == total


def test_full_suite_on_empty_table_passes(spark):
    from verity.plans.runs import evaluate, full_spec
    from verity.rules import Rule

    root = tempfile.mkdtemp(prefix="verity-empty-")
    spark.createDataFrame([], ITEMS_DDL).write.parquet(f"{root}/pump_parts.parquet")
    rule = Rule(0, "DQ_001", "NULL_CHECK", "PLANT_DB", "STAGE", "PUMP_PARTS", "MSDSNUM", threshold=None)
    dup = Rule(1, "DQ_002", "DUPLICATE_CHECK", "PLANT_DB", "STAGE", "PUMP_PARTS", "ITEMNUM")
    out = evaluate(spark, ParquetCatalog(spark, root), [rule, dup], full_spec(sample=False))
    assert [(o.status, o.total, o.ratio) for o in out] == [("PASS", 0, 0.0), ("PASS", 0, 0.0)]


def test_records_have_all_columns(spark):
    rows = [cfg("DQ_001", "MSDSNUM")]
    log = tempfile.mkdtemp(prefix="verity-log-") + "/log"
    out = suites.extended_daily_run(spark, _folder(spark, rows, CATALOG), "2024-01-15", log_path=log)
    assert out.columns == RESULT_COLUMNS
    rec = out.collect()[0]
    assert rec["source_location"] == "PLANT_DB.STAGE.PUMP_PARTS" and rec["execution_mode"] == "INCREMENTAL"
    assert rec["rule_expression"] == "MSDSNUM IS NOT NULL"


@pytest.mark.parametrize("day", ["2024-03-15"])
def test_json_suite_breach_carries_diagnostic(spark, sf001, day):
    recs = suites.json_suite_run(spark, sf001, log_path=tempfile.mkdtemp(prefix="verity-log-") + "/log").collect()
    dup = [r for r in recs if r["rule_type"] == "DUPLICATE_CHECK" and r["column_name"] == "ITEMNUM"][0]
    info = json.loads(dup["error_message"])
    assert info["reason"] == "DUPLICATE_THRESHOLD_BREACH" and info["duplicate_groups"] == dup["failed_record_count"]
    assert all(r["execution_mode"] == "FULL" for r in recs)


def test_late_recheck_equals_daily_runs_over_arrived_rows(spark, sf0001):
    as_of = "2024-03-15"
    root = tempfile.mkdtemp(prefix="verity-arrived-")
    catalog = ParquetCatalog(spark, sf0001)
    arrived = catalog.table("item_loads").filter(F.col("loaded_at") < F.lit("2024-03-16 00:00:00").cast("timestamp_ntz"))
    arrived.coalesce(1).write.parquet(f"{root}/item_loads.parquet")
    for name in ["dq_config", "dq_rules", "safety_sheets"]:
        catalog.table(name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    log = tempfile.mkdtemp(prefix="verity-late-") + "/log"
    recheck = suites.late_arrival_recheck(spark, sf0001, as_of, log_path=log)
    days = sorted({r["run_date"] for r in recheck.select("run_date").distinct().collect()})
    assert days and max(days) < D(2024, 3, 15)
    cols = [c for c in RUN_INDEPENDENT_COLUMNS if c not in ("failed_sample_data",)]
    for day in [days[0], days[len(days) // 2], days[-1]]:
        daily = suites.audit_records(spark, root, day.isoformat()).filter(F.upper("table_name") == "ITEM_LOADS")
        custom = F.col("rule_type") == "CUSTOM_SQL"
        got = recheck.filter((F.col("run_date") == F.lit(day)) & ~custom).select(*cols)
        want = daily.filter(~custom).select(*cols)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_suite_and_config_forms_agree(spark, sf001):
    from verity.sources import config as cfg

    suite_side = suites.suite_rule_list(spark, sf001)
    catalog = ParquetCatalog(spark, sf001)
    flat = cfg.suite_rules(catalog.table("dq_suites")).filter(F.col("is_active") == F.lit(True))
    as_config = flat.select(
        "family", "database_name", "schema_name", "table_name", "rule_id", "column_names",
        F.coalesce(F.col("min_length").cast("double"), F.col("min_value")).alias("min_value"),
        "max_value", "threshold", "severity", "is_active", "created_by",
        F.lit(None).cast("timestamp_ntz").alias("create_date"), F.lit(None).cast("string").alias("pattern"),
        F.lit(None).cast("string").alias("custom_sql"), F.lit("groups").alias("duplicate_mode"),
    )
    inline = flat.select("rule_id", F.col("rule_type").alias("rule_name")).distinct()
    config_side = cfg.config_rules(as_config, catalog.table("dq_rules").unionByName(inline).dropDuplicates(["rule_id"]))
    spec = runs.full_spec(sample=False)
    a = runs.evaluate(spark, catalog, suite_side, spec)
    b = runs.evaluate(spark, ParquetCatalog(spark, sf001), config_side, spec)
    key = lambda o: (o.rule.rule_id, o.rule.table_name.upper(), o.rule.column_names, o.total, o.failed, o.status)
    assert sorted(map(key, a)) == sorted(map(key, b))


def test_rule_failing_at_run_time_becomes_error_alone(spark):
    rows = [
        cfg("DQ_001", "MSDSNUM", threshold=0.2),
        cfg("DQ_003", "LOTTYPE", lo=0, hi=1),
        cfg("DQ_003", "MSDSNUM", lo=800, hi=1000),
    ]
    out = suites.daily_suite(spark, _folder(spark, rows, CATALOG), "2024-01-15").collect()
    assert [r["rule_status"] for r in out] == ["PASS", "ERROR", "FAIL"]
    assert [r["failed_record_count"] for r in out] == [2, 0, 2]
    assert out[1]["total_record_count"] == 10


def test_full_suite_scores_equal_brute_force(spark, sf001):
    catalog = ParquetCatalog(spark, sf001)
    rules = suites.suite_rule_list(spark, sf001)
    scores = suites.full_suite(spark, sf001).collect()
    assert len(scores) == len(rules)
    for rule, rec in zip(sorted(rules, key=lambda r: r.ordinal), scores):
        table = catalog.table(rule.table_name)
        assert rec["total_record_count"] == table.count()
        if rule.rule_type == "DUPLICATE_CHECK":
            expected = duplicates.duplicate_groups(table, [c.lower() for c in rule.columns]).count()
        else:
            expected = violations(table, rule.rule_type, rule.column_names, as_of=D.today(),
                                  min_value=rule.min_value, max_value=rule.max_value).count()
        assert rec["failed_record_count"] == expected, rec
        assert rec["rule_status"] == ("FAIL" if expected / rec["total_record_count"] > rule.effective_threshold else "PASS")


def test_caller_supplied_resolver(spark):
    from tests.fixtures import items
    from verity.rules import Rule
    from verity.sources.tables import ResolverCatalog

    frames = {("PLANT_DB", "STAGE", "PUMP_PARTS"): items(spark)}
    catalog = ResolverCatalog(spark, lambda db, schema, table: frames[(db, schema, table.upper())])
    rule = Rule(0, "DQ_001", "NULL_CHECK", "PLANT_DB", "STAGE", "pump_parts", "MSDSNUM", threshold=0.2)
    missing = Rule(1, "DQ_001", "NULL_CHECK", "PLANT_DB", "STAGE", "NOPE", "MSDSNUM")
    out = runs.evaluate(spark, catalog, [rule, missing], runs.extended_spec("2024-01-15", sample=False))
    assert [(o.status, o.total, o.failed) for o in out] == [("PASS", 10, 2), ("ERROR", None, 0)]


def test_late_recheck_returns_only_its_own_records(spark, sf0001):
    log = tempfile.mkdtemp(prefix="verity-late-") + "/log"
    first = suites.late_arrival_recheck(spark, sf0001, "2024-03-15", log_path=log).count()
    second = suites.late_arrival_recheck(spark, sf0001, "2024-03-15", log_path=log).count()
    assert first == second > 0
    assert spark.read.parquet(log).count() == 2 * first


def test_daily_run_over_tables_of_the_session(spark):
    """Control tables, target and result log are all found by table name; another schema is a missing table."""
    from verity.sources.tables import SessionCatalog

    name = "plant_" + uuid.uuid4().hex[:8]
    root = tempfile.mkdtemp(prefix="verity-session-")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{root}'")
    rows = [cfg("DQ_001", "MSDSNUM", threshold=0.2), cfg("DQ_011", None, sql="SELECT * FROM pump_parts WHERE msdsnum IS NULL")]
    here = [(r[0], "SPARK_CATALOG", name.upper(), *r[3:]) for r in rows]
    folder = _folder(spark, here + [rows[0]], CATALOG)
    for table in ("dq_config", "dq_rules", "pump_parts"):
        folder.table(table).write.saveAsTable(f"{name}.{table}")
    out = suites.extended_daily_run(spark, SessionCatalog(spark, name), "2024-01-15", log_path=f"{name}.results")
    got = [(r["rule_status"], r["total_record_count"], r["failed_record_count"]) for r in out.orderBy("query_id").collect()]
    assert got == [("PASS", 10, 2), ("FAIL", 10, 3), ("ERROR", None, 0)]
    assert spark.table(f"{name}.results").count() == 3
