"""Control-table jobs: config validation, catalog, suites, merges, staging."""

import tempfile

import pytest
from pyspark.sql import functions as F

from verity.jobs import config, gates, volume
from verity.schemas import ITEM_LOADS_SCHEMA
from verity.sources.staging import SchemaMismatch, read_declared


def test_config_validation_problems(spark, sf001):
    got = {(r["rule_id"], r["column_names"], r["problem"]) for r in config.config_validation(spark, sf001).collect()}
    assert ("DQ_009", "BATCH_ID", "bad_pattern") in got
    assert ("DQ_099", "ITEMNUM", "unknown_rule_id") in got
    assert ("DQ_012", "LOAD_DATE", "unsupported_type") in got
    assert ("DQ_001", "WAREHOUSE_BIN", "missing_column") in got
    assert ("DQ_004", "ITEMNUM", "missing_parameter") in got
    assert ("DQ_011", None, "not_a_query") in got
    assert ("DQ_001", "LOTTYPE", "missing_threshold") in got
    assert ("DQ_001", "PART_NO", "missing_table") in got


def test_config_validation_lists_exactly_the_problems(spark):
    """A small made-up config with one problem in each of three rows, and one clean row."""
    from verity.plans.config_checks import config_validation
    from verity.schemas import CONFIG_SCHEMA
    from verity.sources.tables import ResolverCatalog

    def row(rule_id, column, pattern=None, sql=None, table="PARTS"):
        return ("F", "PLANT_DB", "STAGE", table, rule_id, column, None, None, 0.0, "LOW", True, "me", None, pattern, sql, None)

    config_rows = spark.createDataFrame([
        row("R9", "code", pattern="a)|(b"), row("R9", "code", pattern="a|b"), row("R9", "CODE ", pattern="a|b", table="parts"),
        row("Q1", None, sql="SELECT * FROM not_there"), row("Q1", None, sql="SELECT 1) AS a, (SELECT 2"), row("X", "code"),
    ], CONFIG_SCHEMA)
    catalog = spark.createDataFrame(
        [("R9", "REGEX_CHECK"), ("Q1", "CUSTOM_SQL"), ("X", "NULL_CHECK"), ("X", "RANGE_CHECK")], "rule_id string, rule_name string"
    )
    tables = ResolverCatalog(spark, lambda db, schema, name: {"parts": spark.createDataFrame([("a",)], "code string")}[name])
    got = sorted((r["table_name"], r["rule_id"], r["problem"]) for r in config_validation(spark, config_rows, catalog, tables).collect())
    assert got == [
        ("PARTS", "Q1", "not_a_query"), ("PARTS", "R9", "bad_pattern"), ("PARTS", "X", "ambiguous_rule_id"),
        ("parts", "R9", "repeated_rule"),
    ]


def test_repeated_rows_reported_once_per_copy(spark, data_root):
    got = [r for r in config.config_validation(spark, f"{data_root}/odd").collect() if r["problem"] == "repeated_rule"]
    assert len(got) == 3  # one of them differs from its copy in the case of names only


def test_catalog_rejects_ids_with_two_names(spark, data_root):
    odd = f"{data_root}/odd"
    check = {r["rule_id"]: r for r in config.catalog_check(spark, odd).collect()}
    assert check["DQ_006"]["names"] == 2
    assert config.resolve_rules(spark, odd).filter(F.col("rule_id") == "DQ_006").count() == 0


def test_suite_merge_is_an_upsert(spark, sf001):
    merged = config.suite_config_merge(spark, sf001)
    base = config.active_rules(spark, sf001)
    assert merged.count() >= spark.read.parquet(f"{sf001}/dq_config.parquet").count()
    assert base.count() > 0
    diff = config.suite_config_diff(spark, sf001)
    assert set(diff.select("side").distinct().toPandas()["side"]) <= {"suite", "config"}


def test_staging_rejects_wrong_schema(spark, sf001):
    bad = tempfile.mkdtemp(prefix="verity-bad-") + "/raw"
    spark.read.parquet(f"{sf001}/item_loads.parquet").withColumn("extra", F.lit(1)).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, bad, ITEM_LOADS_SCHEMA)


def test_staging_rejects_one_file_without_a_column(spark, sf001):
    raw = tempfile.mkdtemp(prefix="verity-bad-") + "/raw"
    loads = spark.read.parquet(f"{sf001}/item_loads.parquet").limit(10)
    loads.write.parquet(raw)
    loads.drop("description").write.mode("append").parquet(raw)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, raw, ITEM_LOADS_SCHEMA)


def test_staging_replaces_only_its_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="verity-stage-") + "/staged"
    first = gates.stage_daily_load(spark, sf001, "2024-03-14", out_path=out).count()
    second = gates.stage_daily_load(spark, sf001, "2024-03-15", out_path=out).count()
    again = gates.stage_daily_load(spark, sf001, "2024-03-15", out_path=out).count()
    assert second == again
    from verity.sources.versioned import read_latest

    assert read_latest(spark, out, "load_date").count() == first + second
    assert spark.read.parquet(out).count() == first + 2 * second


def test_volume_upsert_is_repeatable(spark, sf001):
    out = volume.volume_history_upsert(spark, sf001)
    assert out.filter(F.upper("table_name") == "ITEM_LOADS").groupBy("load_date").count().filter("count > 1").count() == 0


def test_quarantine_and_gate(spark, sf001):
    q = gates.quarantine_violations(spark, sf001)
    assert q.filter(F.size("failed_rules") == 0).count() == 0
    v = gates.batch_quality_gate(spark, sf001)
    assert v.filter(F.col("accepted") != (F.col("failed_rules") == 0)).count() == 0


def test_json_suite_file_matches_keys_case_insensitively(spark):
    import json

    from verity.sources.config import read_suites, suite_rules

    # A suite file made up for this test, in the nested JSON layout, with some settings keys in upper case.
    suite = {
        "family": "stores", "database": "PLANT_DB", "schema": "STAGE", "table": "Valve_Stock",
        "table_rules": [{"rule_id": "R70", "rule": "DUPLICATE_CHECK", "columns": ["SHELF", " BIN_NO"], "threshold": 0.05}],
        "columns": [
            {"column": "PRESSURE", "rules": [
                {"rule_id": "R10", "rule": "NULL_CHECK", "threshold": 0.01},
                {"rule_id": "R30", "rule": "RANGE_CHECK", "min_value": 2, "max_value": 16, "threshold": 0.1},
            ]},
            {"column": "SHELF", "rules": [{"rule_id": "R40", "rule": "MIN_LENGTH_CHECK", "min_length": 3}]},
        ],
        "IS_ACTIVE": True, "CREATED_BY": "stock team", "CREATED_DATE": "2023-06-30",
    }
    path = tempfile.mkdtemp(prefix="verity-json-") + "/suite.json"
    with open(path, "w") as fh:
        json.dump(suite, fh, indent=2)
    flat = suite_rules(read_suites(spark, path, fmt="json")).orderBy("kind_pos", "group_pos", "rule_pos").collect()
    assert [r["rule_id"] for r in flat] == ["R10", "R30", "R40", "R70"]
    assert flat[0]["is_active"] is True and flat[0]["created_by"] == "stock team" and flat[0]["severity"] is None
    assert flat[1]["min_value"] == 2.0 and flat[2]["min_length"] == 3 and flat[2]["threshold"] == 0.0
    assert flat[3]["column_names"] == "SHELF, BIN_NO"


def test_gates_write_each_row_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="verity-gate-") + "/gate"
    verdicts = gates.batch_quality_gate(spark, sf001, out_path=out)
    rows = spark.read.parquet(f"{out}/rows")
    assert rows.count() == spark.read.parquet(f"{sf001}/item_loads.parquet").count()
    rejected = verdicts.filter(~F.col("accepted")).select("batch_id")
    assert rows.filter(~F.col("accepted")).select("batch_id").distinct().count() == rejected.count()
    qout = tempfile.mkdtemp(prefix="verity-quar-") + "/q"
    quarantined = gates.quarantine_violations(spark, sf001, out_path=qout).count()
    day = spark.read.parquet(f"{sf001}/item_loads.parquet").filter(F.col("load_date") == "2024-03-15").count()
    clean = spark.read.parquet(f"{qout}/gate=clean").count()
    assert clean + quarantined == day


def test_catalogs_resolve_names_case_insensitively(spark, sf001):
    from verity.sources.tables import MissingTable, ParquetCatalog, SessionCatalog

    files = ParquetCatalog(spark, sf001)
    assert files.resolve("ASSET_DB", "RAW", "Item_Loads").count() == spark.read.parquet(f"{sf001}/item_loads.parquet").count()
    with pytest.raises(MissingTable):
        files.resolve("ASSET_DB", "RAW", "LEGACY_PARTS")
    with pytest.raises(MissingTable):
        ParquetCatalog(spark, sf001, "ASSET_DB.RAW").table("OTHER_DB.RAW.ITEM_LOADS")
    spark.read.parquet(f"{sf001}/safety_sheets.parquet").createOrReplaceTempView("safety_sheets")
    session = SessionCatalog(spark)
    assert session.table("SAFETY_SHEETS").count() > 0
    for table in ("SAFETY_SHEETS", "NO_SUCH_TABLE"):  # a view of the session is in no schema
        with pytest.raises(MissingTable):
            session.resolve("ASSET_DB", "RAW", table)


def _norm_cols(text):
    if text is None:
        return None
    return ", ".join(p.strip().upper() for p in text.split(",") if p.strip())


def _suite_rows(spark, root):
    return [r.asDict() for r in config.json_suite_rules(spark, root).collect()]


def test_suite_config_diff_brute_force(spark, sf001):
    suite = {(r["table_name"].upper(), r["rule_id"], _norm_cols(r["column_names"]))
             for r in _suite_rows(spark, sf001) if r["is_active"] is True}
    conf = {(r["table_name"].upper(), r["rule_id"], _norm_cols(r["column_names"]))
            for r in config.active_rules(spark, sf001).collect()}
    want = {k + ("suite",) for k in suite - conf} | {k + ("config",) for k in conf - suite}
    got = {tuple(r) for r in config.suite_config_diff(spark, sf001).collect()}
    assert got == want


def test_suite_config_merge_brute_force(spark, data_root):
    for root in [f"{data_root}/sf0.01", f"{data_root}/odd"]:
        suite = _suite_rows(spark, root)
        ident = lambda r: (r["database_name"].upper(), r["schema_name"].upper(), r["table_name"].upper(), r["rule_id"], _norm_cols(r["column_names"]))
        latest = {}
        for r in suite:  # rows come in suite order; the last one of an identity wins
            latest[ident(r)] = r
        base = [r.asDict() for r in spark.read.parquet(f"{root}/dq_config.parquet").collect()]
        want = []
        for row in base:
            s = latest.get(ident(row))
            if s is not None:
                row = dict(row, min_value=float(s["min_length"]) if s["min_length"] is not None else s["min_value"],
                           max_value=s["max_value"], threshold=s["threshold"] if s["threshold"] is not None else 0.0,
                           severity=s["severity"], is_active=s["is_active"], created_by=s["created_by"])
            want.append(row)
        matched = {ident(r) for r in base}
        for key, s in latest.items():
            if key not in matched:
                want.append(dict(family=s["family"], database_name=s["database_name"], schema_name=s["schema_name"],
                                 table_name=s["table_name"], rule_id=s["rule_id"], column_names=s["column_names"],
                                 min_value=float(s["min_length"]) if s["min_length"] is not None else s["min_value"],
                                 max_value=s["max_value"], threshold=s["threshold"], severity=s["severity"],
                                 is_active=s["is_active"], created_by=s["created_by"], create_date=None,
                                 pattern=None, custom_sql=None, duplicate_mode=None))
        got = [r.asDict() for r in config.suite_config_merge(spark, root).collect()]
        order = lambda d: tuple(sorted((str(k), str(v)) for k, v in d.items()))
        extra = sorted(set(map(order, got)) - set(map(order, want)))
        lacking = sorted(set(map(order, want)) - set(map(order, got)))
        assert (extra, lacking) == ([], []), (root, extra, lacking)
        assert sorted(map(order, got)) == sorted(map(order, want))


def test_upsert_counts_twice_changes_nothing(spark, sf001):
    from verity.operators import volume as vol

    history = spark.read.parquet(f"{sf001}/volume_history.parquet")
    counts = vol.daily_counts(spark.read.parquet(f"{sf001}/item_loads.parquet"))
    once = vol.upsert_counts(history, counts, "ITEM_LOADS")
    twice = vol.upsert_counts(once, counts, "ITEM_LOADS")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_tables_in_bare_folders(spark, sf001):
    from verity.sources.tables import ParquetCatalog

    root = tempfile.mkdtemp(prefix="verity-bare-")
    spark.read.parquet(f"{sf001}/safety_sheets.parquet").write.parquet(f"{root}/safety_sheets")
    assert ParquetCatalog(spark, root).resolve("X", "Y", "Safety_Sheets").count() == spark.read.parquet(f"{sf001}/safety_sheets.parquet").count()


def test_replaced_partitions_may_become_empty(spark):
    from verity.sources.versioned import read_replaced, replace_partitions

    out = tempfile.mkdtemp(prefix="verity-replace-") + "/out"
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n long, part string")
    replace_partitions(rows.filter("part = 'none'"), out, "part", ["a"])
    assert read_replaced(spark, out, "part").count() == 0
    replace_partitions(rows, out, "part", ["a", "b"])
    replace_partitions(rows.filter("n = 2"), out, "part", ["a"])
    assert sorted(r["n"] for r in read_replaced(spark, out, "part").collect()) == [2, 3]
    replace_partitions(rows.limit(0), out, "part", ["a"])
    assert [r["n"] for r in read_replaced(spark, out, "part").collect()] == [3]


def test_a_day_without_loads_is_staged_and_gated_as_empty(spark, sf001):
    assert gates.stage_daily_load(spark, sf001, "2030-01-01").count() == 0
    assert gates.quarantine_violations(spark, sf001, "2030-01-01").count() == 0


def test_run_records_leave_out_runs_whose_id_begins_alike(spark):
    from verity.schemas import RESULT_SCHEMA
    from verity.sources.results_log import run_records

    log = tempfile.mkdtemp(prefix="verity-log-") + "/log"
    ids = spark.createDataFrame([("day-00001",), ("day-retry-00001",)], "query_id string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA if f.name != "query_id"]
    ids.select("query_id", *others).write.parquet(log)
    assert [r["query_id"] for r in run_records(spark, log, "day").collect()] == ["day-00001"]
