"""Values and names that used to stop a run: text that is no number, odd columns, foreign views."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from verity.operators.scoring import wide_check_metrics
from verity.plans import gates, runs
from verity.plans.scoring import catalog_query, query_error
from verity.rules import Rule
from verity.sources.tables import MissingTable, ResolverCatalog

DAY = dt.date(2024, 3, 14)
NEXT = dt.date(2024, 3, 15)
TABLE = dict(database_name="PLANT_DB", schema_name="STAGE", table_name="READINGS", threshold=0.0)
RANGE = Rule(0, "R1", "RANGE_CHECK", column_names="amount", min_value=0.0, max_value=10.0, **TABLE)
NULLS = Rule(1, "R2", "NULL_CHECK", column_names="amount", **TABLE)


def readings(spark):
    """Made up for the test: amounts kept as text, one of them unreadable on the second day."""
    rows = [("a", "3", DAY), ("a", "11.5", DAY), ("b", "4", NEXT), ("b", "n/a", NEXT), ("b", None, NEXT)]
    return spark.createDataFrame(rows, "batch_id string, amount string, load_date date")


def test_a_bad_value_is_an_error_of_its_own_day_only(spark):
    catalog = ResolverCatalog(spark, lambda *name: readings(spark))
    by_day = runs.evaluate(spark, catalog, [RANGE, NULLS], runs.RunSpec(as_of=NEXT, daily=False, by_day=True))
    got = {(o.group[0], o.rule.rule_id): (o.status, o.failed if o.error is None else 0) for o in by_day}
    want = {}
    for day in (DAY, NEXT):
        for o in runs.evaluate(spark, catalog, [RANGE, NULLS], runs.extended_spec(day)):
            want[(day, o.rule.rule_id)] = (o.status, o.failed if o.error is None else 0)
    assert got == want
    assert want == {(DAY, "R1"): ("FAIL", 1), (DAY, "R2"): ("PASS", 0), (NEXT, "R1"): ("ERROR", 0), (NEXT, "R2"): ("FAIL", 1)}


def test_gates_finish_despite_a_bad_value(spark):
    df = readings(spark)
    planned = gates.plan_row_checks(spark, df, [RANGE, NULLS], NEXT)
    assert [p.rule.rule_id for p in gates.readable_checks(df, planned)] == ["R2"]
    assert {r["batch_id"]: r["failed_rules"] for r in gates.batch_verdicts(df, planned).collect()} == {"a": 1, "b": 2}


def test_maps_and_dotted_names_keep_their_samples(spark):
    df = readings(spark).withColumn("tags", F.create_map(F.lit("k"), F.col("batch_id"))).withColumn("a.b", F.lit(1))
    catalog = ResolverCatalog(spark, lambda *name: df)
    out = runs.evaluate(spark, catalog, [NULLS], runs.extended_spec(NEXT))[0]
    assert out.failed == 1
    assert json.loads(out.sample) == [
        {"batch_id": "b", "amount": None, "load_date": "2024-03-15", "tags": {"k": "b"}, "a.b": 1}
    ]


def test_custom_queries_never_read_a_foreign_view(spark):
    spark.range(7).createOrReplaceTempView("readings")
    catalog = ResolverCatalog(spark, lambda *name: {"readings": readings(spark)}[name[-1]])
    query = "SELECT * FROM readings r WHERE r.amount RLIKE '^[0-9]{1,2}$'"
    assert catalog_query(catalog, query).count() == 2
    spark.catalog.dropTempView("readings")


def test_tables_of_custom_queries_have_one_to_three_parts(spark):
    def resolve(database, schema, table):
        return {("db", "raw", "readings"): readings(spark), ("db", "raw", "limits"): spark.range(2)}[database, schema, table]

    catalog = ResolverCatalog(spark, resolve)
    texts = [
        "SELECT /* FROM DB.RAW.nothing 😀 */ readings.*, 'FROM DB.RAW.Readings' AS note FROM {0}Readings WHERE EXISTS "
        "(SELECT 1 FROM {0}`LIMITS` l WHERE l.id = 1) -- JOIN DB.RAW.other",
        "WITH limits AS (SELECT 1 AS one) SELECT r.* FROM {0}readings AS r, limits, (SELECT 2 FROM {0}readings LIMIT 1)",
    ]
    for text in texts:
        found = [catalog_query(catalog, text.format(form), "db", "raw").collect() for form in ("", "RAW.", "DB.RAW.", "`DB` . raw.")]
        assert len(found[0]) == 5 and all(rows == found[0] for rows in found)
        assert "note" not in found[0][0] or found[0][0]["note"] == "FROM DB.RAW.Readings"
        for form in ("STAGE.", "DB.STAGE.", "OTHER.RAW."):
            with pytest.raises(MissingTable):
                catalog_query(catalog, text.format(form), "db", "raw")


def test_only_a_single_query_is_a_query(spark):
    assert query_error(spark, "SELECT * FROM no_such_table;") is None
    assert query_error(spark, "WITH a AS (SELECT 1 AS x) SELECT x FROM a") is None
    for text in ("SELECT 1) AS a, (SELECT 2", "DROP TABLE x", "SELECT 1; SELECT 2", "INSERT INTO t SELECT 1"):
        assert query_error(spark, text), text


def test_metrics_without_checks(spark):
    assert wide_check_metrics(readings(spark), []).first()["_total"] == 5
