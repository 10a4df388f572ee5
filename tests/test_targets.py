"""Jobs over all configured targets, against small independent calculations."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from verity.jobs import drift, suites
from verity.plans import runs
from verity.rules import Rule
from verity.sources.tables import ResolverCatalog


def test_hotspots_add_up_to_the_day(spark, sf001):
    found = drift.failure_hotspots(spark, sf001)
    day = suites.daily_suite(spark, sf001).filter("upper(table_name) = 'ITEM_LOADS' AND rule_status != 'ERROR'")
    failed = {(r["rule_id"], r["column_name"], r["rule_expression"]): r["failed_record_count"] for r in day.collect()}
    sums = found.groupBy("rule_id", "column_name", "rule_expression", "segment_column").agg(F.sum("failed").alias("n"))
    rows = sums.collect()
    assert len(rows) % 6 == 0 and rows
    assert all(failed[(r["rule_id"], r["column_name"], r["rule_expression"])] == r["n"] for r in rows)


def _loads(spark):
    """Made up for the test: two schemas with a table of one name, dated by the minute."""
    start = dt.datetime(2024, 3, 14, 22)
    rows = [(n, None if n % 3 else n, start + dt.timedelta(minutes=40 * n)) for n in range(12)]
    loads = spark.createDataFrame(rows, "id int, amount int, at timestamp_ntz")
    return {("A", "RAW", "LOADS"): loads, ("A", "STAGE", "LOADS"): loads.filter("id > 6"), ("A", "RAW", "OTHER"): loads}


def test_days_of_a_timestamp_column_equal_daily_runs(spark):
    catalog = ResolverCatalog(spark, lambda *name: _loads(spark)[tuple(name)])
    rule = Rule(0, "R", "NULL_CHECK", database_name="A", schema_name="RAW", table_name="LOADS", column_names="amount", threshold=0.0)
    dates, days = {"A.RAW.LOADS": "at"}, [dt.date(2024, 3, 14), dt.date(2024, 3, 15)]
    spec = runs.RunSpec(days[-1], daily=False, by_day=True, date_columns=dates)
    together = {o.group[0]: (o.total, o.failed, o.sample) for o in runs.evaluate(spark, catalog, [rule], spec)}
    for day in days:
        (alone,) = runs.evaluate(spark, catalog, [rule], runs.extended_spec(day, date_columns=dates))
        assert together[day] == (alone.total, alone.failed, alone.sample)
