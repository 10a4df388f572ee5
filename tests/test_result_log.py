"""Result-log analytics on a small made-up log: reruns, gaps and NULL identities."""

import datetime as dt

from verity.operators import result_log
from verity.schemas import RESULT_COLUMNS, RESULT_SCHEMA

T = dt.datetime


def record(day, hour, status, column="C", query="q", ratio=0.1):
    # A made-up audit record: only identity, status, times and fraction matter here.
    values = dict.fromkeys(RESULT_COLUMNS)
    values.update(
        rule_id="DQ_001", rule_type="NULL_CHECK", database_name="DB", schema_name="S", table_name="T",
        column_name=column, rule_expression="C IS NOT NULL", rule_status=status, failure_percentage=ratio,
        start_time=T(2024, 1, day, hour), end_time=T(2024, 1, day, hour, 5), query_id=f"{query}{day}{hour}",
        execution_mode="INCREMENTAL", severity=" high",
    )
    return tuple(values[c] for c in RESULT_COLUMNS)


def log(spark):
    rows = [
        record(1, 1, "FAIL"), record(2, 1, "PASS"), record(2, 2, "FAIL"),  # rerun on day 2 turns FAIL
        record(3, 1, "FAIL"), record(5, 1, "FAIL"), record(6, 1, "ERROR"),
        record(1, 1, "FAIL", column=None), record(2, 1, "FAIL", column=None),
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_streaks_and_flips(spark):
    df = log(spark)
    streaks = sorted((r["column_name"] or "", r["first_day"].day, r["days"]) for r in result_log.breach_streaks(df).collect())
    assert streaks == [("", 1, 2), ("C", 1, 3), ("C", 5, 1)]
    flips = {r["column_name"]: (r["run_days"], r["flips"]) for r in result_log.status_flips(df).collect()}
    assert flips["C"] == (5, 1) and flips[None] == (2, 0)


def test_dedup_keeps_latest_rerun(spark):
    days = result_log.dedup_by_day(log(spark)).filter("column_name = 'C'").count()
    assert days == 5
    sev = {(r["run_day"].day, r["severity"]): r["failed"] for r in result_log.severity_summary(log(spark)).collect()}
    assert sev[(2, "HIGH")] == 2
