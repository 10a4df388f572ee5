"""Streams stopped and restarted give the same per-day counts as batch runs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from verity.operators.volume import daily_volume_counts
from verity.plans import gates
from verity.rules import Rule
from verity.schemas import ITEM_LOADS_SCHEMA
from verity.streaming import daily_validation, volume_counts

D = dt.date
T = dt.datetime


def made_up_loads():
    # Rows invented for the test: two days, one late arrival, one re-delivery, a NULL date.
    return [
        (1, "A-1", "x", 0, "LOT", 0, 5, 0, D(2024, 1, 1), T(2024, 1, 1, 3), "B1"),
        (2, "A-2", "", 1, "LOT", 0, None, 0, D(2024, 1, 1), T(2024, 1, 1, 4), "B1"),
        (3, "a-3", "yy", 2, "LOT", 0, 7, 0, D(2024, 1, 2), T(2024, 1, 2, 5), "B2"),
        (3, "a-3", "yy", 2, "LOT", 0, 7, 0, D(2024, 1, 2), T(2024, 1, 2, 5), "B2"),
        (4, "A-4", None, 1, "LOT", 0, 9, 0, D(2024, 1, 1), T(2024, 1, 3, 6), "B3"),
        (5, None, "zzz", 0, "LOT", 0, 1, 0, None, T(2024, 1, 3, 7), "B3"),
    ]


def rules():
    base = dict(database_name="DB", schema_name="RAW", table_name="ITEM_LOADS", threshold=0.0)
    return [
        Rule(0, "DQ_001", "NULL_CHECK", column_names="MSDSNUM", **base),
        Rule(1, "DQ_007", "EMPTY_STRING_CHECK", column_names="DESCRIPTION", **base),
        Rule(2, "DQ_009", "REGEX_CHECK", column_names="ITEMNUM", pattern="[A-Z]-[0-9]", **base),
        Rule(3, "DQ_003", "RANGE_CHECK", column_names="ROTATING", min_value=0.0, max_value=1.0, **base),
    ]


def run_two_phases(spark, rows, start):
    src = tempfile.mkdtemp(prefix="verity-src-") + "/in"
    ckpt = tempfile.mkdtemp(prefix="verity-ckpt-")
    first, second = rows[:3], rows[3:]
    spark.createDataFrame(first, ITEM_LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start(src, ckpt).awaitTermination()
    spark.createDataFrame(second, ITEM_LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start(src, ckpt).awaitTermination()
    start(src, ckpt).awaitTermination()


def test_daily_validation_stream_equals_batch(spark):
    rows = made_up_loads()
    template = spark.createDataFrame([], ITEM_LOADS_SCHEMA)
    checks = daily_validation.dedupe_checks(gates.plan_row_checks(spark, template, rules(), D(2024, 1, 15)))
    sink = tempfile.mkdtemp(prefix="verity-sink-") + "/out"
    run_two_phases(spark, rows, lambda src, ck: daily_validation.start(spark, src, ITEM_LOADS_SCHEMA, checks, ck, sink, files_per_trigger=1))
    got = {(r["load_date"], r["rule_id"]): (r["total_record_count"], r["failed_record_count"]) for r in daily_validation.counts_by_rule(spark, sink, checks).collect()}
    assert got[(D(2024, 1, 1), "DQ_001")] == (3, 1)
    assert got[(D(2024, 1, 1), "DQ_007")] == (3, 1)
    assert got[(D(2024, 1, 2), "DQ_009")] == (2, 2)
    assert got[(D(2024, 1, 2), "DQ_003")] == (2, 2)
    assert len(got) == 8


def test_volume_stream_equals_batch(spark):
    rows = made_up_loads()
    ledger = tempfile.mkdtemp(prefix="verity-ledger-") + "/ledger"
    run_two_phases(spark, rows, lambda src, ck: volume_counts.start(spark, src, ITEM_LOADS_SCHEMA, ck, ledger, files_per_trigger=1))
    got = {r["load_date"]: (r["rows"], r["records"]) for r in volume_counts.daily_counts(spark, ledger).collect()}
    batch = daily_volume_counts(spark.createDataFrame(rows, ITEM_LOADS_SCHEMA)).filter(F.col("load_date").isNotNull())
    want = {r["load_date"]: (r["record_count"], r["distinct_records"]) for r in batch.collect()}
    assert got == want == {D(2024, 1, 1): (3, 3), D(2024, 1, 2): (2, 1)}


def test_changed_rules_start_their_own_counts(spark):
    template = spark.createDataFrame([], ITEM_LOADS_SCHEMA)
    src = tempfile.mkdtemp(prefix="verity-src-") + "/in"
    checkpoint, sink = tempfile.mkdtemp(prefix="verity-ckpt-"), tempfile.mkdtemp(prefix="verity-sink-")
    spark.createDataFrame(made_up_loads(), ITEM_LOADS_SCHEMA).coalesce(1).write.parquet(src)

    def counts(rule):
        checks = gates.plan_row_checks(spark, template, [rule], D(2024, 1, 15))
        daily_validation.start(spark, src, ITEM_LOADS_SCHEMA, checks, checkpoint, sink).awaitTermination()
        return {r["load_date"]: r["failed_record_count"] for r in daily_validation.counts_by_rule(spark, sink, checks).collect()}

    nulls, blanks = rules()[:2]
    assert counts(nulls)[D(2024, 1, 1)] == 1
    narrow = rules()[3]
    assert counts(narrow) == {D(2024, 1, 1): 0, D(2024, 1, 2): 2}
    assert counts(blanks)[D(2024, 1, 1)] == 1
