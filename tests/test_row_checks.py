"""Row checks, duplicates and volume measures on hand-made edge rows."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import AS_OF, items
from verity.operators import checks, duplicates, volume
from verity.operators.scoring import check_metrics
from verity.sources.slices import daily_slice

CASES = [
    # (rule type, column, params, failures in the slice, failures in the table)
    ("NULL_CHECK", "msdsnum", {}, 2, 3),
    ("RANGE_CHECK", "msdsnum", {"min_value": 800, "max_value": 1000}, 2, 3),
    ("RANGE_CHECK", "msdsnum", {"min_value": None, "max_value": 1000}, 1, 1),
    ("MIN_LENGTH_CHECK", "itemnum", {"min_value": 4}, 1, 1),
    ("MAX_LENGTH_CHECK", "itemnum", {"max_value": 4}, 2, 2),
    ("EXACT_LENGTH_CHECK", "itemnum", {"min_value": 4}, 3, 3),
    ("EMPTY_STRING_CHECK", "description", {}, 2, 2),
    ("POSITIVE_CHECK", "rotating", {}, 3, 3),
    ("REGEX_CHECK", "itemnum", {"pattern": "[A-Z][0-9]{3}"}, 3, 3),
    ("NOT_FUTURE_DATE_CHECK", "load_date", {}, 0, 1),
]


@pytest.mark.parametrize("kind,column,params,in_slice,in_table", CASES)
def test_violation_counts(spark, kind, column, params, in_slice, in_table):
    table = items(spark)
    day = daily_slice(table, AS_OF)
    assert checks.violations(day, kind, column, as_of=AS_OF, **params).count() == in_slice
    assert checks.violations(table, kind, column, as_of=AS_OF, **params).count() == in_table


def test_unanchored_pattern_would_undercount(spark):
    table = items(spark)
    partial = table.filter(F.col("itemnum").isNotNull() & ~F.col("itemnum").rlike("[A-Z][0-9]{3}")).count()
    assert partial == 1


def test_shared_scan_equals_separate_counts(spark):
    table = items(spark)
    preds = [(i, checks.check_predicate(table, k, c, as_of=AS_OF, **p)) for i, (k, c, p, _, _) in enumerate(CASES)]
    rows = {r["check"]: (r["total"], r["failed"]) for r in check_metrics(table, preds).collect()}
    for i, (k, c, p, _, expected) in enumerate(CASES):
        assert rows[i] == (12, expected)


def test_duplicate_groups_and_rows(spark):
    table = items(spark)
    day = daily_slice(table, AS_OF)
    assert duplicates.duplicate_groups(day, ["itemnum"]).count() == 2
    assert duplicates.duplicate_groups(table, ["itemnum"]).count() == 3
    assert duplicates.duplicate_rows(day, ["itemnum"]).count() == 3
    assert duplicates.duplicate_rows(table, ["itemnum"]).count() == 5
    m = duplicates.duplicate_metrics(table, ["itemnum"]).collect()[0]
    assert (m["groups"], m["rows"]) == (3, 5)


def test_duplicate_rows_hot_keys_split(spark):
    table = items(spark)
    for per_split in (1, 2, 3, 100):
        out = duplicates.duplicate_rows(table, ["itemnum"], rows_per_split=per_split)
        assert out.count() == 5
        assert out.filter("itemnum = 'A100'").count() == 3


def test_null_key_groups_but_never_matches(spark):
    rows = [("a",), ("a",), ("a",), ("b",), (None,), (None,)]
    df = spark.createDataFrame(rows, "k STRING")
    assert duplicates.duplicate_groups(df, ["k"]).count() == 2
    assert duplicates.duplicate_rows(df, ["k"]).count() == 3


def test_volume_drop_days(spark):
    table = items(spark)
    out = {r["load_date"].isoformat(): r for r in volume.volume_drop(table, AS_OF.replace(day=14), AS_OF.replace(day=17)).collect()}
    assert out["2024-01-15"]["volume_drop"] == pytest.approx(-9.0)
    assert out["2024-01-14"]["volume_drop"] == 0.0
    assert out["2024-01-17"]["volume_drop"] == 1.0


def test_volume_fluctuation_and_trailing_average(spark):
    row = volume.volume_fluctuation(items(spark), "ITEMS", AS_OF).collect()[0]
    assert (row["today_count"], row["yesterday_count"]) == (10, 1)
    assert row["trailing_average"] == pytest.approx(5.5)


def test_threshold_boundary_passes(spark):
    table = items(spark)
    pred = checks.check_predicate(table, "NULL_CHECK", "msdsnum")
    day = daily_slice(table, AS_OF)
    assert checks.score(day, pred, 0.2, "x").collect()[0]["rule_status"] == "PASS"
    assert checks.score(table, pred, 0.2, "x").collect()[0]["rule_status"] == "FAIL"


def test_user_rule_as_dataframe(spark):
    table = items(spark)
    row = checks.score(table, lambda df: df.filter(F.col("rotating") < 0), None, "CUSTOM RULE").collect()[0]
    assert (row["total_record_count"], row["failed_record_count"], row["threshold"]) == (12, 1, 0.0)
