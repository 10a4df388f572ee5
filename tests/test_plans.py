"""Physical plans: one Parquet scan for all row checks, filters pushed, no Python UDFs."""

import datetime as dt

from verity.jobs import checks
from verity.operators.checks import check_predicate
from verity.operators.profiling import column_profile
from verity.operators.scoring import wide_check_metrics
from verity.sources.slices import daily_slice
from verity.sources.tables import ParquetCatalog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_checks_share_one_scan_with_pushed_date(spark, sf001):
    day = daily_slice(ParquetCatalog(spark, sf001).table("item_loads"), "2024-03-15")
    preds = [
        (0, check_predicate(day, "NULL_CHECK", "msdsnum")),
        (1, check_predicate(day, "RANGE_CHECK", "msdsnum", min_value=1, max_value=5)),
        (2, check_predicate(day, "REGEX_CHECK", "itemnum", pattern="[A-Z]+")),
        (3, check_predicate(day, "EMPTY_STRING_CHECK", "description")),
        (4, check_predicate(day, "NOT_FUTURE_DATE_CHECK", "load_date", as_of=dt.date(2024, 3, 15))),
    ]
    plan = plan_text(wide_check_metrics(day, preds))
    assert plan.count("FileScan parquet") == 1
    assert "EqualTo(load_date,2024-03-15)" in plan
    assert "batch_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hot_keys_are_broadcast_bounded(spark, sf001):
    plan = plan_text(checks.duplicate_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" not in plan  # hot keys are chosen by their size, not by rank


def test_column_profile_groups_each_column_by_itself(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "éé"), (None, "")], "n int, t string")
    profile = column_profile(df)
    assert {tuple(r) for r in profile.collect()} == {("n", 4, 1, 2, None, None), ("t", 4, 1, 3, 0, 2)}
    assert {tuple(r) for r in column_profile(df.limit(0)).collect()} == {(c, 0, 0, 0, None, None) for c in "nt"}
    # Expand would put the values of all columns into one hash table.
    assert "Expand" not in plan_text(profile)
