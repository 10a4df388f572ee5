"""Properties on random small tables (values generated for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from verity.operators import checks, duplicates
from verity.operators.scoring import check_metrics

DDL = "code STRING, amount BIGINT, day DATE"
codes = st.one_of(st.none(), st.sampled_from(["AB-12", "ab-12", " AB-12", "", "  ", "XY-9999", "Z"]))
amounts = st.one_of(st.none(), st.integers(min_value=-3, max_value=12))
days = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 6)))
tables = st.lists(st.tuples(codes, amounts, days), min_size=0, max_size=40)

RULES = [
    ("NULL_CHECK", "code", {}),
    ("RANGE_CHECK", "amount", {"min_value": 0, "max_value": 9}),
    ("RANGE_CHECK", "amount", {"min_value": None, "max_value": 4}),
    ("MIN_LENGTH_CHECK", "code", {"min_value": 2}),
    ("MAX_LENGTH_CHECK", "code", {"max_value": 5}),
    ("EXACT_LENGTH_CHECK", "code", {"min_value": 5}),
    ("EMPTY_STRING_CHECK", "code", {}),
    ("POSITIVE_CHECK", "amount", {}),
    ("REGEX_CHECK", "code", {"pattern": "[A-Z]{2}-[0-9]+"}),
    ("NOT_FUTURE_DATE_CHECK", "day", {}),
]
AS_OF = dt.date(2024, 1, 3)


def python_fails(kind, value, params):
    """The rule semantics restated in plain Python, for comparison."""
    if kind == "NULL_CHECK":
        return value is None
    if value is None:
        return False
    if kind == "RANGE_CHECK":
        lo, hi = params["min_value"], params["max_value"]
        return (lo is not None and value < lo) or (hi is not None and value > hi)
    if kind == "MIN_LENGTH_CHECK":
        return len(value) < params["min_value"]
    if kind == "MAX_LENGTH_CHECK":
        return len(value) > params["max_value"]
    if kind == "EXACT_LENGTH_CHECK":
        return len(value) != params["min_value"]
    if kind == "EMPTY_STRING_CHECK":
        return value.strip(" ") == ""
    if kind == "POSITIVE_CHECK":
        return value <= 0
    if kind == "REGEX_CHECK":
        import re

        return re.fullmatch(params["pattern"], value) is None
    return value > AS_OF


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, parts=st.integers(min_value=1, max_value=4))
def test_shared_scan_matches_plain_semantics(spark, rows, parts):
    df = spark.createDataFrame(rows, DDL).repartition(parts)
    index = {"code": 0, "amount": 1, "day": 2}
    preds = [(i, checks.check_predicate(df, k, c, as_of=AS_OF, **p)) for i, (k, c, p) in enumerate(RULES)]
    got = {r["check"]: (r["total"], r["failed"]) for r in check_metrics(df, preds).collect()}
    for i, (k, c, p) in enumerate(RULES):
        want = sum(python_fails(k, row[index[c]], p) for row in rows)
        assert got[i] == (len(rows), want), (k, c, p)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, parts=st.integers(min_value=1, max_value=4))
def test_duplicate_counts_match_plain_semantics(spark, rows, parts):
    df = spark.createDataFrame(rows, DDL).repartition(parts)
    keys = [(r[0], r[2]) for r in rows]
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    groups = sum(1 for n in counts.values() if n > 1)
    dup_rows = sum(n for k, n in counts.items() if n > 1 and None not in k)
    assert duplicates.duplicate_groups(df, ["code", "day"]).count() == groups
    assert duplicates.duplicate_rows(df, ["code", "day"], rows_per_split=2).count() == dup_rows
    m = duplicates.duplicate_metrics(df, ["code", "day"]).collect()
    assert (m[0]["groups"], m[0]["rows"]) == (groups, dup_rows) if m else groups == 0
