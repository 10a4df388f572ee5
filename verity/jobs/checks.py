"""Ready-made single-rule jobs over the item-master loads.

Each job takes ``(spark, source_dir)`` plus keyword parameters with the
defaults of the standard rule set and returns a DataFrame. ``source_dir`` holds
one ``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.operators import checks
from verity.operators.duplicates import diagnostic_frame, duplicate_groups as dup_groups, duplicate_rows as dup_rows
from verity.operators.scoring import wide_check_metrics
from verity.plans.scoring import catalog_query
from verity.sources import slices
from verity.sources.slices import as_date
from verity.sources.tables import open_catalog

ITEMS = "item_loads"
DEFAULT_AS_OF = "2024-03-15"
ITEM_CODE_PATTERN = "[A-Z]{3,4}-[0-9]{4,8}"

# Items pointing at a safety-sheet number that no sheet carries.
ORPHAN_MSDS_SQL = (
    "SELECT i.* FROM item_loads i WHERE i.msdsnum IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM safety_sheets s WHERE s.msdsnum = i.msdsnum)"
)


def items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item-master loads of a source folder."""
    return open_catalog(spark, source_dir).table(ITEMS)


def table_scan(spark: SparkSession, source_dir: str, name: str = "ASSET_DB.RAW.ITEM_LOADS") -> DataFrame:
    """All rows of a table named by its three-part name (case-insensitive)."""
    return open_catalog(spark, source_dir).table(name)


def daily_slice(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Item loads of one load day."""
    return slices.daily_slice(items(spark, source_dir), as_of)


def total_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the item loads, the denominator of every rule."""
    return slices.total_count(items(spark, source_dir), "ITEM_LOADS")


def null_check(spark: SparkSession, source_dir: str, column: str = "msdsnum") -> DataFrame:
    """Item-load rows whose ``column`` is NULL."""
    return checks.violations(items(spark, source_dir), "NULL_CHECK", column)


def range_check(spark: SparkSession, source_dir: str, column: str = "msdsnum", min_value=100000, max_value=150000) -> DataFrame:
    """Item-load rows whose ``column`` lies below ``min_value`` or above ``max_value`` (bounds and NULL pass)."""
    return checks.violations(items(spark, source_dir), "RANGE_CHECK", column, min_value=min_value, max_value=max_value)


def min_length_check(spark: SparkSession, source_dir: str, column: str = "description", min_value=3) -> DataFrame:
    """Item-load rows whose text is shorter than ``min_value`` characters, untrimmed (NULL passes)."""
    return checks.violations(items(spark, source_dir), "MIN_LENGTH_CHECK", column, min_value=min_value)


def max_length_check(spark: SparkSession, source_dir: str, column: str = "description", max_value=4000) -> DataFrame:
    """Item-load rows whose text is longer than ``max_value`` characters (NULL passes)."""
    return checks.violations(items(spark, source_dir), "MAX_LENGTH_CHECK", column, max_value=max_value)


def exact_length_check(spark: SparkSession, source_dir: str, column: str = "itemnum", min_value=12) -> DataFrame:
    """Item-load rows whose text length differs from ``min_value`` (NULL passes)."""
    return checks.violations(items(spark, source_dir), "EXACT_LENGTH_CHECK", column, min_value=min_value)


def empty_string_check(spark: SparkSession, source_dir: str, column: str = "description") -> DataFrame:
    """Item-load rows whose text is empty once spaces are trimmed (NULL and tabs pass)."""
    return checks.violations(items(spark, source_dir), "EMPTY_STRING_CHECK", column)


def positive_check(spark: SparkSession, source_dir: str, column: str = "msdsnum") -> DataFrame:
    """Item-load rows whose number is zero or negative (NULL passes)."""
    return checks.violations(items(spark, source_dir), "POSITIVE_CHECK", column)


def regex_check(spark: SparkSession, source_dir: str, column: str = "itemnum", pattern: str = ITEM_CODE_PATTERN) -> DataFrame:
    """Item-load rows whose text does not match ``pattern`` over its whole length (NULL passes)."""
    return checks.violations(items(spark, source_dir), "REGEX_CHECK", column, pattern=pattern)


def not_future_date_check(spark: SparkSession, source_dir: str, column: str = "load_date", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Item-load rows dated after ``as_of`` (NULL passes)."""
    return checks.violations(items(spark, source_dir), "NOT_FUTURE_DATE_CHECK", column, as_of=as_date(as_of))


def violation_counts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failures of five rules on one day's loads, all counted in one scan."""
    day = slices.daily_slice(items(spark, source_dir), as_of)
    specs = [
        ("RANGE_CHECK", "MSDSNUM", {"min_value": 100000.0, "max_value": 150000.0}),
        ("MIN_LENGTH_CHECK", "DESCRIPTION", {"min_value": 3.0}),
        ("REGEX_CHECK", "ITEMNUM", {"pattern": ITEM_CODE_PATTERN}),
        ("NULL_CHECK", "MSDSNUM", {}),
        ("EMPTY_STRING_CHECK", "DESCRIPTION", {}),
    ]
    preds = [(i, checks.check_predicate(day, kind, col, **params)) for i, (kind, col, params) in enumerate(specs)]
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("rule_type"),
                F.lit(col).alias("column_name"),
                F.col("_total").alias("total_record_count"),
                F.col(f"_f{i}").alias("failed_record_count"),
            )
            for i, (kind, col, _) in enumerate(specs)
        ]
    )
    return wide_check_metrics(day, preds).select(F.inline(entries))


def threshold_verdict(spark: SparkSession, source_dir: str, thresholds=(0.0, 0.01, 0.02, 0.05, 0.1), min_value=3) -> DataFrame:
    """Minimum-length rule on descriptions scored at several thresholds in one scan."""
    df = items(spark, source_dir)
    return checks.scores_at(df, checks.check_predicate(df, "MIN_LENGTH_CHECK", "description", min_value=min_value), list(thresholds))


def duplicate_groups(spark: SparkSession, source_dir: str, keys=("itemnum", "load_date")) -> DataFrame:
    """Key values of the item loads occurring on two rows or more, with their row counts."""
    return dup_groups(items(spark, source_dir), list(keys))


def duplicate_rows(spark: SparkSession, source_dir: str, keys=("itemnum", "load_date")) -> DataFrame:
    """Every item-load row whose full key repeats, all copies included."""
    return dup_rows(items(spark, source_dir), list(keys))


def duplicate_diagnostic(spark: SparkSession, source_dir: str, key: str = "itemnum", threshold: float = 0.0) -> DataFrame:
    """Breach description of a duplicate rule on item codes; empty when within threshold."""
    return diagnostic_frame(items(spark, source_dir), [key], threshold, key.upper())


def failure_sample(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` violations with the smallest record ids of the day's msdsnum range rule."""
    day = slices.daily_slice(items(spark, source_dir), as_of)
    bad = checks.violations(day, "RANGE_CHECK", "msdsnum", min_value=100000, max_value=150000)
    return bad.orderBy(F.col("record_id").asc_nulls_last()).limit(k)


def custom_sql_check(spark: SparkSession, source_dir: str, query: str = ORPHAN_MSDS_SQL) -> DataFrame:
    """Rows a user query returns; each is a violation of the custom rule."""
    catalog = open_catalog(spark, source_dir)
    return catalog_query(catalog, query)


def unexpected_flag(df: DataFrame):
    """User check: ``rotating`` is neither 0 nor 1 (NULL passes)."""
    return ~F.col("rotating").isin(0, 1)


def custom_rule(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """A user-supplied check scored on the whole table like a built-in rule."""
    return checks.score(items(spark, source_dir), unexpected_flag, threshold, "CUSTOM RULE")



# Expected-result SQL (DuckDB dialect) stating what each job returns; the tests run
# it over the same tables, registered as views under their names.
DAY = "DATE '2024-03-15'"
TABLE_SCAN_SQL = "SELECT * FROM item_loads"
DAILY_SLICE_SQL = f"SELECT * FROM item_loads WHERE load_date = {DAY}"
TOTAL_COUNT_SQL = "SELECT 'ITEM_LOADS' AS table_name, count(*) AS total_record_count FROM item_loads"
NULL_CHECK_SQL = "SELECT * FROM item_loads WHERE msdsnum IS NULL"
RANGE_CHECK_SQL = "SELECT * FROM item_loads WHERE msdsnum < 100000 OR msdsnum > 150000"
MIN_LENGTH_CHECK_SQL = "SELECT * FROM item_loads WHERE length(description) < 3"
MAX_LENGTH_CHECK_SQL = "SELECT * FROM item_loads WHERE length(description) > 4000"
EXACT_LENGTH_CHECK_SQL = "SELECT * FROM item_loads WHERE length(itemnum) <> 12"
EMPTY_STRING_CHECK_SQL = "SELECT * FROM item_loads WHERE trim(description, ' ') = ''"
POSITIVE_CHECK_SQL = "SELECT * FROM item_loads WHERE msdsnum <= 0"
REGEX_CHECK_SQL = "SELECT * FROM item_loads WHERE NOT regexp_full_match(itemnum, '[A-Z]{3,4}-[0-9]{4,8}')"
NOT_FUTURE_DATE_CHECK_SQL = f"SELECT * FROM item_loads WHERE load_date > {DAY}"
VIOLATION_COUNTS_SQL = f"""
WITH d AS (SELECT * FROM item_loads WHERE load_date = {DAY})
SELECT 'RANGE_CHECK' AS rule_type, 'MSDSNUM' AS column_name, count(*) AS total_record_count,
       count(*) FILTER (WHERE msdsnum < 100000 OR msdsnum > 150000) AS failed_record_count FROM d
UNION ALL SELECT 'MIN_LENGTH_CHECK', 'DESCRIPTION', count(*), count(*) FILTER (WHERE length(description) < 3) FROM d
UNION ALL SELECT 'REGEX_CHECK', 'ITEMNUM', count(*),
       count(*) FILTER (WHERE NOT regexp_full_match(itemnum, '[A-Z]{{3,4}}-[0-9]{{4,8}}')) FROM d
UNION ALL SELECT 'NULL_CHECK', 'MSDSNUM', count(*), count(*) FILTER (WHERE msdsnum IS NULL) FROM d
UNION ALL SELECT 'EMPTY_STRING_CHECK', 'DESCRIPTION', count(*), count(*) FILTER (WHERE trim(description, ' ') = '') FROM d
"""
THRESHOLD_VERDICT_SQL = """
WITH c AS (SELECT count(*) AS t, count(*) FILTER (WHERE length(description) < 3) AS f FROM item_loads),
     th(threshold) AS (VALUES (0.0), (0.01), (0.02), (0.05), (0.1)),
     s AS (SELECT CAST(threshold AS DOUBLE) AS threshold, t, f,
                  CASE WHEN t > 0 THEN f / t ELSE 0.0 END AS ratio FROM c, th)
SELECT threshold, t AS total_record_count, f AS failed_record_count, t - f AS passed_record_count,
       ratio AS failure_percentage, ratio > threshold AS is_threshold_breached,
       CASE WHEN ratio > threshold THEN 'FAIL' ELSE 'PASS' END AS rule_status
FROM s
"""
DUPLICATE_GROUPS_SQL = """
SELECT itemnum, load_date, count(*) AS row_count FROM item_loads
GROUP BY itemnum, load_date HAVING count(*) > 1
"""
DUPLICATE_ROWS_SQL = """
SELECT i.* FROM item_loads i
JOIN (SELECT itemnum, load_date FROM item_loads WHERE itemnum IS NOT NULL AND load_date IS NOT NULL
      GROUP BY itemnum, load_date HAVING count(*) > 1) k
  ON i.itemnum = k.itemnum AND i.load_date = k.load_date
"""
DUPLICATE_DIAGNOSTIC_SQL = """
WITH g AS (SELECT count(*) AS n FROM (SELECT itemnum FROM item_loads GROUP BY itemnum HAVING count(*) > 1)),
     t AS (SELECT count(*) AS n FROM item_loads)
SELECT 'DUPLICATE_THRESHOLD_BREACH' AS reason, 'ITEMNUM' AS columns_checked, g.n AS duplicate_groups,
       t.n AS total_count, round_even(g.n / t.n, 4) AS failure_percentage, 0.0 AS threshold_allowed
FROM g, t WHERE t.n > 0 AND g.n / t.n > 0
"""
FAILURE_SAMPLE_SQL = f"""
SELECT * FROM item_loads WHERE load_date = {DAY} AND (msdsnum < 100000 OR msdsnum > 150000)
ORDER BY record_id LIMIT 5
"""
CUSTOM_SQL_CHECK_SQL = ORPHAN_MSDS_SQL
CUSTOM_RULE_SQL = """
WITH c AS (SELECT count(*) AS t, count(*) FILTER (WHERE rotating NOT IN (0, 1)) AS f FROM item_loads),
     s AS (SELECT t, f, CASE WHEN t > 0 THEN f / t ELSE 0.0 END AS ratio FROM c)
SELECT 'CUSTOM RULE' AS rule_expression, 0.01 AS threshold, t AS total_record_count, f AS failed_record_count,
       t - f AS passed_record_count, ratio AS failure_percentage,
       CASE WHEN ratio > 0.01 THEN 'FAIL' ELSE 'PASS' END AS rule_status, ratio > 0.01 AS is_threshold_breached
FROM s
"""
