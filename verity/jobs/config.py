"""Jobs over the control tables: active rules, rule resolution, suite
flattening, catalog and config checks, coverage, suite/config diff and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verity.plans import config_checks
from verity.schemas import CONFIG_SCHEMA
from verity.session import scratch_dir
from verity.sources import config as cfg
from verity.sources.tables import open_catalog

SUITE_RULE_COLUMNS = [
    "family",
    "database_name",
    "schema_name",
    "table_name",
    "rule_kind",
    "rule_id",
    "rule_type",
    "column_names",
    "min_value",
    "max_value",
    "min_length",
    "threshold",
    "severity",
    "is_active",
    "created_by",
]


def _config(spark: SparkSession, source_dir: str) -> DataFrame:
    return cfg.conform(open_catalog(spark, source_dir).table("dq_config"), CONFIG_SCHEMA)


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_catalog(spark, source_dir).table("dq_rules")


def _suite_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return cfg.suite_rules(open_catalog(spark, source_dir).table("dq_suites"))


def active_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Config rows switched on, repeats kept."""
    return cfg.active_rules(_config(spark, source_dir))


def resolve_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Config rows (all of them) with their catalog type; unknown ids left out."""
    return cfg.resolve_rules(_config(spark, source_dir), _catalog(spark, source_dir))


def json_suite_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested suites flattened to one rule per row, suite settings copied."""
    return _suite_rules(spark, source_dir).select(*SUITE_RULE_COLUMNS)


def catalog_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog rule id: listings, names and whether its type is supported."""
    return config_checks.catalog_check(_catalog(spark, source_dir))


def config_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems of the active config found from metadata alone."""
    return config_checks.config_validation(
        spark, _config(spark, source_dir), _catalog(spark, source_dir), open_catalog(spark, source_dir)
    )


def rule_coverage(spark: SparkSession, source_dir: str, table: str = "item_loads") -> DataFrame:
    """Active rules per column of a source table, zero included."""
    return config_checks.rule_coverage(_config(spark, source_dir), open_catalog(spark, source_dir).table(table), table)


def suite_config_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules present in only one of the active suites and the active config."""
    return config_checks.suite_config_diff(_suite_rules(spark, source_dir), _config(spark, source_dir))


def suite_config_merge(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Upsert the flattened suites into the rule config by rule identity.

    The merged config is written as a new table version at ``out_path``, which
    must not exist yet (the input table is never rewritten), and read back.
    """
    merged = config_checks.suite_config_merge(_suite_rules(spark, source_dir), _config(spark, source_dir))
    out_path = out_path or scratch_dir(spark, "dq_config")
    merged.coalesce(1).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)



# Expected-result SQL (DuckDB dialect) stating what each job returns.
RULE_TYPE_LIST = (
    "'NULL_CHECK', 'DUPLICATE_CHECK', 'RANGE_CHECK', 'MIN_LENGTH_CHECK', 'MAX_LENGTH_CHECK', "
    "'EXACT_LENGTH_CHECK', 'EMPTY_STRING_CHECK', 'POSITIVE_CHECK', 'REGEX_CHECK', "
    "'NOT_FUTURE_DATE_CHECK', 'CUSTOM_SQL'"
)
ACTIVE_RULES_SQL = "SELECT * FROM dq_config WHERE is_active"
RESOLVE_RULES_SQL = """
WITH c AS (SELECT rule_id, max(rule_name) AS rule_type FROM dq_rules WHERE rule_id IS NOT NULL
           GROUP BY rule_id HAVING count(DISTINCT rule_name) <= 1)
SELECT d.*, c.rule_type FROM dq_config d JOIN c ON d.rule_id = c.rule_id
"""
CATALOG_CHECK_SQL = f"""
SELECT rule_id, count(*) AS listed, count(DISTINCT rule_name) AS names,
       bool_and(coalesce(rule_name IN ({RULE_TYPE_LIST}), false)) AS supported
FROM dq_rules GROUP BY rule_id
"""
RULE_COVERAGE_SQL = """
WITH cols AS (SELECT column_name FROM (DESCRIBE item_loads)),
     used AS (SELECT upper(trim(x)) AS k
              FROM (SELECT unnest(string_split(column_names, ',')) AS x FROM dq_config
                    WHERE is_active AND upper(table_name) = 'ITEM_LOADS')
              WHERE trim(x) <> '')
SELECT c.column_name, count(u.k) AS active_rules FROM cols c LEFT JOIN used u ON upper(c.column_name) = u.k
GROUP BY c.column_name
"""
JSON_SUITE_RULES_SQL = """
SELECT s.family, s.database AS database_name, s.schema AS schema_name, s."table" AS table_name,
       'column' AS rule_kind, r.r.rule_id AS rule_id, r.r."rule" AS rule_type, c.c."column" AS column_names,
       r.r.min_value AS min_value, r.r.max_value AS max_value, r.r.min_length AS min_length,
       coalesce(r.r.threshold, 0.0) AS threshold, s.severity, s.is_active, s.created_by
FROM dq_suites s, unnest(s.columns) AS c(c), unnest(c.c.rules) AS r(r)
UNION ALL
SELECT s.family, s.database, s.schema, s."table", 'table', t.t.rule_id, t.t."rule",
       array_to_string(list_transform(t.t."columns", lambda x: trim(x)), ', '),
       NULL, NULL, NULL, coalesce(t.t.threshold, 0.0), s.severity, s.is_active, s.created_by
FROM dq_suites s, unnest(s.table_rules) AS t(t)
"""
