"""Checks and merges of the rule config itself.

The rule config, the catalog and the suites are small control tables; these
jobs shape them with DataFrame operations. Facts that need table metadata or
Spark's parser (does a table or column exist, is a pattern valid, is a text a
single query) are computed once per distinct value on the driver and joined
back as small lookup frames, whose size is bounded by the config itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.plans.scoring import PatternCheck, query_error
from verity.rules import RULE_TYPES
from verity.schemas import CONFIG_COLUMNS
from verity.sources import config as cfg
from verity.sources.tables import TableCatalog


def normalized_columns(c: Column) -> Column:
    """Column list as an identity: items trimmed, upper-cased, joined by ', '."""
    items = F.filter(F.transform(F.split(c, ","), lambda x: F.upper(F.trim(x))), lambda x: x != "")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(items, ", "))


def column_items(c: Column) -> Column:
    """Column list as an array of upper-cased, trimmed names."""
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.upper(F.trim(x))), lambda x: x != "")


def catalog_check(catalog: DataFrame) -> DataFrame:
    """Per catalog rule id: how often listed, how many names, whether supported."""
    supported = F.coalesce(F.col("rule_name").isin(*RULE_TYPES), F.lit(False))
    return catalog.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_distinct("rule_name").alias("names"),
        F.bool_and(supported).alias("supported"),
    )


def _table_lookup(spark: SparkSession, tables: TableCatalog, names: list[str]) -> DataFrame:
    rows = []
    for name in names:
        try:
            cols = [c.upper() for c in tables.table(name).columns]
            rows.append((name, True, cols))
        except LookupError:
            rows.append((name, False, []))
    schema = T.StructType(
        [
            T.StructField("_table", T.StringType()),
            T.StructField("_exists", T.BooleanType()),
            T.StructField("_columns", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _flag_lookup(spark: SparkSession, values: list[str], ok) -> DataFrame:
    schema = T.StructType([T.StructField("_value", T.StringType()), T.StructField("_ok", T.BooleanType())])
    return spark.createDataFrame([(v, ok(v)) for v in values], schema)


def config_validation(spark: SparkSession, config: DataFrame, catalog: DataFrame, tables: TableCatalog) -> DataFrame:
    """One row per active config row and problem found before reading any data."""
    base = cfg.active_rules(config).withColumn("_pos", F.monotonically_increasing_id())
    # An id listed with two different names has no single type: it is known,
    # but no type-specific problem can be judged for it.
    known = (
        catalog.filter(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(F.max("rule_name").alias("_type"), F.count_distinct("rule_name").alias("_names"))
        .withColumn("_type", F.when(F.col("_names") <= 1, F.col("_type")))
        .withColumn("_names", F.coalesce(F.col("_names"), F.lit(0)))
    )
    rows = base.join(known, on="rule_id", how="left").withColumn("_table", F.upper(F.concat_ws(".", "database_name", "schema_name", "table_name")))

    meta = rows.select("_table", "pattern", "custom_sql", "_type").distinct().collect()
    table_names = sorted({r["_table"] for r in meta if r["_table"]})
    patterns = sorted({r["pattern"] for r in meta if r["pattern"] and r["_type"] == "REGEX_CHECK"})
    queries = sorted({r["custom_sql"] for r in meta if r["custom_sql"] and r["_type"] == "CUSTOM_SQL"})
    pattern_check = PatternCheck(spark)
    pattern_check.prime(patterns)
    table_info = _table_lookup(spark, tables, table_names)
    pattern_info = _flag_lookup(spark, patterns, lambda p: pattern_check.error(p) is None).withColumnRenamed("_value", "pattern").withColumnRenamed("_ok", "_pattern_ok")
    query_info = _flag_lookup(spark, queries, lambda q: query_error(spark, q) is None).withColumnRenamed("_value", "custom_sql").withColumnRenamed("_ok", "_query_ok")

    enriched = (
        rows.join(F.broadcast(table_info), on="_table", how="left")
        .join(F.broadcast(pattern_info), on="pattern", how="left")
        .join(F.broadcast(query_info), on="custom_sql", how="left")
    )
    kind = F.col("_type")
    missing_param = (
        ((kind == "RANGE_CHECK") & F.col("min_value").isNull() & F.col("max_value").isNull())
        | (kind.isin("MIN_LENGTH_CHECK", "EXACT_LENGTH_CHECK") & F.col("min_value").isNull())
        | ((kind == "MAX_LENGTH_CHECK") & F.col("max_value").isNull())
        | ((kind == "REGEX_CHECK") & (F.coalesce(F.col("pattern"), F.lit("")) == ""))
        | ((kind == "CUSTOM_SQL") & (F.trim(F.coalesce(F.col("custom_sql"), F.lit(""))) == ""))
    )
    listed = column_items(F.col("column_names"))
    missing_column = F.col("_exists") & F.exists(listed, lambda c: ~F.array_contains(F.col("_columns"), c))
    names = ("database_name", "schema_name", "table_name")
    same = [F.upper(c) if c in names else normalized_columns(F.col(c)) if c == "column_names" else F.col(c) for c in CONFIG_COLUMNS]
    w = Window.partitionBy(*same).orderBy("table_name", "column_names", "_pos")
    enriched = enriched.withColumn("_copy", F.row_number().over(w))
    repeated = F.col("_copy") > 1
    problems = [
        ("unknown_rule_id", F.col("_names").isNull()),
        ("ambiguous_rule_id", F.col("_names") > 1),
        ("unsupported_type", (F.col("_names") == 1) & ~F.coalesce(kind.isin(*RULE_TYPES), F.lit(False))),
        ("missing_table", ~F.col("_exists")),
        ("missing_column", missing_column),
        ("missing_parameter", missing_param),
        ("bad_pattern", (kind == "REGEX_CHECK") & (F.col("_pattern_ok") == F.lit(False))),
        ("not_a_query", (kind == "CUSTOM_SQL") & (F.col("_query_ok") == F.lit(False))),
        ("missing_threshold", F.col("threshold").isNull()),
        ("repeated_rule", repeated),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in problems])
    return enriched.select(
        "table_name", "rule_id", "column_names", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("problem")
    )


def rule_coverage(config: DataFrame, table: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``table``: how many active config rules name it."""
    spark = table.sparkSession
    columns = spark.createDataFrame([(c, c.upper()) for c in table.columns], "column_name string, _key string")
    named = (
        cfg.active_rules(config)
        .filter(F.upper(F.col("table_name")) == F.lit(table_name.upper()))
        .select(F.explode(column_items(F.col("column_names"))).alias("_key"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("active_rules"))
    )
    return columns.join(named, on="_key", how="left").select(
        "column_name", F.coalesce(F.col("active_rules"), F.lit(0)).cast("bigint").alias("active_rules")
    )


def suite_config_diff(suite_rules: DataFrame, config: DataFrame) -> DataFrame:
    """Rule identities present in only one of the suites (active) and the config (active)."""
    ident = ["table_name", "rule_id", "column_names"]
    suites = (
        suite_rules.filter(F.col("is_active") == F.lit(True))
        .select(F.upper("table_name").alias("table_name"), "rule_id", normalized_columns(F.col("column_names")).alias("column_names"))
        .distinct()
        .withColumn("_suite", F.lit(True))
    )
    configured = (
        cfg.active_rules(config)
        .select(F.upper("table_name").alias("table_name"), "rule_id", normalized_columns(F.col("column_names")).alias("column_names"))
        .distinct()
        .withColumn("_config", F.lit(True))
    )
    cond = reduce(lambda a, b: a & b, [suites[c].eqNullSafe(configured[c]) for c in ident])
    both = suites.join(configured, cond, "full_outer")
    return both.select(
        *[F.coalesce(suites[c], configured[c]).alias(c) for c in ident],
        F.when(configured["_config"].isNull(), F.lit("suite")).otherwise(F.lit("config")).alias("side"),
        suites["_suite"],
        configured["_config"],
    ).filter(F.col("_suite").isNull() | F.col("_config").isNull()).select(*ident, "side")


def suite_config_merge(suite_rules: DataFrame, config: DataFrame) -> DataFrame:
    """The config after upserting every suite rule by rule identity.

    Identity: database, schema and table (case-insensitive), rule id and the
    normalized column list. The last suite rule of an identity wins; matched
    config rows take its bounds, threshold, severity, active flag and author;
    unmatched suite rules are added; other config rows stay as they are.
    """
    ident = ["_db", "_schema", "_table", "rule_id", "_cols"]

    def keyed(df):
        return (
            df.withColumn("_db", F.upper("database_name"))
            .withColumn("_schema", F.upper("schema_name"))
            .withColumn("_table", F.upper("table_name"))
            .withColumn("_cols", normalized_columns(F.col("column_names")))
        )

    order = [F.desc(c) for c in cfg.SUITE_ORDER]
    latest = (
        keyed(suite_rules)
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*ident).orderBy(*order)))
        .filter(F.col("_rn") == 1)
        .select(
            *ident,
            F.col("family").alias("s_family"),
            F.col("database_name").alias("s_database_name"),
            F.col("schema_name").alias("s_schema_name"),
            F.col("table_name").alias("s_table_name"),
            F.col("column_names").alias("s_column_names"),
            F.coalesce(F.col("min_length").cast("double"), F.col("min_value")).alias("s_min_value"),
            F.col("max_value").alias("s_max_value"),
            F.coalesce(F.col("threshold"), F.lit(0.0)).alias("s_threshold"),
            F.col("severity").alias("s_severity"),
            F.col("is_active").alias("s_is_active"),
            F.col("created_by").alias("s_created_by"),
            F.lit(True).alias("_from_suite"),
        )
    )
    current = keyed(config).withColumn("_from_config", F.lit(True))
    cond = reduce(lambda a, b: a & b, [current[c].eqNullSafe(latest[c]) for c in ident])
    joined = current.join(latest, cond, "full_outer")
    matched = joined["_from_suite"].isNotNull()
    fresh = joined["_from_config"].isNull()

    def pick(name, suite_col=None):
        if suite_col is None:
            return F.when(fresh, F.lit(None)).otherwise(current[name]).alias(name)
        return F.when(matched, F.col(suite_col)).otherwise(current[name]).alias(name)

    def ident_pick(name):
        return F.when(fresh, F.col(f"s_{name}")).otherwise(current[name]).alias(name)

    return joined.select(
        ident_pick("family"),
        ident_pick("database_name"),
        ident_pick("schema_name"),
        ident_pick("table_name"),
        F.coalesce(current["rule_id"], latest["rule_id"]).alias("rule_id"),
        ident_pick("column_names"),
        pick("min_value", "s_min_value"),
        pick("max_value", "s_max_value"),
        pick("threshold", "s_threshold"),
        pick("severity", "s_severity"),
        pick("is_active", "s_is_active"),
        pick("created_by", "s_created_by"),
        pick("create_date"),
        pick("pattern"),
        pick("custom_sql"),
        pick("duplicate_mode"),
    )
