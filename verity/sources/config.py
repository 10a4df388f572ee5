"""Rule config, rule catalog and nested suites as DataFrames, and as Rules.

The config table holds one row per rule applied to a table; the catalog maps a
rule id to its type; a nested suite lists column rules and table rules of one
table. All three are small control tables. They are shaped with DataFrame
operations and only the final, resolved rule list is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.rules import Rule
from verity.schemas import CONFIG_COLUMNS, CONFIG_SCHEMA, SUITE_DDL


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule config table, conformed to the config schema."""
    df = spark.read.parquet(path)
    return conform(df, CONFIG_SCHEMA)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to ``schema``; absent columns become NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


SUITE_FIELDS = [
    "family", "database", "schema", "table", "table_rules", "columns",
    "severity", "is_active", "created_by", "created_date",
]


def read_suites(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read nested suites (Parquet, or JSON files with one suite per file).

    JSON suites are read with the declared nested schema. Top-level keys are
    matched case-insensitively (``IS_ACTIVE`` is ``is_active``); keys the
    schema does not know are ignored and missing ones are NULL.
    """
    if fmt != "json":
        return spark.read.parquet(path)
    keys = spark.read.json(path, multiLine=True).columns
    spelled = {k.lower(): k for k in keys}
    declared = T.StructType.fromDDL(SUITE_DDL)
    fields = [T.StructField(spelled.get(f.name, f.name), f.dataType, True) for f in declared.fields]
    raw = spark.read.schema(T.StructType(fields)).json(path, multiLine=True)
    return raw.select(*[F.col(field.name).alias(name) for field, name in zip(fields, SUITE_FIELDS)])


def read_json_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule catalog kept as a JSON array of objects with ``RULE_ID`` and ``RULE_TYPE``."""
    raw = spark.read.schema("RULE_ID string, RULE_TYPE string").json(path, multiLine=True)
    return raw.select(F.col("RULE_ID").alias("rule_id"), F.col("RULE_TYPE").alias("rule_name"))


def active_rules(config: DataFrame) -> DataFrame:
    """Config rows switched on; false and NULL flags drop out, repeats stay."""
    return config.filter(F.col("is_active") == F.lit(True))


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per rule id with a single type.

    An id listed several times with one name counts once; an id listed with two
    different names is ambiguous and dropped.
    """
    return (
        catalog.filter(F.col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(
            F.count_distinct("rule_name").alias("_names"),
            F.max("rule_name").alias("rule_type"),
        )
        .filter(F.col("_names") <= 1)
        .select("rule_id", "rule_type")
    )


def resolve_rules(config: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog type to each config row; unknown ids drop out."""
    return config.join(clean_catalog(catalog), on="rule_id", how="inner").select(
        *CONFIG_COLUMNS, "rule_type"
    )


def suite_rules(suites: DataFrame) -> DataFrame:
    """Flatten nested suites: one row per column rule and per table rule.

    Column rules come first, then table rules, each in suite order
    (``suite_pos``, ``group_pos``, ``rule_pos`` keep that order). Suite settings
    are copied to every rule; a NULL threshold becomes 0.
    """
    base = suites.withColumn("suite_pos", F.monotonically_increasing_id())
    settings = [
        F.col("family"),
        F.col("database").alias("database_name"),
        F.col("schema").alias("schema_name"),
        F.col("table").alias("table_name"),
    ]
    tail = [
        F.col("severity"),
        F.col("is_active"),
        F.col("created_by"),
    ]
    column_rules = (
        base.select("*", F.posexplode("columns").alias("group_pos", "col_entry"))
        .select("*", F.posexplode("col_entry.rules").alias("rule_pos", "r"))
        .select(
            *settings,
            F.lit("column").alias("rule_kind"),
            F.col("r.rule_id").alias("rule_id"),
            F.col("r.rule").alias("rule_type"),
            F.col("col_entry.column").alias("column_names"),
            F.col("r.min_value").cast("double").alias("min_value"),
            F.col("r.max_value").cast("double").alias("max_value"),
            F.col("r.min_length").cast("bigint").alias("min_length"),
            F.coalesce(F.col("r.threshold").cast("double"), F.lit(0.0)).alias("threshold"),
            *tail,
            "suite_pos",
            F.lit(0).alias("kind_pos"),
            "group_pos",
            "rule_pos",
        )
    )
    table_rules = base.select("*", F.posexplode("table_rules").alias("rule_pos", "r")).select(
        *settings,
        F.lit("table").alias("rule_kind"),
        F.col("r.rule_id").alias("rule_id"),
        F.col("r.rule").alias("rule_type"),
        F.array_join(F.transform("r.columns", lambda c: F.trim(c)), ", ").alias("column_names"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        F.lit(None).cast("bigint").alias("min_length"),
        F.coalesce(F.col("r.threshold").cast("double"), F.lit(0.0)).alias("threshold"),
        *tail,
        "suite_pos",
        F.lit(1).alias("kind_pos"),
        F.lit(0).alias("group_pos"),
        "rule_pos",
    )
    return column_rules.unionByName(table_rules)


SUITE_ORDER = ["suite_pos", "kind_pos", "group_pos", "rule_pos"]


def resolve_suite_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Type of a suite rule: the catalog's, else its inline type; neither drops it."""
    known = clean_catalog(catalog).withColumnRenamed("rule_type", "_catalog_type")
    return (
        rules.join(known, on="rule_id", how="left")
        .withColumn("rule_type", F.coalesce("_catalog_type", "rule_type"))
        .drop("_catalog_type")
        .filter(F.col("rule_type").isNotNull())
    )


def config_rules(config: DataFrame, catalog: DataFrame, active_only: bool = True) -> list[Rule]:
    """Resolve config rows and collect them (a control table) as Rules in config order."""
    positioned = config.withColumn("_pos", F.monotonically_increasing_id())
    if active_only:
        positioned = active_rules(positioned)
    resolved = positioned.join(clean_catalog(catalog), on="rule_id", how="inner")
    rows = sorted(resolved.collect(), key=lambda r: r["_pos"])
    rules = []
    for i, r in enumerate(rows):
        rules.append(
            Rule(
                ordinal=i,
                rule_id=r["rule_id"],
                rule_type=r["rule_type"],
                database_name=r["database_name"],
                schema_name=r["schema_name"],
                table_name=r["table_name"],
                column_names=r["column_names"],
                min_value=r["min_value"],
                max_value=r["max_value"],
                threshold=r["threshold"],
                severity=r["severity"],
                is_active=r["is_active"],
                created_by=r["created_by"],
                pattern=r["pattern"],
                custom_sql=r["custom_sql"],
                duplicate_mode=r["duplicate_mode"],
                family=r["family"],
            )
        )
    return rules


def suite_rule_list(resolved_suite_rules: DataFrame) -> list[Rule]:
    """Collect resolved suite rules in suite order; table rules are duplicate checks."""
    rows = sorted(resolved_suite_rules.collect(), key=lambda r: tuple(r[c] for c in SUITE_ORDER))
    rules = []
    for i, r in enumerate(rows):
        is_table = r["rule_kind"] == "table"
        kind = "DUPLICATE_CHECK" if is_table else r["rule_type"]
        min_value = r["min_value"]
        if kind in ("MIN_LENGTH_CHECK", "EXACT_LENGTH_CHECK") and r["min_length"] is not None:
            min_value = float(r["min_length"])
        rules.append(
            Rule(
                ordinal=i,
                rule_id=r["rule_id"],
                rule_type=kind,
                database_name=r["database_name"],
                schema_name=r["schema_name"],
                table_name=r["table_name"],
                column_names=r["column_names"],
                min_value=min_value,
                max_value=r["max_value"],
                threshold=r["threshold"],
                severity=r["severity"],
                is_active=r["is_active"],
                created_by=r["created_by"],
                duplicate_mode="groups",
                family=r["family"],
                extra={"rule_kind": r["rule_kind"], "inline_type": r["rule_type"]},
            )
        )
    return rules

