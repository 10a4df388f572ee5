"""Fixed schemas of the engine's control tables and its sample source table.

Thresholds and bounds are DOUBLE, never FLOAT: ``7/10 > CAST(0.7 AS FLOAT)`` is
true and would flip a verdict. Counts are BIGINT. Result-log timestamps are
TIMESTAMP_NTZ; the two semi-structured result columns hold JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM_LOADS_DDL = (
    "record_id BIGINT, itemnum STRING, description STRING, rotating BIGINT, "
    "lottype STRING, capitalized BIGINT, msdsnum BIGINT, outside BIGINT, "
    "load_date DATE, loaded_at TIMESTAMP_NTZ, batch_id STRING"
)
_FLAT_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def flat_schema(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` list (all fields nullable)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _FLAT_TYPES[type_name], True))
    return T.StructType(fields)


ITEM_LOADS_SCHEMA = flat_schema(ITEM_LOADS_DDL)
ITEM_LOADS_COLUMNS = [f.name for f in ITEM_LOADS_SCHEMA.fields]

CATALOG_DDL = "rule_id STRING, rule_name STRING"
CATALOG_SCHEMA = flat_schema(CATALOG_DDL)

CONFIG_DDL = (
    "family STRING, database_name STRING, schema_name STRING, table_name STRING, "
    "rule_id STRING, column_names STRING, min_value DOUBLE, max_value DOUBLE, "
    "threshold DOUBLE, severity STRING, is_active BOOLEAN, created_by STRING, "
    "create_date TIMESTAMP_NTZ, pattern STRING, custom_sql STRING, duplicate_mode STRING"
)
CONFIG_SCHEMA = flat_schema(CONFIG_DDL)
CONFIG_COLUMNS = [f.name for f in CONFIG_SCHEMA.fields]

SUITE_DDL = (
    "family STRING, database STRING, schema STRING, table STRING, "
    "table_rules ARRAY<STRUCT<rule_id: STRING, rule: STRING, columns: ARRAY<STRING>, "
    "threshold: DOUBLE>>, "
    "columns ARRAY<STRUCT<column: STRING, rules: ARRAY<STRUCT<rule_id: STRING, "
    "rule: STRING, min_value: DOUBLE, max_value: DOUBLE, min_length: BIGINT, "
    "threshold: DOUBLE>>>>, "
    "severity STRING, is_active BOOLEAN, created_by STRING, created_date STRING"
)

SUITE_RULES_DDL = (
    "family STRING, database_name STRING, schema_name STRING, table_name STRING, "
    "rule_kind STRING, rule_id STRING, rule_type STRING, column_names STRING, "
    "min_value DOUBLE, max_value DOUBLE, min_length BIGINT, threshold DOUBLE, "
    "severity STRING, is_active BOOLEAN, created_by STRING"
)

VOLUME_HISTORY_DDL = "table_name STRING, load_date DATE, record_count BIGINT"
VOLUME_HISTORY_SCHEMA = flat_schema(VOLUME_HISTORY_DDL)

RESULT_DDL = (
    "rule_id STRING, rule_type STRING, database_name STRING, schema_name STRING, "
    "table_name STRING, column_name STRING, rule_expression STRING, threshold DOUBLE, "
    "severity STRING, total_record_count BIGINT, failed_record_count BIGINT, "
    "passed_record_count BIGINT, failure_percentage DOUBLE, rule_status STRING, "
    "is_threshold_breached BOOLEAN, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "execution_duration_sec DOUBLE, query_id STRING, warehouse_name STRING, "
    "source_type STRING, source_location STRING, failed_sample_data STRING, "
    "error_message STRING, is_active BOOLEAN, executed_by STRING, execution_mode STRING, "
    "created_timestamp TIMESTAMP_NTZ, updated_timestamp TIMESTAMP_NTZ"
)
RESULT_SCHEMA = flat_schema(RESULT_DDL)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

# Columns that depend on when and where a run happened, not on the data.
RUN_DEPENDENT_COLUMNS = [
    "start_time",
    "end_time",
    "execution_duration_sec",
    "query_id",
    "warehouse_name",
    "created_timestamp",
    "updated_timestamp",
]
RUN_INDEPENDENT_COLUMNS = [c for c in RESULT_COLUMNS if c not in RUN_DEPENDENT_COLUMNS]

# The scoring columns shared by suite results.
SCORE_COLUMNS = [
    "rule_id",
    "rule_type",
    "table_name",
    "column_name",
    "rule_expression",
    "threshold",
    "total_record_count",
    "failed_record_count",
    "passed_record_count",
    "failure_percentage",
    "rule_status",
    "is_threshold_breached",
]

# Identity of a rule in the result log.
RULE_IDENTITY = [
    "database_name",
    "schema_name",
    "table_name",
    "column_name",
    "rule_id",
    "rule_expression",
]
