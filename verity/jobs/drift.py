"""Where a day's violations concentrate, and how the mix of values drifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.jobs.gates import item_rules
from verity.operators.scoring import wide_check_metrics
from verity.operators.value_mix import share_drift, stacked_values
from verity.plans import gates
from verity.sources.slices import as_date, daily_slice
from verity.sources.tables import open_catalog
from verity.streaming.daily_validation import dedupe_checks

SEGMENT_COLUMNS = ("itemnum", "batch_id", "lottype", "rotating", "capitalized", "outside")
HOTSPOT_DDL = (
    "rule_id string, column_name string, rule_expression string, segment_column string, segment_value string, "
    "rows bigint, failed bigint, failed_share double, day_share double"
)
# Categorical columns by table, with the table's date column.
CATEGORIES = {
    "ITEM_LOADS": ("load_date", ("lottype", "rotating", "capitalized", "outside")),
    "STOCK_MOVES": ("posted_on", ("movement", "storeroom")),
}


def failure_hotspots(spark: SparkSession, source_dir: str, as_of: str = "2024-03-15") -> DataFrame:
    """Per rule and segment (an item code, batch or flag value): its share of failing rows on the day."""
    day = as_date(as_of)
    rows = daily_slice(open_catalog(spark, source_dir).table("item_loads"), day)
    planned = gates.plan_row_checks(spark, rows, item_rules(spark, source_dir), day)
    checks = dedupe_checks(gates.readable_checks(rows, planned))
    if not checks:
        return spark.createDataFrame([], HOTSPOT_DDL)
    whole_day = wide_check_metrics(rows, [(i, p.predicate) for i, p in enumerate(checks)]).first()
    flagged = rows.select(*[p.predicate.alias(f"_p{i}") for i, p in enumerate(checks)], *SEGMENT_COLUMNS)
    stacked = flagged.select("*", stacked_values(SEGMENT_COLUMNS, "segment_column", "segment_value"))
    segments = wide_check_metrics(
        stacked, [(i, F.col(f"_p{i}")) for i in range(len(checks))], ["segment_column", "segment_value"]
    )
    entries = [
        F.struct(
            F.lit(p.rule.rule_id).alias("rule_id"),
            F.lit(p.rule.column_names).alias("column_name"),
            F.lit(p.label).alias("rule_expression"),
            F.col(f"_f{i}").alias("failed"),
            F.lit(whole_day[f"_f{i}"] / max(whole_day["_total"], 1)).alias("day_share"),
        )
        for i, p in enumerate(checks)
    ]
    found = segments.select("segment_column", "segment_value", F.col("_total").alias("rows"), F.inline(F.array(*entries)))
    return found.filter(F.col("failed") > 0).select(
        "rule_id", "column_name", "rule_expression", "segment_column", "segment_value", "rows", "failed",
        (F.col("failed") / F.col("rows")).alias("failed_share"), "day_share",
    )


def value_share_drift(spark: SparkSession, source_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    """Per categorical column and load day: the distance of its value mix from the seven load days before."""
    catalog = open_catalog(spark, source_dir)
    parts = [
        share_drift(catalog.table(table), columns, date_col, as_date(as_of)).select(F.lit(table).alias("table_name"), "*")
        for table, (date_col, columns) in CATEGORIES.items()
    ]
    return parts[0].unionByName(parts[1])


# Expected-result SQL (DuckDB dialect): each day against its seven predecessors, read anew.
VALUE_SHARE_DRIFT_SQL = """
WITH v AS (
  SELECT 'ITEM_LOADS' AS t, load_date AS d, unnest(['lottype', 'rotating', 'capitalized', 'outside']) AS c,
         unnest([lottype, rotating::VARCHAR, capitalized::VARCHAR, outside::VARCHAR]) AS x FROM item_loads
  UNION ALL
  SELECT 'STOCK_MOVES', posted_on, unnest(['movement', 'storeroom']), unnest([movement, storeroom]) FROM stock_moves),
days AS (SELECT t, d, row_number() OVER (PARTITION BY t ORDER BY d) AS k
         FROM (SELECT DISTINCT t, d FROM v WHERE d <= DATE '2024-03-31')),
n AS (SELECT t, c, k, x, count(*) AS n FROM v JOIN days USING (t, d) GROUP BY ALL),
pairs AS (SELECT a.t, a.k, n.c, n.x, sum(CASE WHEN n.k = a.k THEN n END) AS own, sum(CASE WHEN n.k < a.k THEN n END) AS old
          FROM days a JOIN n ON n.t = a.t AND n.k BETWEEN a.k - 7 AND a.k WHERE a.k > 1 GROUP BY ALL),
shares AS (SELECT *, sum(own) OVER w AS r, sum(old) OVER w AS b FROM pairs WINDOW w AS (PARTITION BY t, k, c))
SELECT t AS table_name, c AS column_name, d AS load_date, CAST(r AS BIGINT) AS rows, CAST(b AS BIGINT) AS baseline_rows,
       sum(abs(coalesce(own, 0) / r - coalesce(old, 0) / b)) / 2 AS distance
FROM shares JOIN days USING (t, k) GROUP BY ALL
"""
