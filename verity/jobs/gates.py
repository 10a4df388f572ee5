"""Gate and staging jobs: quarantine a day's failing rows, accept or reject
whole delivery batches, and stage one day's raw load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.jobs.suites import config_rule_list
from verity.plans import gates
from verity.schemas import ITEM_LOADS_COLUMNS, ITEM_LOADS_SCHEMA
from verity.session import scratch_dir
from verity.sources import staging
from verity.sources.slices import as_date, daily_slice
from verity.sources.tables import open_catalog
from verity.sources.versioned import read_replaced

DEFAULT_AS_OF = "2024-03-15"
ITEM_TABLE = "ITEM_LOADS"


def item_rules(spark: SparkSession, source_dir: str):
    """Active config rules targeting the item loads."""
    return [r for r in config_rule_list(spark, source_dir) if (r.table_name or "").upper() == ITEM_TABLE]


def quarantine_violations(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Split the day's item loads in one pass: clean rows go to the day's
    partition under ``<out>/gate=clean``, failing rows with their rule labels
    under ``<out>/gate=quarantine``. Returns the quarantined rows."""
    day = as_date(as_of)
    items = open_catalog(spark, source_dir).table("item_loads")
    rows = daily_slice(items, day)
    planned = gates.plan_row_checks(spark, rows, item_rules(spark, source_dir), day)
    out_path = out_path or scratch_dir(spark, "quarantine")
    gates.write_gated_day(gates.gate_rows(rows, gates.readable_checks(rows, planned)), out_path, day)
    back = read_replaced(spark, out_path, "load_date")
    back = back.filter((F.col(gates.GATE) == "quarantine") & (F.col("load_date") == F.lit(day)))
    return back.select(*[F.col(c).cast("date") if c == "load_date" else F.col(c) for c in ITEM_LOADS_COLUMNS], "failed_rules")


def batch_quality_gate(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Score every active item-load row check on each delivery batch; every
    row is written once, under ``<out>/rows/accepted=true`` or
    ``accepted=false`` by its batch's verdict. ``out_path`` must not exist
    yet. Returns one verdict row per batch."""
    day = as_date(as_of)
    items = open_catalog(spark, source_dir).table("item_loads")
    planned = gates.plan_row_checks(spark, items, item_rules(spark, source_dir), day)
    verdicts = gates.batch_verdicts(items, planned)
    out_path = out_path or scratch_dir(spark, "batch_gate")
    verdicts.write.mode("errorifexists").parquet(f"{out_path}/verdicts")
    saved = spark.read.parquet(f"{out_path}/verdicts")
    gates.route_batches(items, saved, f"{out_path}/rows")
    return saved


def stage_daily_load(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, out_path: str | None = None, files: str | None = None) -> DataFrame:
    """Read the raw item-load files with the declared schema (failing on any
    mismatch) and write the rows of ``as_of`` as the new version of its
    load-date partition, superseding only that date. Returns the staged day."""
    day = as_date(as_of)
    raw = staging.read_declared(spark, files or f"{source_dir.rstrip('/')}/item_loads.parquet", ITEM_LOADS_SCHEMA)
    out_path = out_path or scratch_dir(spark, "staged_item_loads")
    staging.stage_day(raw, day, out_path)
    return staging.read_day(spark, out_path, day, ITEM_LOADS_COLUMNS)
