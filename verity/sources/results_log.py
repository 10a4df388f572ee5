"""The append-only result log of audit records.

A run appends all of its records in one write (one small file set per run
rather than one per rule). Records are never rewritten: reruns add records.
Per-day outputs such as backfills are versioned partitions by run date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.schemas import RESULT_COLUMNS, RESULT_SCHEMA


def append_records(records: DataFrame, log: str) -> None:
    """Append a run's records to the log, a folder or the name of a table. A run's
    records are few (one per rule), so they are written as a single file."""
    writer = records.select(*RESULT_COLUMNS).coalesce(1).write.mode("append")
    if is_folder(log):
        writer.parquet(log)
    else:
        writer.format("parquet").saveAsTable(log)


def is_folder(log: str) -> bool:
    """A log with a slash in it is a folder, any other the name of a table."""
    return "/" in log


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """The result log, or an empty frame with the record schema if none exists."""
    try:
        return spark.read.schema(RESULT_SCHEMA).parquet(log) if is_folder(log) else spark.table(log)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return spark.createDataFrame([], RESULT_SCHEMA)


def run_records(spark: SparkSession, log_path: str, run_id: str) -> DataFrame:
    """Records of one run: their query ids are the run id and a rule's position."""
    return read_log(spark, log_path).filter(F.regexp_replace("query_id", r"-\d+$", "") == run_id)
