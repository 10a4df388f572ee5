"""Per-day row and record counts of arriving loads, re-deliveries counted once
as records.

Exact distinct counts are not available as streaming aggregates, and keeping
every record id in state would grow with the data. Instead each micro-batch is
pre-aggregated to one row per (load date, record id) and appended to a ledger
as a version of the partition named after the batch id. Readers keep one
version per batch, so a batch replayed after a failure counts once and nothing
is deleted; the checkpoint's offsets make a restart continue with the next
files. Daily counts are a grouped aggregate over the ledger: rows are the
summed partial counts, records the distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from verity.sources.versioned import read_latest, write_partitions


def start(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checkpoint: str,
    ledger_path: str,
    date_col: str = "load_date",
    id_col: str = "record_id",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ledger stream over files arriving at ``source_path``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source_path).filter(F.col(date_col).isNotNull())

    def write(batch: DataFrame, epoch: int) -> None:
        partial = (
            batch.groupBy(F.col(date_col).alias("load_date"), F.col(id_col).alias("record_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("batch", F.lit(epoch))
        )
        write_partitions(partial, ledger_path, "batch")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_counts(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Per load date: rows received and distinct records, from the ledger
    (one version of each batch, so a replayed batch counts once)."""
    ledger = read_latest(spark, ledger_path, "batch")
    return ledger.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("record_id").alias("records"),
    )
