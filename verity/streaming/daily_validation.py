"""Per-day rule counts kept up to date while item loads arrive.

The arriving files are read as a stream. Every micro-batch updates a stateful
aggregation keyed by load date: one row count and one ``count_if`` per row
check, the same expressions as the batch engine. Rows that arrive days late
simply update their own day's state; no watermark drops them. The state holds
one small row per load day (not per record), so it grows with the calendar,
not with the data. State and source offsets live in the checkpoint folder, so
a restarted query resumes where it stopped without counting any row twice.
Both lie in a folder named for the rules, as do the counts: a restart with
changed rules counts anew from the first file and never mixes two rules.

Each micro-batch emits only the days whose counts changed (update output mode)
and ``foreachBatch`` appends them as one new version folder; readers take each
day's row from the latest version holding it. Storage grows with the updates, not
with full snapshots, and a replayed epoch only adds an identical version.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from verity.plans.scoring import PlannedRule
from verity.sources.versioned import read_latest, write_version


def dedupe_checks(planned: Sequence[PlannedRule]) -> list[PlannedRule]:
    """Runnable row checks, one per (rule id, column, label)."""
    seen, out = set(), []
    for p in planned:
        if p.kind != "row":
            continue
        key = (p.rule.rule_id, p.rule.column_names, p.label)
        if key not in seen:
            seen.add(key)
            out.append(p)
    return out


def rules_folder(root: str, checks: Sequence[PlannedRule]) -> str:
    """The sub-folder of ``root`` for exactly these checks, in this order."""
    identity = [(p.rule.rule_id, p.rule.column_names, p.label, str(p.predicate)) for p in checks]
    return f"{root.rstrip('/')}/rules-{hashlib.sha256(repr(identity).encode()).hexdigest()[:16]}"


def start(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checks: Sequence[PlannedRule],
    checkpoint: str,
    sink_path: str,
    date_col: str = "load_date",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day validation stream over files arriving at ``source_path``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source_path)
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(p.predicate).alias(f"_f{i}") for i, p in enumerate(checks)
    ] + [
        F.count_if(F.lit(False) if p.malformed is None else p.malformed).alias(f"_m{i}") for i, p in enumerate(checks)
    ]
    sink_path, checkpoint = rules_folder(sink_path, checks), rules_folder(checkpoint, checks)
    counts = rows.filter(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("load_date")).agg(*aggs)

    def write(batch: DataFrame, epoch: int) -> None:
        # Versions sort by epoch; a replayed epoch adds an identical version.
        write_version(batch.coalesce(1), sink_path, f"{epoch:015d}-{uuid.uuid4().hex[:8]}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def counts_by_rule(spark: SparkSession, sink_path: str, checks: Sequence[PlannedRule]) -> DataFrame:
    """The current per-day counts unpivoted to one row per day and rule.

    A rule that met a value it cannot compare, on whatever day, gives no rows.
    """
    wide = read_latest(spark, rules_folder(sink_path, checks), "load_date")
    unreadable = wide.agg(*[F.sum(f"_m{i}") for i in range(len(checks))]).first() if checks else ()
    entries = F.array(
        *[
            F.struct(
                F.lit(p.rule.rule_id).alias("rule_id"),
                F.lit(p.rule.column_names).alias("column_name"),
                F.lit(p.label).alias("rule_expression"),
                F.col("_total").cast("bigint").alias("total_record_count"),
                F.col(f"_f{i}").cast("bigint").alias("failed_record_count"),
            )
            for i, p in enumerate(checks)
            if not unreadable[i]
        ]
    )
    return wide.select("load_date", F.inline(entries))
