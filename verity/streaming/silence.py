"""Alarms for feeds that fall silent, raised while their rows arrive.

The stream keeps, per feed, the stretches of time in which no two arrivals lie further apart
than the limit. The silences are what lies between them. Stretches merge in any order, so late,
disordered and repeated rows lead to the same alarms, and the state grows with the alarms and
not with the rows. A timer on the clock raises the alarm of a feed that sends nothing more.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = "starts array<long>, ends array<long>"
OUTPUT = "feed string, silences array<struct<silent_from: long, silent_until: long>>"
SINK = f"{OUTPUT}, epoch long"
HOUR = 3_600_000_000  # microseconds


def merge_times(spans: list[list[int]], times: Iterable[int], limit: int) -> list[list[int]]:
    """Add points in time to sorted stretches; those at most ``limit`` apart become one."""
    for time in times:
        at = bisect_left(spans, [time + 1]) - 1  # the last stretch that begins by then
        if at >= 0 and time <= spans[at][1] + limit:
            spans[at][1] = max(spans[at][1], time)
        else:
            at += 1
            spans.insert(at, [time, time])
        if at + 1 < len(spans) and spans[at + 1][0] <= spans[at][1] + limit:
            spans[at][1] = max(spans[at][1], spans.pop(at + 1)[1])
    return spans


def start(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    checkpoint: str,
    sink_path: str,
    limit: dt.timedelta = dt.timedelta(hours=48),
    before: dt.datetime | None = None,
    feed_col: str = "storeroom",
    time_col: str = "received_at",
    trigger: str | None = None,
) -> StreamingQuery:
    """Watch the files arriving at ``source_path`` and append each change of a feed's silences to ``sink_path``.

    Rows without a feed or time, and rows at or after ``before``, are left out. Times are in UTC. A restart
    with the same checkpoint resumes where the stream stopped. Without a ``trigger`` interval the stream ends
    once all files are read.
    """
    longest = limit // dt.timedelta(microseconds=1)
    if not trigger:  # timers ask for one more batch each time, so a stream that should end must not run empty ones
        zone = spark.conf.get("spark.sql.session.timeZone")
        spark = spark.newSession()
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    rows = spark.readStream.schema(schema).parquet(source_path)
    rows = rows.select(F.col(feed_col).alias("feed"), F.col(time_col).cast("timestamp_ntz").alias("time")).dropna()
    if before:
        rows = rows.filter(F.col("time") < F.lit(before.isoformat()).cast("timestamp_ntz"))

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spans = [list(span) for span in zip(*state.get)] if state.exists else []
        if not state.hasTimedOut:
            for frame in frames:
                times = np.unique(frame["time"].to_numpy().astype("datetime64[us]").astype(np.int64))
                spans = merge_times(spans, times.tolist(), longest)
            state.update(([s for s, _ in spans], [e for _, e in spans]))
        silences = [(end, begin) for (_, end), (begin, _) in zip(spans, spans[1:])]
        left = (spans[-1][1] + longest) // 1000 + 1 - state.getCurrentProcessingTimeMs()
        if left > 0:
            state.setTimeoutDuration(left)
        else:
            silences.append((spans[-1][1], None))
        silences = [{"silent_from": a, "silent_until": b} for a, b in silences]
        yield pd.DataFrame({"feed": [key[0]], "silences": [silences]})

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(sink_path)

    changes = rows.groupBy("feed").applyInPandasWithState(watch, OUTPUT, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def alarms(spark: SparkSession, sink_path: str, until: dt.datetime, limit: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """The silences longer than ``limit`` as of ``until``: ``feed``, ``silent_from``, ``silent_until`` and ``silent_hours``.

    ``silent_until`` is null while a feed is still silent.
    """
    latest = spark.read.schema(SINK).parquet(sink_path).groupBy("feed").agg(F.max_by("silences", "epoch").alias("silences"))
    end = (until - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    length = F.coalesce("silent_until", F.lit(end)) - F.col("silent_from")

    def time(name: str):
        seconds = (F.col(name).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias(name)

    found = latest.select("feed", F.inline("silences")).filter(length > limit // dt.timedelta(microseconds=1))
    return found.select("feed", time("silent_from"), time("silent_until"), (length / HOUR).alias("silent_hours"))
