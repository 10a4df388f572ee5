"""Replace-by-partition without deleting: versioned partitions.

Outputs that a rerun must replace partition by partition (a staged load day,
a backfilled run date) are written append-only as
``<path>/<partition>=<value>/_version=<id>/``. Readers keep, per partition
value, only the greatest version, so a rerun replaces exactly the partitions it
writes and leaves the others. Nothing is ever deleted, and a reader never sees
a half-written replacement: a new version only takes effect once written.
Version ids sort by creation time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "_version"
COMMITS = "_commits"


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_partitions(df: DataFrame, path: str, partition_col: str, version: str | None = None, above: tuple[str, ...] = ()) -> str:
    """Append ``df`` as a new version of each ``partition_col`` value it holds, under folders of the columns ``above``."""
    version = version or new_version()
    (
        df.withColumn(VERSION, F.lit(version))
        .write.mode("append")
        .partitionBy(*above, partition_col, VERSION)
        .parquet(path)
    )
    return version


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: Iterable, above: tuple[str, ...] = ()) -> None:
    """Replace the partitions of ``values`` by the rows of ``df``, which holds no others.

    A value without rows becomes empty. The replacement takes effect with the
    last step, which records the new version of every value under ``_commits``;
    readers ignore files that no record names.
    """
    version = write_partitions(df, path, partition_col, above=above)
    schema = StructType.fromJson(df.schema.jsonValue()).add(VERSION, "string").json()
    rows = [(str(value), version, schema) for value in values]
    commits = df.sparkSession.createDataFrame(rows, "value string, version string, schema string")
    commits.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")


def read_replaced(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """The current rows of a table written with ``replace_partitions``; none if all partitions are empty."""
    commits = spark.read.parquet(f"{path}/{COMMITS}")
    schema = commits.agg(F.max_by("schema", "version")).first()[0]
    latest = commits.groupBy(F.col("value").alias("_value")).agg(F.max("version").alias("_latest"))
    rows = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)
    current = (F.col(partition_col).cast("string") == F.col("_value")) & (F.col(VERSION) == F.col("_latest"))
    return rows.join(latest, current, "left_semi").drop(VERSION)


def write_version(df: DataFrame, path: str, version: str | None = None) -> str:
    """Append ``df`` as one new version folder; each row stays keyed by its own
    columns, and ``read_latest`` keeps, per key value, the newest version."""
    version = version or new_version()
    df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION).parquet(path)
    return version


def read_latest(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """The current table: per partition (or key) value, the rows of its latest version.

    The version table has one row per partition value (bounded by the number
    of partitions, such as days), so it is joined as a broadcast.
    """
    df = spark.read.parquet(path)
    latest = df.groupBy(partition_col).agg(F.max(VERSION).alias(VERSION))
    current = df.join(F.broadcast(latest), on=[partition_col, VERSION], how="left_semi")
    return current.drop(VERSION)
