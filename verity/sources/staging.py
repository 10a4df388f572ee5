"""Stage raw load files into a load-date partitioned table.

Files are read with their declared schema. Before anything is written, each
file's own schema (from its footer, no data read) must equal the declared one, so a file with an extra, missing or retyped column fails the job.
Each run writes a new version of its date's partition and readers see only the
latest version, so a rerun for a date replaces that date and no other, and
nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.sources.versioned import read_replaced, replace_partitions


class SchemaMismatch(ValueError):
    """Input files do not carry the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files with ``schema`` after checking every file's own schema against it."""
    declared = spark.read.schema(schema).parquet(path)

    def check(file: str) -> None:
        found = spark.read.parquet(file).schema
        if sorted(_shape(found)) != sorted(_shape(schema)):
            raise SchemaMismatch(f"{file} has schema {found.simpleString()}, expected {schema.simpleString()}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(check, declared.inputFiles()))
    return declared


def stage_day(df: DataFrame, as_of: dt.date, out_path: str, date_col: str = "load_date") -> None:
    """Replace the partition of ``as_of`` by the rows of that day, be they none."""
    day = df.filter(F.col(date_col) == F.lit(as_of))
    replace_partitions(day, out_path, date_col, [as_of])


def read_day(spark: SparkSession, out_path: str, as_of: dt.date, columns: list[str], date_col: str = "load_date") -> DataFrame:
    """The staged rows of one date (its latest version), columns in declared order."""
    staged = read_replaced(spark, out_path, date_col)
    return staged.filter(F.col(date_col) == F.lit(as_of)).select(
        *[F.col(c).cast("date").alias(c) if c == date_col else F.col(c) for c in columns]
    )
