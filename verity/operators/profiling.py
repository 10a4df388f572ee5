"""Column profiles, exact and approximate.

The approximate profiles are a single aggregate over the table (one scan), computed
partially on each executor. Approximate distinct counts use HyperLogLog++ with
a 1% relative standard deviation, so a 5% error bound holds with wide margin;
quantiles use ``percentile_approx`` with an accuracy of 10000 (rank error
below 0.0001 of n).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _is_string(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "string"


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values and text length range.

    Each column is read and grouped by itself, so a task holds the values of one column only.
    """

    def profile(c: str) -> DataFrame:
        length = F.length("_value") if _is_string(df, c) else F.lit(None)
        values = df.select(F.col(c).alias("_value")).groupBy("_value").agg(F.count(F.lit(1)).alias("_n"))
        return values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.count("_value").alias("distinct_values"),
            F.min(length).cast("bigint").alias("min_length"),
            F.max(length).cast("bigint").alias("max_length"),
        ).select(F.lit(c).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def approx_distinct(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: estimated distinct non-NULL values (HyperLogLog++).

    The columns are stacked into ``(column index, 64-bit value hash)`` pairs
    and estimated by one grouped aggregate: one sketch per column, merged
    partially on every executor. (A single wide aggregate with one
    high-precision sketch per column is far slower to update and merge.) NULLs
    are dropped before hashing; a 64-bit hash collision among distinct values
    is negligible next to the sketch's own error.
    """
    names = df.columns
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("_col"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h"))
            for i, c in enumerate(names)
        ]
    )
    counts = (
        df.select(F.inline(pairs))
        .groupBy("_col")
        .agg(F.approx_count_distinct("_h", rsd).alias("approx_distinct"))
    )
    labels = df.sparkSession.createDataFrame(list(enumerate(names)), "_col int, column_name string")
    return labels.join(counts, on="_col", how="left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def length_quantiles(df: DataFrame, column: str, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the text length of the non-NULL values of ``column``."""
    lengths = df.filter(F.col(column).isNotNull()).select(F.length(column).alias("_len"))
    wide = lengths.agg(F.percentile_approx("_len", list(qs), accuracy).alias("_q"))
    return wide.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                F.transform("_q", lambda v: v.cast("bigint")).alias("length_at_q"),
            )
        )
    )


def approx_repeat_share(df: DataFrame, key: str = "itemnum", date_col: str = "load_date", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per load day: rows, estimated distinct keys and the share of rows repeating a key."""
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("approx_keys"))
        .withColumn("repeat_share", F.lit(1.0) - F.col("approx_keys") / F.col("rows"))
    )
