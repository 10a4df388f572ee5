"""Duplicate-key checks: key groups, duplicate rows and the breach diagnostic.

Groups mode counts the key values that occur on more than one row (NULL is an
ordinary key value). Rows mode returns every row of such a key, all copies
included, and never matches a NULL key part. Both counts come out of one
grouped aggregation per key set, computed partially before the shuffle, so a
hot key (one value holding a third of the table) is reduced to one partial
count per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMN = "row_count"
# Rows of one key handled by one task; a key with more rows is split. At most one
# key per this many rows can be that heavy, which bounds what is broadcast.
ROWS_PER_SPLIT = 1_000_000


def keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def duplicate_groups(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), count_name: str = COUNT_COLUMN) -> DataFrame:
    """``(by..., keys..., row_count)`` for every key occurring on two rows or more."""
    return (
        df.groupBy(*dict.fromkeys([*by, *keys]))
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def duplicate_metrics(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., groups, rows)``: duplicate key groups and rows with a full key in them."""
    return metrics_from_groups(duplicate_groups(df, keys, by, "_n"), keys, by)


def metrics_from_groups(groups: DataFrame, keys: Sequence[str], by: Sequence[str] = (), count_name: str = "_n") -> DataFrame:
    """``(by..., groups, rows)`` from the duplicate groups of ``duplicate_groups``."""
    return groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum(F.when(keys_present(keys), F.col(count_name))), F.lit(0)).cast("bigint").alias("rows"),
    )


def duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Every row whose full (non-NULL) key occurs more than once, all copies.

    A salted semi-join over one scan of the rows. Every key with more
    than ``rows_per_split`` rows is broadcast with a split count of
    ``ceil(rows / rows_per_split)``; a table has at most one such key per
    ``rows_per_split`` rows. A row of a hot key gets
    a salt from its position in the scan, so even a group of identical copies
    spreads over that many tasks; every other row has salt 0. The key table
    lists each hot key once per salt and every other duplicate key once, and
    the rows are semi-joined to it on (key, salt).
    """
    keys = list(keys)
    counts = duplicate_groups(df.filter(keys_present(keys)), keys, (), "_n")
    hot = counts.filter(F.col("_n") > rows_per_split).select(
        *keys, F.ceil(F.col("_n") / F.lit(rows_per_split)).cast("int").alias("_splits")
    )
    position = F.monotonically_increasing_id()
    tagged = df.join(F.broadcast(hot), on=keys, how="left").withColumn(
        "_salt", F.when(F.col("_splits").isNotNull(), F.pmod(position, F.col("_splits"))).otherwise(F.lit(0)).cast("long")
    )
    salts = F.when(
        F.col("_splits").isNotNull(), F.sequence(F.lit(0).cast("long"), (F.col("_splits") - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    key_table = counts.join(F.broadcast(hot), on=keys, how="left").select(*keys, F.explode(salts).alias("_salt"))
    return tagged.join(key_table, on=[*keys, "_salt"], how="left_semi").select(*df.columns)


def duplicate_diagnostic(groups: int, total: int, threshold: float, columns: str) -> dict | None:
    """Breach description of a duplicate rule, or None when it is within threshold."""
    ratio = groups / total if total else 0.0
    if not ratio > threshold:
        return None
    return {
        "reason": "DUPLICATE_THRESHOLD_BREACH",
        "columns_checked": columns,
        "duplicate_groups": groups,
        "total_count": total,
        "failure_percentage": round(ratio, 4),
        "threshold_allowed": threshold,
    }


def diagnostic_frame(df: DataFrame, keys: Sequence[str], threshold: float, columns: str) -> DataFrame:
    """One-row breach diagnostic of a groups-mode duplicate rule, empty when not breached.

    One grouped aggregation gives both numbers: the total is the sum of all key
    counts and the duplicate groups are the keys counted more than once. The
    fraction is rounded half-even to 4 places.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_count"),
    )
    ratio = F.when(
        F.col("total_count") > 0, F.col("duplicate_groups") / F.col("total_count")
    ).otherwise(F.lit(0.0))
    return (
        summary.withColumn("_ratio", ratio)
        .filter(F.col("_ratio") > F.lit(float(threshold)))
        .select(
            F.lit("DUPLICATE_THRESHOLD_BREACH").alias("reason"),
            F.lit(columns).alias("columns_checked"),
            F.col("duplicate_groups").cast("bigint"),
            F.col("total_count").cast("bigint"),
            F.bround(F.col("_ratio"), 4).alias("failure_percentage"),
            F.lit(float(threshold)).alias("threshold_allowed"),
        )
    )
