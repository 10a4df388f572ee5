"""Shared-scan scoring: every row check of a table in one aggregate.

Running rules one at a time costs one count query per rule. Here all row checks of a
table become ``count_if`` expressions of a single aggregate next to
``count(*)``, so the table is scanned once however many rules it has, and the
aggregate is computed partially on every executor before a tiny final merge.
With ``by`` columns (a load day, a delivery batch) the same aggregate scores
every group in the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_metrics(df: DataFrame, checks: Sequence[tuple[int, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Long form ``(by..., check, total, failed)``: one row per check and group.

    ``checks`` pairs an integer key with a violation predicate. ``total`` is the
    group's row count and ``failed`` the rows whose predicate is true.
    """
    wide = wide_check_metrics(df, checks, by)
    if not checks:
        return wide.select(
            *by,
            F.lit(None).cast("int").alias("check"),
            F.col("_total").alias("total"),
            F.lit(None).cast("bigint").alias("failed"),
        ).filter(F.lit(False))
    entries = F.array(
        *[F.struct(F.lit(key).alias("check"), F.col(f"_f{key}").alias("failed")) for key, _ in checks]
    )
    return wide.select(*by, F.col("_total").alias("total"), F.inline(entries)).select(
        *by, "check", "total", "failed"
    )


def wide_check_metrics(df: DataFrame, checks: Sequence[tuple[int | str, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Wide form ``(by..., _total, _f<key>...)`` of the shared aggregate."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(predicate).alias(f"_f{key}") for key, predicate in checks]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def any_of(predicates: Sequence[Column]) -> Column:
    """True when any predicate is true (NULL predicates count as false)."""
    return reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in predicates])


def failed_check_tags(checks: Sequence[tuple[int, Column]]) -> Column:
    """Array of the keys of the checks a row fails."""
    return F.filter(
        F.array(*[F.when(predicate, F.lit(key)) for key, predicate in checks]),
        lambda x: x.isNotNull(),
    )
