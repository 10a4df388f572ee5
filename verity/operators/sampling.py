"""Repeatable samples of violations, for many rules in one pass.

Each violating row is reduced to a hash, which is exploded to one row per check
it fails; a per-check ``row_number`` keeps the first ``k``. Spark plans this as a
partial window group limit before the shuffle, so every task ships at most ``k``
hashes per check and group, whatever the skew. The values of the chosen rows, at
most ``k`` per check and group, are then looked up in a second scan. Rows are
ordered by the caller's columns, then by their hash, so samples are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verity.functions.verdict import quoted
from verity.operators.scoring import any_of, failed_check_tags

SAMPLE_SIZE = 5


def json_array(items: Column) -> Column:
    """A JSON array text from an array of JSON object texts."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def row_order_key(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A cheap, repeatable order for rows: a 64-bit hash of all their values (maps as JSON text).

    Rows are ranked on this key and turned into JSON only once they are among
    the first ``k`` of their group.
    """
    maps = {f.name for f in df.schema.fields if "map<" in f.dataType.simpleString()}
    return F.xxhash64(*[F.to_json(quoted(c)) if c in maps else quoted(c) for c in columns or df.columns])


def check_samples(
    df: DataFrame,
    checks: Sequence[tuple[int, Column]],
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    k: int = SAMPLE_SIZE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``(by..., check, sample)``: a JSON array of up to ``k`` violations per check."""
    columns = list(columns or df.columns)
    keys = [*by, "_h"]
    bad = df.filter(any_of([p for _, p in checks])).withColumn("_h", row_order_key(df, columns))
    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    tagged = bad.select(*keys, *ordered, F.explode(failed_check_tags(checks)).alias("check"))
    order_cols = [F.col(f"_o{i}").asc_nulls_last() for i in range(len(order))] + [F.col("_h")]
    w = Window.partitionBy(*by, "check").orderBy(*order_cols)
    top = tagged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    # Equal rows share a hash and are ranked next to each other: one of them is read and shown as often as it ranks.
    top = top.groupBy(*keys, "check").agg(F.sort_array(F.collect_list("_rn")).alias("_ranks"))
    wanted = top.groupBy(*keys).agg(F.collect_list(F.struct("check", "_ranks")).alias("_checks"))
    values = F.to_json(F.struct(*[quoted(c).alias(c) for c in columns]), {"ignoreNullFields": "false"})
    same = reduce(and_, (bad[c].eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)))
    wanted = wanted.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], "_checks")
    rows = bad.join(F.broadcast(wanted), same).select(*keys, "_checks", values.alias("_json"))
    rows = rows.groupBy(*keys).agg(F.first("_checks").alias("_checks"), F.min("_json").alias("_json"))
    shown = rows.select(*by, "_json", F.inline("_checks")).select(*by, "check", "_json", F.explode("_ranks").alias("_rn"))
    return shown.groupBy(*by, "check").agg(
        json_array(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_rn", "_json"))), lambda s: s["_json"]
            )
        ).alias("sample")
    )
