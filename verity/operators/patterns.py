"""Combinations of column values among which a rule fails unusually often.

Frequent values come first: a pattern can only hold a given share of a rule's
failures if each of its values does, and at most ``1 / share`` values of a
column can. All other values are blanked out, which folds the table into few
distinct rows with counts. Patterns are then counted on those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.session import stored

PATTERN_DDL = "check int, pattern string, rows long, failed long, table_share double"


def _wide(number: Column) -> Column:
    """A count whose products with other counts stay exact."""
    return number.cast("decimal(19,0)")


def failure_patterns(
    df: DataFrame,
    checks: Sequence[tuple[Column, str]],
    columns: Sequence[str],
    support: int = 100,
    lift: int = 2,
    largest: int = 3,
) -> DataFrame:
    """Smallest patterns of up to ``largest`` values that explain each check's failures.

    ``checks`` pairs a violation predicate with the column it reads, which its patterns leave out.
    A pattern holds at least one in ``support`` of the check's failures, and fails at least
    ``lift`` times as often as the whole table. NULL is a value of its own.
    """
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], PATTERN_DDL)
    numbers = range(len(checks))
    flags = [F.coalesce(predicate, F.lit(False)).cast("long").alias(f"f{i}") for i, (predicate, _) in enumerate(checks)]
    shown = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(" IS NULL")).alias(f"v{n}") for n, c in enumerate(columns)]
    rows = stored(df.select(*flags, *shown), "patterns")  # read three times
    whole = rows.agg(F.count("*").alias("n"), *[F.sum(f"f{i}").alias(f"f{i}") for i in numbers]).first()
    failures = [whole[f"f{i}"] or 0 for i in numbers]
    frequent = [(F.col(f"f{i}") > 0) & (F.col(f"f{i}") * support >= failures[i]) for i in numbers]
    any_frequent = F.array_contains(F.array(*frequent), True)

    failing = rows.filter(F.greatest(*[F.col(f"f{i}") for i in numbers], F.lit(0)) > 0)
    values = failing.select(*[f"f{i}" for i in numbers], F.posexplode(F.array(*[f"v{n}" for n in range(len(columns))])).alias("n", "value"))
    values = values.groupBy("n", "value").agg(*[F.sum(f"f{i}").alias(f"f{i}") for i in numbers]).filter(any_frequent)
    # At most `support` values per column and check. A value's number tells its column: number % width.
    width = len(columns)
    common = [(r.n, r.value, (k + 1) * width + r.n) for k, r in enumerate(values.select("n", "value").collect())]
    numbered = spark.createDataFrame(common, "n int, value string, id int")
    for n in range(width):
        known = numbered.filter(F.col("n") == n).select(F.col("value").alias(f"v{n}"), F.col("id").alias(f"i{n}"))
        rows = rows.join(F.broadcast(known), f"v{n}", "left").drop(f"v{n}")
    failed = [F.sum(f"f{i}").alias(f"f{i}") for i in numbers]
    folded = rows.groupBy(*[f"i{n}" for n in range(width)]).agg(F.count("*").alias("rows"), *failed)

    places = range(largest)
    sets = [s for size in range(1, largest + 1) for s in combinations(range(width), size)]
    held = [F.struct(*[F.col(f"i{s[p]}").alias(f"p{p}") if p < len(s) else F.lit(0).alias(f"p{p}") for p in places]) for s in sets]
    held = F.filter(F.array(*held), lambda p: reduce(and_, [p[f"p{k}"].isNotNull() for k in places]))
    counted = folded.select("rows", *[f"f{i}" for i in numbers], F.inline(held)).groupBy(*[f"p{p}" for p in places])
    counted = counted.agg(F.sum("rows").alias("rows"), *failed).filter(any_frequent)

    own = [columns.index(c) if c in columns else -1 for _, c in checks]
    per_check = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("check"),
                    F.col(f"f{i}").alias("failed"),
                    F.lit(failures[i]).cast("long").alias("failures"),
                    F.lit(own[i]).alias("own"),
                )
                for i in numbers
            ]
        )
    )
    parts = F.filter(F.array(*[f"p{p}" for p in places]), lambda p: p > 0).alias("parts")
    fitting = counted.select(parts, "rows", per_check).filter(
        (F.col("failed") > 0)
        & (F.col("failed") * support >= F.col("failures"))
        & (_wide(F.col("failed")) * F.lit(whole["n"]) >= _wide(F.col("failures")) * F.col("rows") * lift)
        & ~F.exists("parts", lambda p: p % width == F.col("own"))
    )
    return _named(_smallest(stored(fitting, "patterns"), largest), numbered, columns, largest).select(
        "check", "pattern", "rows", "failed", (F.col("failures") / F.lit(whole["n"])).alias("table_share")
    )


def _smallest(fitting: DataFrame, largest: int) -> DataFrame:
    """Patterns none of whose proper parts fits the same check."""
    choices = [s for size in range(1, largest) for s in combinations(range(largest), size)]
    smaller = F.array(*[F.array(*[F.get("parts", F.lit(p)) for p in s]) for s in choices])
    smaller = F.filter(smaller, lambda p: ~F.exists(p, lambda v: v.isNull()) & (F.size(p) < F.size("parts")))
    explained = fitting.select("check", "parts", F.explode(smaller).alias("part"))
    explained = explained.join(fitting.select("check", F.col("parts").alias("part")), ["check", "part"], "left_semi")
    return fitting.join(explained, ["check", "parts"], "left_anti")


def _named(found: DataFrame, numbered: DataFrame, columns: Sequence[str], largest: int) -> DataFrame:
    """Add ``pattern``: the columns and values of a pattern as text."""
    column = F.element_at(F.array(*map(F.lit, columns)), F.col("n") + 1)
    for p in range(largest):
        names = numbered.select(F.col("id").alias(f"id{p}"), F.concat(column, "value").alias(f"t{p}"))
        found = found.withColumn(f"id{p}", F.get("parts", F.lit(p))).join(F.broadcast(names), f"id{p}", "left")
    return found.withColumn("pattern", F.concat_ws(" AND ", *[f"t{p}" for p in range(largest)]))
