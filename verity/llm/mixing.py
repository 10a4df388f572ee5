"""Mixing sources to target weights by sampling whole documents.

Every document has an expected number of copies. Its whole part is taken for
certain; the rest is an inclusion probability. Pareto order sampling ranks the
documents of a source by the odds of a random draw divided by the odds of their
inclusion probability and takes them in that order until the sample has its
fixed size, counted in words. A document that exceeds what is left of that size
is passed over. One last document, the one that fits best, closes the gap that
whole documents leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from verity.llm.running import running_total, slices_for, uniform
from verity.llm.storage import with_table
from verity.session import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
#: A group is full once it lacks at most this share of its words.
NEAR = 0.001


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sizes`` has one row per ``source`` with ``source_size``. Sources in code
    point order, null last, take the weights in turn. No target exceeds
    ``most`` times its source; what lies above is shared again by weight.
    Targets are ``least(most * size, level * weight)`` for one level, found from
    running sums over the sources in the order in which they fill up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("_full", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("_full") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(filled), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    # The level if all sources before this one are full: right at the first source that it doesn't fill.
    rows = rows.withColumn("_level", level)
    holds = F.when(F.col("_level") * F.col("weight") <= F.col("_full"), F.col("_level"))
    first = F.first(holds, ignorenulls=True)
    rows = rows.withColumn("_level", first.over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("_full", F.col("_level") * F.col("weight"))
    return rows.select("source", "source_size", "weight", F.coalesce(target, F.col("_full")).alias("target"))


def pareto_copies(
    rows: DataFrame, group: str, size: str, expected: str, keys: list[str], count: int, seed: int = 29
) -> DataFrame:
    """Add ``copies``: how often each row is taken.

    ``expected`` is the expected number of copies and may differ from row to
    row. The copies of a group hold as many words as expected, as nearly as one
    closing document allows. ``group`` must not be null, ``count`` is about the
    number of rows.
    """
    whole = F.floor(F.col(expected) + 1e-9)
    part = F.greatest(F.col(expected) - whole, F.lit(0.0))
    rows = rows.withColumns({"_whole": whole, "_part": part, "_draw": uniform(F.lit(seed), *keys)})
    wanted = rows.groupBy(group).agg(
        F.sum(F.col("_part") * F.col(size)).alias("_wanted"), F.avg("_part").alias("_mean")
    )
    rank = F.when(F.col("_part") > 0, _odds("_draw") / _odds("_part") * _odds("_mean"))
    rows = rows.join(wanted, group).withColumn("_place", F.coalesce(rank / (1 + rank), F.lit(1.0)))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "pareto")
    chosen, gaps = _fill(rows, group, size, ["_draw", *keys, "_row"], count)
    rows = rows.join(chosen.withColumn("_chosen", F.lit(True)), "_row", "left")
    rows = rows.withColumn("_extra", F.coalesce("_chosen", F.lit(False)))
    miss = F.abs(F.col("_gap") - F.col(size))
    spare = (F.col("_part") > 0) & ~F.col("_extra") & (miss < F.col("_gap"))
    closing = F.min(F.when(spare, F.struct(miss, "_draw", "_row")))["_row"].alias("_closing")
    closing = rows.join(gaps, group).groupBy(group).agg(closing)
    extra = F.col("_extra") | F.coalesce(F.col("_row") == F.col("_closing"), F.lit(False))
    rows = rows.join(closing, group).withColumn("copies", (F.col("_whole") + extra.cast("int")).cast("int"))
    return rows.drop(*(c for c in rows.columns if c.startswith("_") and c != group))


def _fill(rows: DataFrame, group: str, size: str, ties: list[str], count: int) -> tuple[DataFrame, DataFrame]:
    """Take rows with a ``_part`` in order of ``_place`` and ``ties``, passing over those that don't fit.

    Returns the ``_row`` of every row taken, and per group the words still
    missing as ``_gap``. Each pass ends at the first large row that fits or the
    first small one that doesn't, where large means over half of what is
    missing. Either way over half of it is filled, so few passes are needed.
    """
    gaps = stored(rows.groupBy(group).agg(F.first("_wanted").alias("_wanted"), F.first("_wanted").alias("_gap")), "gaps")
    rest = rows.filter("_part > 0").select(group, size, "_place", *(c for c in dict.fromkeys(ties) if c not in (group, size)))
    order, large = F.struct("_place", *ties), F.col(size) * 2 > F.col("_gap")
    chosen = []
    while True:
        unfilled = gaps.filter(F.col("_gap") > F.col("_wanted") * NEAR)
        rest = with_table(rest, unfilled.select(group, "_gap"), group).filter(F.col(size) <= F.col("_gap"))
        small = F.when(large, F.lit(0)).otherwise(F.col(size))
        rest = running_total(rest, [group], "_place", ties, small, slices_for(count), "_before")
        rest = stored(rest.withColumn("_fits", F.col("_before") + F.col(size) <= F.col("_gap")), "pass")
        ends = stored(rest.filter(large == F.col("_fits")).groupBy(group).agg(F.min(order).alias("_end")), "ends")
        rest = with_table(rest, ends, group, "left")
        within = F.col("_end").isNull() | (order < F.col("_end")) | (large & (order == F.col("_end")))
        taken = stored(rest.filter(F.col("_fits") & within).select(group, size, "_row"), "taken")
        chosen.append(taken.select("_row"))
        filled = taken.groupBy(group).agg(F.sum(size).alias("_filled"))
        gap = F.col("_gap") - F.coalesce("_filled", F.lit(0))
        gaps = stored(gaps.join(filled, group, "left").select(group, "_wanted", gap.alias("_gap")), "gaps")
        rest = rest.filter(order > F.col("_end")).drop("_gap", "_before", "_fits", "_end")
        if not taken.limit(1).count():
            return reduce(DataFrame.union, chosen), gaps.select(group, "_gap")


def _odds(probability: str) -> Column:
    return F.col(probability) / (1 - F.col(probability))


def mix_sources(docs: DataFrame, key: str = "doc_id", seed: int = 29) -> DataFrame:
    """How often the mix takes each document.

    Returns the key, ``source``, ``size`` (words), ``source_size``, ``target``
    (words the mix wants of the source) and ``copies``. A null text has no
    words. Rows that agree in key and size may trade places. An empty table
    gives no rows.
    """
    rows = stored(docs.select(key, "source", word_count("text").alias("size")), "mix")
    group = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.select(group.alias("_group"), "source_size", "target", ratio.alias("_expected"))
    rows = rows.withColumn("_group", group).join(targets, "_group")
    taken = pareto_copies(rows, "_group", "size", "_expected", [key, "size"], rows.count(), seed)
    return taken.select(key, "source", "size", "source_size", "target", "copies")
