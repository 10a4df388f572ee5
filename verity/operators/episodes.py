"""Episodes: unbroken series of an item's deliveries that all fail one check.

One item may hold a large share of the table, so its deliveries are never ordered in one
task. The table is cut into slices of consecutive deliveries. Episodes are found inside each
slice, and only those that touch a slice's border are then joined across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verity.session import stored

#: Larger tables are cut into more slices, so that a task's memory doesn't grow with the table.
SLICE_ROWS = 250_000


def failure_episodes(
    df: DataFrame,
    checks: Sequence[Column],
    key: str = "itemnum",
    time: str = "loaded_at",
    row_id: str = "record_id",
    slices: int | None = None,
) -> DataFrame:
    """Per ``key`` and episode: ``check`` (position in ``checks``), ``first_record_id``, ``started_at``,
    ``last_failed_at``, ``deliveries`` and ``resolved_at``.

    ``checks`` are violation predicates. Deliveries are the distinct rows of a key, ordered by ``time``
    (nulls first), then ``row_id``. Rows without a key are left out. ``resolved_at`` is the time of the
    next delivery, which passes; null if there is none. ``slices`` defaults to the number of shuffle partitions,
    or to as many as hold ``SLICE_ROWS`` rows each if those are more.
    """
    failed = F.array_compact(F.array(*[F.when(check, F.lit(n)) for n, check in enumerate(checks)])).cast("array<int>")
    rows = df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
    if slices is None:
        needed = -(-rows.count() // SLICE_ROWS)
        slices = needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
    some = [slices] if slices else []
    rows = (rows.repartition(slices, key, time, row_id) if slices else rows).distinct()
    rows = rows.select(key, F.col(time).alias("_at"), F.col(row_id).alias("_id"), failed.alias("_failed"))
    rows = rows.repartitionByRange(*some, key, "_at", "_id")
    rows = stored(rows.withColumn("_slice", F.spark_partition_id()), "deliveries").repartition(*some, key, "_slice")

    inside = Window.partitionBy(key, "_slice").orderBy("_at", "_id")
    rows = rows.withColumns({"_place": F.row_number().over(inside), "_next": F.lead("_at").over(inside)})
    failing = rows.select(key, "_slice", "_at", "_id", "_place", "_next", F.explode("_failed").alias("check"))
    nth = F.row_number().over(Window.partitionBy(key, "_slice", "check").orderBy("_place"))
    parts = failing.withColumn("_series", F.col("_place") - nth).groupBy(key, "_slice", "check", "_series").agg(
        F.min(F.struct("_place", "_id", "_at")).alias("_first"),
        F.max(F.struct("_place", "_at", "_next")).alias("_last"),
        F.count("*").alias("deliveries"),
    )

    by_slice = Window.partitionBy(key).orderBy("_slice")
    borders = rows.groupBy(key, "_slice").agg(F.count("*").alias("_size"), F.min_by("_at", "_place").alias("_opens"))
    borders = borders.withColumns({"_number": F.row_number().over(by_slice), "_following": F.lead("_opens").over(by_slice)})
    at_end = F.col("_last._place") == F.col("_size")
    parts = parts.join(borders, [key, "_slice"]).select(
        key, "check", "_number", "deliveries", "_first", F.col("_last._at").alias("_last_at"),
        F.when(at_end, F.col("_following")).otherwise(F.col("_last._next")).alias("_resolved"),
        (F.col("_first._place") == 1).alias("_at_start"), at_end.alias("_at_end"),
    )
    parts = stored(parts, "episodes")
    touching = F.col("_at_start") | F.col("_at_end")
    across = Window.partitionBy(key, "check").orderBy("_number", "_first")
    follows = F.col("_at_start") & F.lag("_at_end").over(across) & (F.lag("_number").over(across) == F.col("_number") - 1)
    joined = parts.filter(touching).withColumn("_new", F.when(follows, 0).otherwise(1))
    joined = joined.withColumn("_episode", F.sum("_new").over(across)).groupBy(key, "check", "_episode").agg(
        F.min_by("_first", "_number").alias("_first"),
        F.max_by(F.struct("_last_at", "_resolved"), "_number").alias("_end"),
        F.sum("deliveries").alias("deliveries"),
    )
    joined = joined.select(key, "check", "_first", "_end._last_at", "deliveries", "_end._resolved")
    whole = parts.filter(~touching).select(*joined.columns)
    return whole.unionByName(joined).select(
        key, "check", F.col("_first._id").alias("first_record_id"), F.col("_first._at").alias("started_at"),
        F.col("_last_at").alias("last_failed_at"), "deliveries", F.col("_resolved").alias("resolved_at"),
    )
