"""Running totals in a given order over groups of any size.

A window over a whole group puts the group into one task. Here every row
carries a position in [0, 1) that grows with the wanted order. Positions are
cut into slices, the slices' totals are summed first, and only rows of one slice
are ordered together, so a group that holds most of the table is spread over
as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ROWS_PER_SLICE = 20_000
_DRAWS = 1 << 52


def uniform(*keys: str | Column | int) -> Column:
    """A repeatable pseudo-random number in (0, 1) drawn from the keys."""
    columns = [F.lit(k) if isinstance(k, int) else F.col(k) if isinstance(k, str) else k for k in keys]
    return (F.pmod(F.xxhash64(*columns), F.lit(_DRAWS)) + F.lit(0.5)) / F.lit(float(_DRAWS))


def training_fold(key: str = "doc_id") -> Column:
    """True for the rows that models may learn from: four fifths of the keys."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) != 0


def slices_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_SLICE))


def running_total(
    df: DataFrame, groups: list[str], position: str, ties: list[str], value: Column, slices: int, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before the row.

    Rows are ordered by ``position``, then by ``ties``. The columns of
    ``groups`` must not be null.
    """
    keys = [*groups, "_slice"]
    cut = F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)).cast("int")
    rows = df.withColumns({"_slice": cut, "_value": value})
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    starts = starts.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return rows.join(starts, keys).withColumn(name, total).drop("_slice", "_value", "_start")
