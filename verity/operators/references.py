"""Columns that refer to a column of another table, found from the values themselves.

Each column is reduced to its distinct values with their numbers of rows. Values
that are held by the same set of columns then count together, so the pairs of
columns are made once for each set and not once for each value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

#: Longer texts are compared by their digest.
LONGEST_VALUE = 64
#: Columns that one number can hold as a set, a bit for each.
SET_BITS = 63


def _value(field: StructField) -> Column | None:
    """The value to compare: integers whatever their width, text exactly. A digest is longer than any text left whole."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, IntegralType):
        return column.cast("bigint")
    if isinstance(field.dataType, StringType):
        short = F.octet_length(column) <= LONGEST_VALUE
        return F.when(short, column).otherwise(F.concat(F.lit("d"), F.sha2(column, 256)))
    return None


def _by_holders(counts: list[DataFrame], columns: int) -> DataFrame:
    """Per column and set of columns: the values that just these columns hold, and the column's rows with them."""
    same_value = Window.partitionBy("value")
    bit = F.expr(f"shiftleft(1L, column % {SET_BITS})")
    holders = [
        F.bit_or(F.when(F.floor(F.col("column") / SET_BITS) == i, bit).otherwise(0)).over(same_value)
        for i in range(-(-columns // SET_BITS))
    ]
    held = reduce(DataFrame.unionByName, counts).select("column", "n", F.array(*holders).alias("holders"))
    return held.groupBy("holders", "column").agg(F.sum("n").alias("n"), F.count("*").alias("values"), F.max("n").alias("most"))


def reference_candidates(tables: dict[str, DataFrame], contained: int = 90, used: int = 50) -> DataFrame:
    """Pairs of columns of different tables where the first seems to refer to the second.

    At least ``contained`` percent of the first column's non-null rows hold a value of the second,
    and at least ``used`` percent of the second's distinct values occur in the first.
    Each column is read by itself, so tables that are costly to compute are better stored before.
    """
    names: list[tuple[int, str, str]] = []
    numbers: list[DataFrame] = []
    texts: list[DataFrame] = []
    for table, df in tables.items():
        for field in df.schema.fields:
            value = _value(field)
            if value is not None:
                counts = df.select(value.alias("value")).filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
                kind = texts if isinstance(field.dataType, StringType) else numbers
                kind.append(counts.select(F.lit(len(names)).alias("column"), "value", "n"))
                names.append((len(names), table.lower(), field.name.lower()))
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame([], "holders array<bigint>, column int, n bigint, values bigint, most bigint")
    held = reduce(DataFrame.unionByName, [_by_holders(kind, len(names)) for kind in (numbers, texts) if kind], empty)

    # A set's pairs are bounded by the number of columns. From here on there is a row per pair of columns at most.
    sets = held.groupBy("holders").agg(F.collect_list(F.struct("column", "n", "values", "most")).alias("held"))
    pairs = sets.select("held", F.inline("held")).select("column", "n", "values", "most", F.explode("held.column").alias("ref"))
    pairs = pairs.groupBy("column", "ref").agg(
        F.sum("n").alias("found"), F.sum("values").alias("shared"), F.max("most").alias("most")
    )
    # A column paired with itself gives its own totals.
    itself = F.col("column") == F.col("ref")
    first, second = Window.partitionBy("column"), Window.partitionBy("ref")
    pairs = pairs.select(
        *("column", "ref", "found", "shared"),
        F.max(F.when(itself, F.col("found"))).over(first).alias("rows"),
        F.max(F.when(itself, F.col("shared"))).over(second).alias("values"),
        (F.max(F.when(itself, F.col("most"))).over(second) == 1).alias("ref_unique"),
    )
    found = pairs.filter((F.col("found") * 100 >= F.col("rows") * contained) & (F.col("shared") * 100 >= F.col("values") * used))
    known = spark.createDataFrame(names, "column int, table_name string, column_name string")
    refs = known.toDF("ref", "ref_table", "ref_column")
    return found.join(known, "column").join(refs, "ref").filter("table_name <> ref_table").select(
        *("table_name", "column_name", "ref_table", "ref_column", "rows"),
        (F.col("rows") - F.col("found")).alias("orphans"),
        (F.col("shared") / F.col("values")).alias("used_share"),
        "ref_unique",
    )
