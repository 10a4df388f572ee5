"""Which revision of a sheet was in force on the day of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE_ALL = "0001-01-01"


def validity_periods(sheets: DataFrame) -> DataFrame:
    """``msdsnum``, ``sheet_id``, ``revision``, ``out_of_order`` and the days ``valid_from`` to ``valid_to`` (exclusive).

    A sheet is in force from its issue until the next issue of its number; of those issued
    on one day the greatest revision counts. The time before the first issue has a row
    without a sheet. ``out_of_order``: a greater revision was issued earlier.
    """
    issued = sheets.select("msdsnum", "sheet_id", "revision", F.col("issued_date").cast("date").alias("valid_from"))
    nothing = F.lit(BEFORE_ALL).cast("date").alias("valid_from")
    before = issued.select("msdsnum").distinct().select("msdsnum", F.lit(None).alias("sheet_id"), F.lit(None).alias("revision"), nothing)
    greater = Window.partitionBy("msdsnum").orderBy(F.desc("revision")).rangeBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("msdsnum").orderBy("valid_from", F.asc_nulls_first("revision"), "sheet_id")
    rows = issued.filter("valid_from IS NOT NULL").unionByName(before)
    rows = rows.withColumn("out_of_order", F.coalesce(F.min("valid_from").over(greater) < F.col("valid_from"), F.lit(False)))
    rows = rows.withColumn("out_of_order", F.col("out_of_order") & F.col("sheet_id").isNotNull())
    return rows.withColumn("valid_to", F.lead("valid_from").over(order))


def revisions_in_force(loads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Item loads per sheet in force on their day; loads before any issue have a NULL sheet.

    Loads are counted per number and day before they meet the sheets, so a number that
    many loads carry moves as one row per day.
    """
    days = loads.filter("load_date IS NOT NULL").groupBy("msdsnum", "load_date").agg(F.count("*").alias("n"))
    valid = (F.col("load_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("load_date") < F.col("valid_to")))
    found = days.join(validity_periods(sheets), "msdsnum").filter(valid)
    return found.groupBy("msdsnum", "sheet_id", "revision", "out_of_order").agg(
        F.sum("n").alias("loads"), F.min("load_date").alias("first_day"), F.max("load_date").alias("last_day")
    ).select("msdsnum", "sheet_id", "revision", "loads", "first_day", "last_day", "out_of_order")
