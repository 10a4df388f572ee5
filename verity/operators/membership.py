"""Rule out rows that have no partner before a join moves them.

One bit stands for all keys whose hash ends alike, and it is set if a wanted key is among
them. A row whose bit is not set has no partner for certain; the join decides on the others.
The bits are sent to all tasks and never take more than ``MOST_BITS``, whatever is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28
BITS_PER_KEY = 16
_GROUP_BITS = 1 << 15


def with_possible(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """``rows`` with the column ``possible``: false only where no row of ``wanted`` has the same ``key`` columns.

    ``wanted`` is read twice, so it should be a stored table.
    """
    keys = wanted.select(F.xxhash64(*key).alias("_hash"))
    bits = _GROUP_BITS
    most = min(MOST_BITS, BITS_PER_KEY * keys.count())
    while bits < most:
        bits *= 2
    place = f"_hash & {bits - 1}L"
    words = keys.selectExpr(f"({place}) div 64 AS _word", "shiftleft(1L, CAST(_hash & 63 AS INT)) AS _bit")
    words = words.groupBy("_word").agg(F.bit_or("_bit").alias("_set"))
    groups = words.groupBy(F.expr("_word div 512").alias("_group")).agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("_word") % 512).cast("int"), "_set"))).alias("_by_word")
    )
    groups = groups.selectExpr(
        "_group", "transform(sequence(0, 511), n -> coalesce(try_element_at(_by_word, n), 0L)) AS _words"
    )
    found = rows.withColumn("_hash", F.xxhash64(*key)).withColumn("_group", F.expr(f"({place}) div {_GROUP_BITS}"))
    is_set = "shiftright(_words[CAST((_hash & 32767) div 64 AS INT)], CAST(_hash & 63 AS INT)) & 1L = 1L"
    found = found.join(F.broadcast(groups), "_group", "left").withColumn("possible", F.expr(f"coalesce({is_set}, false)"))
    return found.drop("_hash", "_group", "_words")
