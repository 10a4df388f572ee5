"""Items entered more than once: same safety sheet and nearly the same description.

Descriptions are compared as sets of words. Equal sets count as one from the start. Two
different sets are compared only if they share a key, and every pair that is near enough
does. Short sets differ by one word at most, so a key is the set without one word. The
words of longer sets are dealt into one part more than the words that may differ, so at
least one part is the same in both.
"""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.operators.components import components
from verity.session import stored

#: Shared words per words found in either set, as a fraction of whole numbers.
SHARED, OF = 4, 5
#: Unicode white space.
SPACE = r"(?U)\s+"
#: Sets of at most this many words together differ by one word at most.
SHORT_PAIR = 17


def _mark(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest())


def set_keys(words: list[str]) -> list[int]:
    """Keys of a set of words; two different sets that share four fifths of their words have one in common.

    Sets of a and b words then differ by (a + b) / 9 words at most. That number is rounded up to a level,
    so that a set needs keys for two or three levels only.
    """
    size, marks = len(words), [_mark(w) for w in words]
    total, keys = sum(marks), set()
    if SHARED <= size <= SHORT_PAIR // 2 + 1:
        keys = {hash((1, size, total)), *(hash((1, size - 1, total - m)) for m in marks)}
    least, most = (size + -(-size * SHARED // OF)) // 9, (size + size * OF // SHARED) // 9
    below, level = 1, 2
    while below < most:
        if level >= least:
            parts = [0] * (level + 1)
            for m in marks:
                parts[m % (level + 1)] += m
            keys |= {hash((level, n, part)) for n, part in enumerate(parts)}
        below, level = level, max(level + 1, level * 5 // 4)
    return list(keys)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(words: pd.Series) -> pd.Series:
    return words.map(set_keys)


def duplicate_clusters(items: DataFrame, code: str = "itemnum", sheet: str = "msdsnum", text: str = "description") -> DataFrame:
    """``cluster_id`` (smallest code), code, sheet and ``items`` (size) of every item in a cluster of two or more.

    ``items`` has one row per code. Items without a sheet or without a word are in no cluster.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")))
    rows = items.filter(F.col(sheet).isNotNull()).select(code, sheet, words.alias("words")).filter(F.size("words") > 0)
    rows = rows.withColumn("_set", F.sha2(F.to_json("words"), 256))
    rows = stored(rows, "items")
    sets = stored(rows.groupBy(sheet, "_set").agg(F.min(code).alias("node"), F.first("words").alias("words"), F.count("*").alias("n")), "sets")

    keys = sets.select(sheet, "node", F.size("words").alias("size"), F.explode(_keys("words")).alias("key"))
    left, right = (keys.select(sheet, "key", F.col("node").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab")
    sizes = (F.col("size_a") * OF >= F.col("size_b") * SHARED) & (F.col("size_b") * OF >= F.col("size_a") * SHARED)
    sizes &= (F.col("size_a") != F.col("size_b")) | (F.col("size_a") + F.col("size_b") > SHORT_PAIR)
    pairs = left.join(right, [sheet, "key"]).filter((F.col("a") < F.col("b")) & sizes).select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("words").alias(f"words_{side}")), side)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - shared
    reached = components(pairs.filter(shared * OF >= either * SHARED).select("a", "b"), "a", "b")

    cluster = F.coalesce("component", "node").alias("cluster_id")
    sets = stored(sets.join(reached, "node", "left").select(sheet, "_set", "n", cluster), "clusters")
    sizes = sets.groupBy("cluster_id").agg(F.sum("n").alias("items")).filter("items > 1")
    return rows.join(sets.drop("n"), [sheet, "_set"]).join(sizes, "cluster_id").select("cluster_id", code, sheet, "items")
