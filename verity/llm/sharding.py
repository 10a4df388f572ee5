"""Training shards that each hold the same mixture of sources.

Proportional stratified interleaving: the rows of every source are put in a
seeded random order and get the fraction of their source that precedes them.
Sorting all rows by that fraction interleaves the sources in proportion to
their sizes, so equal cuts of the sorted table have equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.llm.running import running_total, slices_for, uniform
from verity.session import stored


def interleave(
    docs: DataFrame, shards: int, stratum: str = "source", keys: tuple[str, ...] = ("doc_id",), seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0) to every row.

    Row counts of two shards differ by one at most. A shard's rows of one source
    differ from an equal share by no more than there are sources, since each
    source rounds at the cuts. The result depends on the rows and the seed
    alone. A null stratum is a source of its own. Rows that agree in all
    ``keys`` may trade places. An empty table gives no rows. ``docs`` should be
    narrow: its rows are sorted twice.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    source = F.when(F.col(stratum).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(stratum).cast("string")))
    rows = stored(docs.select(F.struct("*").alias("row"), source.alias("_source")), "interleave")
    rows = rows.withColumn("_draw", uniform(F.lit(seed), *(F.col(f"row.{k}") for k in keys)))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    total = rows.count()
    ties = [f"row.{k}" for k in keys]
    ranked = running_total(rows, ["_source"], "_draw", ties, F.lit(1), slices_for(total), "_rank")
    ranked = ranked.join(sizes, "_source").withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_rows"))
    placed = running_total(ranked, [], "_fraction", ["_source", "_rank"], F.lit(1), slices_for(total), "_place")
    shard = _quotient(F.col("_place") * shards, total)
    first = _quotient(shard * total + (shards - 1), shards)
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("_place") - first).alias("slot"))


def _quotient(number: Column, by: int) -> Column:
    return F.floor((number - F.pmod(number, F.lit(max(by, 1)))) / max(by, 1)).cast("long")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write whole documents as one folder per shard, in slot order.

    ``placed`` has the key, ``shard`` and ``slot`` of each document; keys must be unique.
    """
    whole = docs.join(placed.select(key, "shard", "slot"), key)
    whole.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
