"""Nearest neighbours by counting collisions of single projections.

Each block of vectors is projected on random lines and sorted along every line.
A query opens a window around its own place on each line. All windows widen
together, step by step, which stands for hashing anew with larger buckets. A
vector that falls into enough windows is verified by its true distance. The
search ends once a vector as near as the worst one kept would almost surely
have been verified.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

LINES = 64
#: Windows that a vector has to fall into before it is verified.
COLLISIONS = 32
WIDEN = 1.25
#: Spare collisions, in standard deviations, that a vector at the current distance must expect.
CERTAINTY = 2.5
BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 5_000


class LineIndex:
    """Vectors of one block, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(23).normal(size=(vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.start = max(float(places.std()) * 0.05, 1e-12) if len(ids) else 1.0

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, nearest first, smaller ids before larger ones."""
        at = query @ self.lines
        hits = np.zeros(len(self.ids), dtype=np.int16)
        verified = np.zeros(len(self.ids), dtype=bool)
        verified[self.ids == query_id] = True
        low = np.array([np.searchsorted(line, x) for line, x in zip(self.places, at)])
        high, width = low.copy(), self.start
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        while True:
            for line in range(LINES):
                a = np.searchsorted(self.places[line], at[line] - width)
                b = np.searchsorted(self.places[line], at[line] + width, side="right")
                a, b = min(a, low[line]), max(b, high[line])
                hits[self.order[line, a : low[line]]] += 1
                hits[self.order[line, high[line] : b]] += 1
                low[line], high[line] = a, b
            everything = bool((low == 0).all() and (high == len(self.ids)).all())
            fresh = np.flatnonzero((hits >= COLLISIONS) & ~verified)
            if len(fresh):
                verified[fresh] = True
                apart = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
                found, distances = np.concatenate([found, self.ids[fresh]]), np.concatenate([distances, apart])
                best = np.lexsort((found, distances))[:count]
                found, distances = found[best], distances[best]
            if everything or len(found) == count and _is_certain(width, float(distances[-1])):
                return found, distances
            width *= WIDEN


def _is_certain(width: float, distance: float) -> bool:
    """Whether a vector at this distance would be verified, but for rare bad luck."""
    if distance == 0:
        return True
    inside = erf(width / distance / 2**0.5)
    return LINES * inside - CERTAINTY * (LINES * inside * (1 - inside)) ** 0.5 >= COLLISIONS


def usable(vector: str | Column) -> Column:
    """True for vectors that are not null, not zero and hold finite numbers only."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest vectors found for every row that ``is_query`` marks, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance. Ties go to the smaller id. Unusable vectors take no part, vectors of
    different length are never compared, and rows of one id count once, at their
    nearest. Every block of vectors meets every block of queries, so memory is bounded
    by the two block sizes. All vectors are indexed.
    """
    rows = vectors.filter(F.col(key).isNotNull() & usable(vector)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width")
    )
    queries = vectors.filter(is_query & usable(vector)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width")
    )
    blocks, parts = -(-rows.count() // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own), every)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            index = LineIndex(left["id"].to_numpy(), _matrix(left))
            for one, values in zip(right["id"].to_pylist(), _matrix(right)):
                found, distances = index.nearest(one, values, count)
                out["query_id"] += [one] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += distances.tolist()
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(values, types[name]) for name, values in out.items()})

    keys = ["width", "block", "part"]
    left = dealt(rows, "block", blocks, "part", parts).groupBy(*keys)
    right = dealt(queries, "part", parts, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
