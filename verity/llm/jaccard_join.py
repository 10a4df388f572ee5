"""Exact near-duplicate links between documents, by word shingles.

Documents and their shingles form a sparse matrix whose product with its own
transpose holds the overlap of every pair. Only pairs whose overlap can reach
the size-derived bound are worked out:

1. The matrix is cut into blocks of documents and stripes of shingles. Each
   stripe counts how many documents have each of its shingles and reports the
   counts of shared ones back to the blocks.
2. A document can only have a partner if three quarters of its shingles are
   shared. Then the two have in common one of each other's rarest shingles, up to
   a quarter of the set. Documents tied by such shingles form a neighbourhood.
3. Inside neighbourhoods, blocks of documents are multiplied. Overlap counts
   build up over the shingles, and pairs below the bound are discarded.

All documents with the same shingles are represented by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.llm import textblocks
from verity.llm.memory import releasing
from verity.llm.storage import with_table
from verity.operators.components import components
from verity.session import stored

#: Two documents link when 100 * overlap >= PERCENT * union.
PERCENT = 75
#: Shingles that one block of the matrix holds, about.
BLOCK_SHINGLES = 1_000_000
#: Stripes of shingles that a task counts, one after the other.
STRIPES_PER_TASK = 4
#: Documents multiplied with each other at once, and shingles in one step.
TILE_DOCUMENTS = 1_024
TILE_SHINGLES = 8_192

_STRIPED = "block long, stripe int, counts binary, hashes binary, ids binary"
_SHARED = "block long, owners binary, frequencies binary, columns binary, ids binary"
_ROWS = "id long, n_shingles long, signature string, rare array<long>"


def document_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, ascending."""
    data, bounds = textblocks.text_bytes(column)
    for low, high in textblocks.blocks(bounds):
        words = textblocks.split_words(data[bounds[low] : bounds[high]], bounds[low : high + 1])
        hashes, first = textblocks.shingles(words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield textblocks.distinct_sorted(hashes[a:b])


def _pack_block(block: int, ids: list, sets: list[np.ndarray], stripes: int) -> Iterator[pa.RecordBatch]:
    """One row per stripe with the block's shingles in it, and one row with the block's documents."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate(sets)
    stripe = ((hashes >> np.uint64(32)) % np.uint64(stripes)).astype(np.int32)
    order = np.argsort(stripe, kind="stable")
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    cuts = np.searchsorted(stripe[order], np.arange(stripes + 1))
    low = hashes.astype(np.uint32)[order]
    both = np.zeros((len(sets), 3), dtype=np.uint64)
    for row, values in enumerate(sets):
        both[row] = len(values), values.sum(), textblocks.mix(values).sum()
    rows = {"block": [block] * (stripes + 1), "stripe": [*range(stripes), block % stripes], "ids": [None] * stripes}
    rows["ids"].append(np.column_stack([np.array(ids, np.int64).view(np.uint64), both]).tobytes())
    rows["counts"] = [
        np.bincount(owner[a:b], minlength=len(sets)).astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])
    ] + [None]
    rows["hashes"] = [low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] + [None]
    schema = pa.schema([(n, pa.binary()) for n in ("counts", "hashes", "ids")])
    schema = schema.insert(0, pa.field("stripe", pa.int32())).insert(0, pa.field("block", pa.int64()))
    yield pa.RecordBatch.from_pydict(rows, schema=schema)


def _striped(stripes: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ids, sets = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for key, values in zip(batch.column("id").to_pylist(), document_sets(batch.column("text"))):
                ids.append(key)
                sets.append(values)
                held += len(values)
                if held >= BLOCK_SHINGLES:
                    yield from _pack_block(block, ids, sets, stripes)
                    block, held, ids, sets = block + 1, 0, [], []
        if ids:
            yield from _pack_block(block, ids, sets, stripes)

    return apply


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block of one stripe: its shingles found in two documents or more, with that number."""
    schema = pa.schema([("block", pa.int64()), *((n, pa.binary()) for n in ("owners", "frequencies", "columns", "ids"))])
    stripes: dict[int, list[tuple]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["ids"] is not None:
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "ids": row["ids"]}], schema=schema)
            elif row["hashes"]:
                stripes.setdefault(row["stripe"], []).append((row["block"], row["counts"], row["hashes"]))
    for stripe in list(stripes):
        parts = stripes.pop(stripe)
        hashes = [np.frombuffer(part[2], np.uint32) for part in parts]
        keys = np.concatenate(hashes).astype(np.uint64) << np.uint64(32)
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        place = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        keys >>= np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.concatenate([starts, [len(keys)]]))
        found = np.empty(len(keys), dtype=np.uint32)
        found[place] = np.repeat(lengths, lengths)
        at = 0
        for (block, counts, _), own in zip(parts, hashes):
            frequency = found[at : at + len(own)]
            at += len(own)
            shared = frequency > 1
            owner = np.repeat(np.arange(len(counts) // 4, dtype=np.uint32), np.frombuffer(counts, np.uint32))
            row = {
                "block": block,
                "owners": owner[shared].tobytes(),
                "frequencies": frequency[shared].tobytes(),
                "columns": (own[shared].astype(np.int64) << 20 | stripe).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=schema)


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, signature, and the shared shingles among the rarest quarter of a possible partner."""
    blocks: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            blocks.setdefault(row["block"], []).append(row)
    for block in list(blocks):
        rows = blocks.pop(block)
        known = np.frombuffer(next(r["ids"] for r in rows if r["ids"] is not None), np.uint64).reshape(-1, 4)
        parts = [r for r in rows if r["owners"]]
        owner, frequency, column = (
            np.concatenate([np.zeros(0, kind), *(np.frombuffer(r[name], kind) for r in parts)])
            for name, kind in (("owners", np.uint32), ("frequencies", np.uint32), ("columns", np.int64))
        )
        sizes = known[:, 1].astype(np.int64)
        shared = np.bincount(owner, minlength=len(sizes))
        # All but this many shingles of a linked document lie in its partner, too.
        spare = sizes * (100 - PERCENT) // 100
        take = np.where(sizes > 0, spare + 1 - (sizes - shared), 0)
        keep = take[owner] > 0
        owner, frequency, column = owner[keep], frequency[keep], column[keep]
        order = np.lexsort((column, frequency, owner))
        owner, column = owner[order], column[order]
        first = np.searchsorted(owner, np.arange(len(sizes)))
        chosen = np.arange(len(owner)) - first[owner] < take[owner]
        lengths = np.bincount(owner[chosen], minlength=len(sizes))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {
                "id": pa.array(known[:, 0].astype(np.int64)),
                "n_shingles": pa.array(sizes),
                "signature": pa.array([row.tobytes().hex() for row in known[:, 1:]], pa.string()),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(column[chosen])),
            }
        )


def _tile_links(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Which documents link, from overlap counts summed over steps of shingles."""
    sets = left + (right or [])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    row = np.repeat(np.arange(len(sets)), sizes)[order][common]
    column = column[common]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    cut = len(left) if right is not None else 0
    overlap = np.zeros((len(left), len(sets) - cut), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_SHINGLES):
        a, b = np.searchsorted(column, [low, low + TILE_SHINGLES])
        part = np.zeros((len(sets), min(TILE_SHINGLES, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        overlap += part[: len(left)] @ part[cut:].T
    union = sizes[: len(left), None] + sizes[None, cut:] - overlap
    return 100 * overlap.astype(np.float64) >= PERCENT * union


def _spanning(linked: np.ndarray, left: list[int], right: list[int]) -> Iterator[tuple[int, int]]:
    """Links enough to connect what is linked: each document once, with one that came before it."""
    label_left, label_right = np.arange(len(left)), np.full(len(right), len(left))
    while True:
        reach = np.where(linked, label_left[:, None], len(left)).min(axis=0, initial=len(left))
        label_right = np.minimum(label_right, reach)
        back = np.where(linked, label_right[None], len(left)).min(axis=1, initial=len(left))
        after = np.minimum(label_left, back)
        if (after == label_left).all():
            break
        label_left = after
    for labels, ids in ((label_left, left), (label_right, right)):
        for label, one in zip(labels.tolist(), ids):
            if label < len(left) and left[label] != one:
                yield one, left[label]


def _tile_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply the documents of each tile; rows arrive ordered by tile."""
    links: list[tuple[int, int]] = []
    tile, sides = None, ([], [])

    def finish() -> None:
        (left, right) = sides
        if left and right:
            linked = _tile_links([s for _, s in left], [s for _, s in right])
            links.extend(_spanning(linked, [i for i, _ in left], [i for i, _ in right]))
        elif len(left) > 1:
            ids = [i for i, _ in left]
            links.extend(_spanning(_tile_links([s for _, s in left], None), ids, ids))

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("hood", "one", "two", "side", "id")]
        for hood, one, two, side, key, values in zip(*columns, document_sets(batch.column("text"))):
            if (hood, one, two) != tile:
                finish()
                tile, sides = (hood, one, two), ([], [])
            sides[side].append((key, values))
    finish()
    yield pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"]
    )


def shingle_links(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Shingle sets of all documents, and links that connect every group of near duplicates.

    The first table has ``id``, ``n_shingles`` and ``representative`` (the smallest id with
    the same shingles), one row per input row; the second has links ``a``, ``b``
    between representatives. ``docs`` must be read from stored files, so that
    a repeated task sees the same rows. ``key`` must be an integer without nulls.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias("id"), "text")
    striped = texts.mapInArrow(releasing(_striped(STRIPES_PER_TASK * width)), _STRIPED).repartition(width, "stripe")
    shared = striped.mapInArrow(releasing(_frequencies), _SHARED).repartition(width, "block")
    sets = stored(shared.mapInArrow(releasing(_rarest), _ROWS), "shingle-sets")
    same = sets.filter("n_shingles > 0").groupBy("signature").agg(F.min("id").alias("representative"))
    members = stored(sets.join(same, "signature", "left"), "shingle-groups")

    rare = members.filter("id = representative").select("id", F.explode("rare").alias("column"))
    hub = rare.groupBy("column").agg(F.min("id").alias("hub"), F.count("*").alias("rows")).filter("rows > 1")
    hoods = components(rare.join(hub, "column").select("id", "hub").distinct(), "id", "hub")
    sizes = hoods.groupBy("component").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("tiles"))
    hoods = stored(hoods.join(sizes, "component").select(F.col("node").alias("id"), "component", "tiles"), "hoods")
    links = with_table(texts, hoods, "id")
    links = links.select("id", "text", F.col("component").alias("hood"), F.explode(_tiles()).alias("tile"))
    links = links.select("hood", "tile.*", "id", "text").repartition(width, "hood", "one", "two")
    links = links.sortWithinPartitions("hood", "one", "two").mapInArrow(releasing(_tile_products), "a long, b long")
    return members.select("id", "n_shingles", "representative"), links


def _tiles() -> Column:
    """The pairs of tiles that a document takes part in, and on which side."""
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    other = F.sequence(F.lit(0), F.col("tiles") - 1)
    return F.transform(
        other,
        lambda t: F.struct(
            F.least(own, t).alias("one"), F.greatest(own, t).alias("two"), (own > t).cast("int").alias("side")
        ),
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The group of near duplicates of every document.

    Returns ``id``, ``n_shingles`` (size of the set of five-word shingles) and
    ``component_id`` (the smallest id that links lead to, the document's own if it
    has none), one row per input row. Rows that share an id count as linked.
    Null, empty and blank texts have no shingles and no links.
    """
    members, links = shingle_links(docs, key)
    groups = components(links, "a", "b").select(F.col("node").alias("representative"), "component")
    found = members.join(groups, "representative", "left")
    return found.select("id", "n_shingles", F.coalesce("component", "representative", "id").alias("component_id"))
