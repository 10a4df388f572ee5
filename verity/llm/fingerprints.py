"""Document fingerprints by one-permutation MinHash.

The hashes of a text's word shingles are dealt into bins once and each bin
keeps its smallest. Optimal densification fills an empty bin from another one
that a hash of the bin's number picks, the same for every document. Only the
lowest bits of each bin are stored, packed, and the estimate of likeness is
corrected for bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verity.llm import textblocks
from verity.session import stored

BINS = 256
#: Bits kept of each bin; two bins share a byte.
BITS = 4
_TRIES = np.random.default_rng(11).integers(0, BINS, (4096, BINS))


def fingerprint(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` small numbers per text; all 255 if the text has no word."""
    data, bounds = textblocks.text_bytes(texts)
    out = np.full((len(texts), BINS), 255, dtype=np.uint8)
    for low, high in textblocks.blocks(bounds):
        words = textblocks.split_words(data[bounds[low] : bounds[high]], bounds[low : high + 1])
        hashes, first = textblocks.shingles(words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            hashes[a:b].sort()
        bins = (hashes >> np.uint64(56)).astype(np.int64)
        cell = np.repeat(np.arange(high - low), np.diff(first)) * BINS + bins
        smallest = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else []
        values = np.zeros((high - low) * BINS, dtype=np.uint8)
        filled = np.zeros((high - low) * BINS, dtype=bool)
        values[cell[smallest]] = textblocks.mix(hashes[smallest]) & np.uint64((1 << BITS) - 1)
        filled[cell[smallest]] = True
        some = np.diff(first) > 0
        out[low:high][some] = _densify(values.reshape(-1, BINS)[some], filled.reshape(-1, BINS)[some])
    return out


def _densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    row, column = np.nonzero(~filled)
    out = values.copy()
    for tries in _TRIES:
        if not len(row):
            return out
        source = tries[column]
        hit = filled[row, source]
        out[row[hit], column[hit]] = values[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    out[row, column] = values[row, filled[row].argmax(axis=1)]
    return out


def pack(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text; empty for a text without words."""
    packed = (prints[:, ::2] << BITS | prints[:, 1::2] & 15).astype(np.uint8)
    return ["" if row[0] == 255 else code.tobytes().hex() for row, code in zip(prints, packed)]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets, row by row.

    Two texts without words count as alike, one against a text with words as unlike.
    """
    chance = 1 / (1 << BITS)
    alike = ((left == right).mean(axis=1) - chance) / (1 - chance)
    return np.clip(alike, 0.0, 1.0)


def fingerprint_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``fingerprint`` to every row; a null text counts as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pack(fingerprint(batch.column("text")))
            yield pa.RecordBatch.from_pydict({key: batch.column(key), "fingerprint": pa.array(found, pa.string())})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(apply, f"`{key}` {kind}, fingerprint string")


def _compared(texts: list[str], following: list[str]) -> dict[str, list | np.ndarray]:
    """Fingerprint each text, the next text, and the text with its last third taken from the next one."""
    cuts = [len(text) // 3 for text in texts]
    edited = [text[: len(text) - cut] + after[:cut] for text, after, cut in zip(texts, following, cuts)]
    own = fingerprint(pa.array([*texts, *following[-1:]], pa.large_string()))
    changed = fingerprint(pa.array(edited, pa.large_string()))
    return {
        "n_chars": [len(text) for text in texts],
        "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        "fingerprint": pack(own[:-1]),
        "edited_fingerprint": pack(changed),
        "near_edited": likeness(own[:-1], changed),
        "near_next": likeness(own[:-1], own[1:]),
    }


def _record(schema: pa.Schema, columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    """A batch of the schema; columns that are not given are null."""
    rows = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def edit_sensitivity(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """How far fingerprints tell an edited text from a foreign one.

    Documents stand in descending order of the key. Each is compared with the
    next one (the last with the first), and with its own text whose last third
    gives way to as much of the beginning of the next one. Returns one row per
    input row. A null text counts as empty; rows of one key are ordered by
    text. Texts are moved once, into key ranges. Only the two ends of every
    range meet their neighbours afterwards.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    result = (
        f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange(ranges, F.desc(key)).sortWithinPartitions(F.desc(key), "text")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held_key, held_text = TaskContext.get().partitionId(), [], []

        def end(name: str, key_at: object, text: str) -> pa.RecordBatch:
            return _record(schema, {key: [key_at], "range": [part], "end": [name], "text": [text]})

        for batch in batches:
            keys, texts = batch.column(key).to_pylist(), batch.column("text").to_pylist()
            if texts and not held_text:
                yield end("head", keys[0], texts[0])
            keys, texts = held_key + keys, held_text + texts
            if len(texts) > 1:
                found = _compared(texts[:-1], texts[1:])
                yield _record(schema, {key: keys[:-1], "range": [part] * (len(texts) - 1), **found})
            held_key, held_text = keys[-1:], texts[-1:]
        if held_text:
            yield end("tail", held_key[0], held_text[0])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, text, after in zip(*(batch.column(c).to_pylist() for c in (key, "text", "following"))):
                yield _record(shape, {key: [one], **_compared([text], [after])})

    shape = to_arrow_schema(StructType.fromDDL(result))
    spark_schema = StructType.fromDDL(f"{result}, range int, end string, text string")
    schema = to_arrow_schema(spark_schema)
    done = stored(rows.mapInArrow(within, spark_schema), "fingerprints")
    by_range = Window.orderBy("range")
    heads = done.filter("end = 'head'").select(
        "range",
        F.coalesce(
            F.lead("text").over(by_range),
            F.first("text").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("following"),
    )
    tails = done.filter("end = 'tail'").select("range", key, "text").join(heads, "range")
    whole = done.filter("end is null").drop("range", "end", "text")
    return whole.unionByName(tails.mapInArrow(complete, result))
