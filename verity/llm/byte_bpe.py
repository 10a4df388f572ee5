"""Byte-level BPE by replaying the merges over a dictionary of words.

A block of documents is split into words once, and only its distinct words are
encoded. They lie one after the other as linked symbols. An inverted index
leads from the rank of a pair to the places where the pair stands. Ranks are
taken in ascending order; each merge touches the symbols at its places and
their neighbours, whose new pairs join the index.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.llm import textblocks
from verity.llm.memory import releasing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose words are encoded together.
BLOCK_BYTES = 3_000_000
_SPLIT = regex.compile(PATTERN)


class Vocabulary:
    """Token bytes by rank, with every pair of tokens whose concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or -1."""
        if not len(self.pairs):
            return np.full(len(left), -1, dtype=np.int32)
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], np.int32(-1))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and where each word's begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.bytes[np.frombuffer(b"".join(words), np.uint8)]
    size = len(symbols)
    if not size:
        return symbols, np.zeros(len(words) + 1, dtype=np.int64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    after = np.arange(1, size + 1, dtype=np.int32)
    before = np.arange(-1, size - 1, dtype=np.int32)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    before[bounds[:-1][lengths > 0]] = -1
    after[bounds[1:][lengths > 0] - 1] = -1
    #: Rank of the pair that begins at each symbol, -1 where there is none.
    ranks = np.full(size, -1, dtype=np.int32)
    begins = np.flatnonzero(after >= 0).astype(np.int32)
    ranks[begins] = vocabulary.rank(symbols[begins], symbols[begins + 1])

    index: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def add(places: np.ndarray) -> None:
        found = ranks[places]
        places, found = places[found >= 0], found[found >= 0]
        if not len(places):
            return
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        edges = [0, *cuts.tolist(), len(found)]
        for rank, low, high in zip(found[edges[:-1]].tolist(), edges, edges[1:]):
            if rank not in index:
                heapq.heappush(waiting, rank)
            index[rank].append(places[low:high])

    add(begins)
    while waiting:
        rank = heapq.heappop(waiting)
        lists = index.pop(rank)
        places = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
        places = places[ranks[places] == rank]
        if not len(places):
            continue
        # One merge in each word at a time, the leftmost: it may open a pair of lower rank.
        owner = word[places]
        later = np.concatenate([[False], owner[1:] == owner[:-1]])
        if later.any():
            index[rank].append(places[later])
            heapq.heappush(waiting, rank)
            places = places[~later]
        gone = after[places]
        follower = after[gone]
        symbols[places] = rank
        symbols[gone] = -1
        ranks[gone] = -1
        after[places] = follower
        linked = follower >= 0
        before[follower[linked]] = places[linked]
        ranks[places] = -1
        ranks[places[linked]] = vocabulary.rank(symbols[places[linked]], symbols[follower[linked]])
        previous = before[places]
        previous = previous[previous >= 0]
        ranks[previous] = vocabulary.rank(symbols[previous], symbols[after[previous]])
        add(np.concatenate([places[linked], previous]))
    kept = symbols >= 0
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def encode_block(texts: Iterable[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Token ids of each text; the words of all texts are encoded together."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    split = [np.fromiter(map(numbers.__getitem__, _SPLIT.findall(text)), np.int64) for text in texts]
    ids, bounds = replay_merges([word.encode() for word in numbers], vocabulary)
    lengths = np.diff(bounds)
    for words in split:
        sizes = lengths[words]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[words] - ends + sizes, sizes)
        yield ids[places]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes that the tokens stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", digests: bool = False) -> DataFrame:
    """Encode every whole text, without special tokens.

    Returns the key, ``n_tokens`` and ``tokens`` (array of ids), one row per
    input row. With ``digests``, hashes take the place of the tokens:
    ``ids_sha256`` of the ids as little-endian 32-bit integers and
    ``decoded_sha256`` of the bytes they decode to. A null text counts as
    empty and has no tokens. The rank file is read on the driver's side and
    sent to the executors.
    """
    session = docs.sparkSession
    session.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(SparkFiles.get(name))
        for batch in batches:
            _, bounds = textblocks.text_bytes(batch.column("text"))
            for low, high in textblocks.blocks(bounds, BLOCK_BYTES):
                rows = batch.slice(low, high - low)
                out: dict[str, list] = {"n_tokens": []}
                for ids in encode_block([text or "" for text in rows.column("text").to_pylist()], vocabulary):
                    out["n_tokens"].append(len(ids))
                    if digests:
                        raw = ids.astype("<u4").tobytes()
                        out.setdefault("ids_sha256", []).append(hashlib.sha256(raw).hexdigest())
                        back = hashlib.sha256(decode(ids, vocabulary)).hexdigest()
                        out.setdefault("decoded_sha256", []).append(back)
                    else:
                        out.setdefault("tokens", []).append(ids.astype(np.int32))
                columns = [rows.column(key), pa.array(out.pop("n_tokens"), pa.int64()), *map(pa.array, out.values())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", *out])

    kind = docs.schema[key].dataType.simpleString()
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "tokens array<int>"
    return docs.select(key, F.col("text").cast("string")).mapInArrow(
        releasing(encode), f"`{key}` {kind}, n_tokens long, {columns}"
    )
