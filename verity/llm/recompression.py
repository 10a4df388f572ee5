"""Long passages that documents repeat, found by recompression.

Every text is shortened in rounds: runs of one symbol get a name, then
neighbouring pairs do. A name is a hash of what it stands for, so all tasks
agree on it without a shared dictionary. Whether two neighbours merge depends
only on the symbols around them. A passage that occurs twice therefore gets the
same names in both places, except near its borders.

After ``ROUNDS`` rounds a symbol stands for about eight words. A repeated window
consists of symbols that several texts share, so one unshared symbol rules out
every window around it. Only what is left, little more than the repeated
passages themselves, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from verity.llm import textblocks
from verity.operators.membership import with_possible
from verity.session import stored

WINDOW_WORDS = 50
ROUNDS = 7

_U = np.uint64
_RUN, _TIMES, _LEFT, _RIGHT = (_U(2 * n + 1) for n in np.random.default_rng(8).integers(1 << 62, size=4))


@dataclass
class Symbols:
    """Symbols in text order; each stands for the words ``start:end`` of document ``doc``.

    Wherever the words ``low:high`` stand, they hold this symbol at the same place.
    """

    name: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> Symbols:
        return Symbols(*(values[rows] for values in vars(self).values()))


def _joined(symbols: Symbols, first: np.ndarray, last: np.ndarray, name: np.ndarray) -> Symbols:
    """One symbol for each stretch of neighbours ``first`` to ``last``."""
    low = np.minimum.reduceat(symbols.low, first)
    high = np.maximum.reduceat(symbols.high, first)
    return Symbols(name, symbols.doc[first], symbols.start[first], symbols.end[last], low, high)


def _depend(symbols: Symbols, rows: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``rows`` depend on once their neighbour at ``step`` matters; beyond the text, one word more."""
    other = np.clip(rows + step, 0, len(symbols.name) - 1)
    inside = (other != rows) & (symbols.doc[other] == symbols.doc[rows])
    low = np.where(inside, symbols.low[other], symbols.start[rows] - (step < 0))
    high = np.where(inside, symbols.high[other], symbols.end[rows] + (step > 0))
    return np.minimum(low, symbols.low[rows]), np.maximum(high, symbols.high[rows])


def _name_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each longest run of equal symbols by one symbol."""
    repeats = (symbols.name[1:] == symbols.name[:-1]) & (symbols.doc[1:] == symbols.doc[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~repeats]))
    last = np.concatenate([first[1:], [len(symbols.name)]]) - 1
    times = last - first + 1
    name = symbols.name[first]
    name = np.where(times > 1, textblocks.mix(name * _RUN + times.astype(_U) * _TIMES), name)
    runs = _joined(symbols, first, last, name)
    # A run ends where another symbol begins. The next word tells that if it differs from the run's own.
    before, after = runs.start - 1, runs.end
    unclear_left = words[np.maximum(before, 0)] == words[symbols.end[first] - 1]
    unclear_right = words[np.minimum(after, len(words) - 1)] == words[symbols.start[last]]
    low, high = np.minimum(runs.low, before), np.maximum(runs.high, after + 1)
    for step, unclear in ((-1, unclear_left), (1, unclear_right)):
        rows = np.flatnonzero(unclear)
        more_low, more_high = _depend(runs, rows, step)
        low[rows], high[rows] = np.minimum(low[rows], more_low), np.maximum(high[rows], more_high)
    runs.low, runs.high = low, high
    return runs


def _name_pairs(symbols: Symbols, turn: int) -> Symbols:
    """Merge neighbours of which the first is a left symbol of this turn and the second a right one."""
    left = (textblocks.mix(symbols.name ^ _U(turn + 1)) & _U(1)).astype(bool)
    pair = left[:-1] & ~left[1:] & (symbols.doc[1:] == symbols.doc[:-1])
    opens, closes = np.concatenate([pair, [False]]), np.concatenate([[False], pair])
    low, high = symbols.low.copy(), symbols.high.copy()
    for step, alone in ((1, left & ~opens), (-1, ~left & ~closes)):
        rows = np.flatnonzero(alone)
        low[rows], high[rows] = _depend(symbols, rows, step)
    symbols.low, symbols.high = low, high
    first = np.flatnonzero(~closes)
    last = first + opens[first]
    name = symbols.name[first]
    name = np.where(last > first, textblocks.mix(name * _LEFT + symbols.name[last] * _RIGHT), name)
    return _joined(symbols, first, last, name)


def recompress(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Shorten documents whose word hashes are ``words[bounds[i]:bounds[i + 1]]``."""
    at = np.arange(len(words))
    symbols = Symbols(words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), at, at + 1, at, at + 1)
    for turn in range(rounds if len(words) else 0):
        symbols = _name_pairs(_name_runs(symbols, words), turn)
    return symbols


def _telling(symbols: Symbols, bounds: np.ndarray, window: int) -> Symbols:
    """The symbols that every window around them is bound to share with its copies."""
    inside = (symbols.low >= bounds[symbols.doc]) & (symbols.high <= bounds[symbols.doc + 1])
    return symbols.take(inside & (symbols.high - symbols.low <= window))


def _windows_around(symbols: Symbols, starts: int, window: int) -> np.ndarray:
    """For each of the first ``starts`` words, whether a window from there holds one of the symbols."""
    change = np.zeros(starts + 1, dtype=np.int64)
    np.add.at(change, np.clip(symbols.high - window, 0, starts), 1)
    np.add.at(change, np.clip(symbols.low + 1, 0, starts), -1)
    return np.cumsum(change[:-1]) > 0


def _window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    """Which words begin a window that ends within their document."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return room >= window


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column, block by block: first and last row, hashes, bounds."""
    data, bounds = textblocks.text_bytes(texts)
    for low, high in textblocks.blocks(bounds):
        words = textblocks.split_words(data[bounds[low] : bounds[high]], bounds[low : high + 1], fold_case=False)
        yield low, high, words.hashes(), words.first


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """One list for each row, from values that are ordered by owner."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


_NAMED = (
    "id long, mark int, text_key binary, n_words long, open boolean, names array<long>, lows array<int>, highs array<int>"
)
_RANGES = "array<struct<start: int, end: int>>"


def _name_symbols(window: int):
    """Telling symbols of each document, and whether it has windows without any."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, bounds in _word_blocks(batch.column("text")):
                telling = _telling(recompress(words, bounds), bounds, window)
                unnamed = _window_starts(bounds, window) & ~_windows_around(telling, len(words), window)
                opened = np.bincount(np.repeat(np.arange(high - low), np.diff(bounds))[unnamed], minlength=high - low)
                rows, first = batch.slice(low, high - low), bounds[telling.doc]
                lists = telling.name.view(np.int64), (telling.low - first), (telling.high - first)
                columns = [
                    *(rows.column(name) for name in ("id", "mark", "text_key")),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(opened > 0),
                    _lists(lists[0], telling.doc, high - low),
                    *(_lists(places.astype(np.int32), telling.doc, high - low) for places in lists[1:]),
                ]
                names = ["id", "mark", "text_key", "n_words", "open", "names", "lows", "highs"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return apply


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _unresolved(window: int):
    """Where windows start in which every telling symbol is shared."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.concatenate([[0], np.cumsum(batch.column("n_words").to_numpy())])
            for low, high in textblocks.blocks(sizes):
                rows, bounds = batch.slice(low, high - low), sizes[low : high + 1] - sizes[low]
                names = rows.column("names")
                doc = np.repeat(np.arange(high - low), names.value_lengths().to_numpy(zero_copy_only=False))
                own = ~np.isin(_flat(names), _flat(rows.column("shared").drop_null()))
                places = [(_flat(rows.column(name)) + bounds[doc])[own] for name in ("lows", "highs")]
                symbols = Symbols(_flat(names)[own], doc[own], *places, *places)
                left = _window_starts(bounds, window) & ~_windows_around(symbols, int(bounds[-1]), window)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], left, [False]]).astype(np.int8))).reshape(-1, 2)
                # No window starts at a document's last word, so no range leaves its document.
                doc = np.searchsorted(bounds, edges[:, 0], side="right") - 1
                edges = (edges - bounds[doc, None]).astype(np.int32)
                offsets = pa.array(np.searchsorted(doc, np.arange(high - low + 1)).astype(np.int32))
                ranges = pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["start", "end"])
                columns = [rows.column("id"), rows.column("mark"), pa.ListArray.from_arrays(offsets, ranges)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "ranges"])

    return apply


_WINDOWS = "id long, mark int, start int, one long, two int"


def _fingerprints(window: int):
    """Fingerprints of the windows that start in the given ranges."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, bounds in _word_blocks(batch.column("text")):
                rows = batch.slice(low, high - low)
                ranges = rows.column("ranges")
                owner = np.repeat(np.arange(high - low), ranges.value_lengths().to_numpy(zero_copy_only=False))
                first, last = (side.to_numpy(zero_copy_only=False) for side in ranges.flatten().flatten())
                sizes = last - first
                doc = np.repeat(owner, sizes)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
                starts = place + bounds[doc]
                one, two = np.zeros(len(starts), _U), np.zeros(len(starts), _U)
                for step in range(window):
                    word = words[starts + step]
                    one, two = one * _LEFT + word, two * _RIGHT + word
                columns = [
                    *(rows.column(name).take(pa.array(doc)) for name in ("id", "mark")),
                    pa.array(place.astype(np.int32)),
                    pa.array(textblocks.mix(one).view(np.int64)),
                    pa.array((textblocks.mix(two) >> _U(32)).astype(np.uint32).view(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "mark", "start", "one", "two"])

    return apply


def _rows(docs: DataFrame, key: str) -> DataFrame:
    """``id``, ``text`` and ``mark``, which tells the texts of a repeated id apart."""
    return docs.select(F.col(key).cast("long").alias("id"), "text", F.hash("text").alias("mark"))


def _stretches(starts: DataFrame, window: int) -> DataFrame:
    """Word ranges covered by windows: ``id``, ``mark`` and the list ``removed``, in order."""
    keys = ["id", "mark"]
    order = Window.partitionBy(*keys).orderBy("start")
    gap = F.col("start") - F.lag("start").over(order) > window
    starts = starts.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
    starts = starts.withColumn("_stretch", F.sum("_new").over(order))
    ends = (F.max("start") + window).alias("end")
    ranges = starts.groupBy(*keys, "_stretch").agg(F.min("start").alias("start"), ends)
    return ranges.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))


def repeated_stretches(docs: DataFrame, key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """Where each document repeats ``window`` or more words of a document with a smaller id.

    Returns ``id``, ``mark`` (a hash of the text) and ``removed``: word ranges
    ``start`` to ``end`` (exclusive), in order, without overlaps. Documents that repeat
    nothing have no row. A document's own repetitions don't count, nor do rows
    that share an id. Rows with a null id repeat nothing and are not repeated.
    """
    rows = _rows(docs, key).filter("id IS NOT NULL")
    keyed = rows.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))))
    named = stored(keyed.mapInArrow(_name_symbols(window), _NAMED), "symbols").filter(F.col("n_words") >= window)

    # Equal texts: the first document stands for all, the others repeat it as a whole.
    firsts = named.groupBy("text_key").agg(F.min(F.struct("id", "mark")).alias("first")).select("first.*")
    firsts = stored(firsts, "first-texts")
    copies = named.select("id", "mark", "n_words").distinct().join(firsts, ["id", "mark"], "left_anti")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))

    # Which names stand in several texts, and which texts hold them.
    names = F.explode(F.array_distinct("names")).alias("name")
    spread = named.select(names, F.xxhash64("text_key").alias("text"))
    spread = spread.groupBy("name").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    shared = stored(spread.filter("low <> high").select("name"), "shared-names")
    unnamed = named.filter("open").select("id", F.lit(None).cast("long").alias("name"))
    found = named.select("id", names).join(shared, "name").select("id", "name").union(unnamed)
    found = stored(found.groupBy("id").agg(F.collect_set("name").alias("shared")), "shared-by-text")

    # Their remaining windows, and the first document of each.
    places = named.join(found.join(firsts, "id"), ["id", "mark"])
    places = places.select("id", "mark", "n_words", "names", "lows", "highs", "shared")
    places = places.mapInArrow(_unresolved(window), f"id long, mark int, ranges {_RANGES}").filter("size(ranges) > 0")
    places = stored(places.distinct(), "unresolved")
    # Only texts that have such windows are moved.
    texts = with_possible(rows, places, "id", "mark").filter("possible")
    texts = texts.join(places, ["id", "mark"]).select("id", "mark", "text", "ranges")
    windows = stored(texts.mapInArrow(_fingerprints(window), _WINDOWS), "windows")
    first = windows.groupBy("one", "two").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = stored(first.filter("first < last").select("one", "two", "first"), "repeated-windows")
    starts = windows.join(first, ["one", "two"]).filter("id > first").select("id", "mark", "start")
    return _stretches(starts, window).union(copies.select("id", "mark", whole.alias("removed")))


_KEPT = f"n_words long, removed {_RANGES}, kept_text string"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, kept = [], []
        for text, ranges in zip(batch.column("text"), batch.column("removed").to_pylist()):
            words = (text.as_py() or "").translate(_BLANKS).split(" ")
            words = [word for word in words if word]
            counts.append(len(words))
            for one in reversed(ranges or []):
                del words[one["start"] : one["end"]]
            kept.append(" ".join(words))
        columns = [batch.column(0), pa.array(counts, pa.int64()), batch.column("removed"), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "n_words", "removed", "kept_text"])


_BLANKS = dict.fromkeys(range(9, 14), " ")


def drop_repeats(docs: DataFrame, key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the long passages that a document with a smaller id has, too.

    Returns ``key``, ``n_words``, ``removed`` (word ranges, null if nothing was
    removed) and ``kept_text``, the other words joined by single spaces, one row
    per input row. Words are runs of characters other than space and U+0009 to
    U+000D. Null and blank texts have no words; other columns of ``docs`` are ignored.
    ``docs`` must be read from stored files.
    """
    removed = stored(repeated_stretches(docs, key, window), "repeated-stretches")
    rows = with_possible(_rows(docs, key), removed, "id", "mark")
    # Texts that repeat nothing stay where they are.
    cut = rows.filter("possible").join(removed, ["id", "mark"], "left").select("id", "text", "removed")
    whole = rows.filter("NOT possible").select("id", "text", F.lit(None).cast(_RANGES).alias("removed"))
    rows = cut.union(whole).select(F.col("id").alias(key), "text", "removed")
    return rows.mapInArrow(_cut, f"`{key}` long, {_KEPT}")
