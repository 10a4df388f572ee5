"""Groups of spelling variants: words that differ by one letter, led by their most frequent form.

Two words are compared only if one half of the first stands in the second. A
single edit leaves one of two disjoint halves whole and moves it by one place at
most. So each word contributes its two halves, other words contribute their
pieces of the same lengths at places within one, and both meet in a join. Common
halves such as endings would still bring thousands of words together. The edited
half has an untouched quarter as well, which joins the key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.llm import textblocks
from verity.session import stored

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's most frequent neighbour is its form if it occurs at least this many times as often.
FORM_FACTOR = 5

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it hands them on.
_HELD_WORDS = 200_000


def _count_words(min_length: int):
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            texts = batch.column("text").drop_null()
            _, bounds = textblocks.text_bytes(texts)
            for low, high in textblocks.blocks(bounds):
                text = "\n".join(texts.slice(low, high - low).to_pylist())
                # Only ASCII letters have a lower case in bytes.
                counts.update(words.findall(text.encode().lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return apply


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each word of ``min_length`` letters or more occurs in ``text``.

    Words are longest runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower
    case. Words that occur fewer than ``min_count`` times are left out. Null texts have none.
    """
    parts = docs.select("text").mapInArrow(_count_words(min_length), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _chunk(length: Column, kept: int, change: int) -> Column:
    """The letters that survive an edit outside of quarter ``kept``'s half and of that quarter, as a join key.

    ``length`` belongs to the word that is cut into quarters. The text is taken from ``word``,
    which may be longer by ``change`` letters; all that follows the edit has moved by as much.
    """
    half = F.floor(length / 2).cast("int")
    first, third = F.floor(half / 2).cast("int"), F.floor((length - half) / 2).cast("int")
    quarters = [(F.lit(0), first), (first, half - first), (half, third), (half + third, length - half - third)]
    # The edit lies in the quarter beside the kept one; the whole other half survives, too.
    edited = kept ^ 1
    other = (F.lit(0), half) if kept > 1 else (half, length - half)
    moved = [change if kept < 2 else 0, change if kept > edited else 0]
    texts = [F.substring("word", at + by + 1, size) for (at, size), by in zip((other, quarters[kept]), moved)]
    return F.struct(length.alias("length"), F.lit(kept).alias("kept"), F.concat(*texts).alias("text"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair in both directions.
    ``words`` has distinct values of ``word``, of four letters or more.
    """
    length = F.char_length("word")
    own = F.explode(F.array(*(_chunk(length, kept, 0) for kept in range(4)))).alias("chunk")
    grams = [_chunk(length - change, kept, change) for change in (-1, 0, 1) for kept in range(4)]
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*grams)).alias("chunk"))
    # Either side has many times the size of ``words``, from which Spark would judge it small enough to broadcast.
    pairs = words.select("word", "n", own).join(others.hint("merge"), "chunk").filter(F.levenshtein("word", "near", 1) == 1)
    return pairs.select("word", "n", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each round doubles the distance, and forms grow ever more frequent."""
    roots = stored(forms.select("word", F.col("form").alias("root")).filter("root IS NOT NULL"), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if roots.filter("further IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("further")


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """The likely standard form of every word of ``word_counts``.

    Returns ``word``, ``form`` (its most frequent near word, the first in code
    point order of several, if that occurs ``factor`` times as often; else null), ``root``
    (where forms lead in the end; the word itself if it has none), ``n``, ``n_near``
    (number of near words) and ``form_n``.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    rows = words.join(near, "word", "left")
    formed = -F.col("best.n") >= factor * F.col("n")
    rows = rows.select(
        "word",
        F.when(formed, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.n")).alias("form_n"),
    )
    rows = stored(rows, "forms")
    found = rows.join(_roots(rows), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
