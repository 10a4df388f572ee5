"""Mistyped codes and the known codes that they probably stand for.

Two codes at most two edits apart become equal once at most two characters are
deleted from each. So every code is listed under what remains of it after up to
two deletions, and codes that meet there are compared. That list grows with the
square of the length. Longer codes are cut into three pieces instead: two
edits leave one piece whole and move it by at most two places.

Most known codes are near no mistyped one. Their entries are ruled out where they
are made, so the join moves little more than those that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.operators.items import normalized_code
from verity.operators.membership import with_possible
from verity.session import stored

MOST_EDITS = 2
#: Known codes of more characters are found by their pieces.
LONGEST_LISTED = 32


def _deletions(code: Column) -> Column:
    """What remains of a code after none, one or two deletions."""

    def one_less(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))),
        )

    once = F.array_distinct(one_less(code))
    return F.array_distinct(F.concat(F.array(code), once, F.flatten(F.transform(once, one_less))))


def _piece(code: Column, length: Column, number: Column, shift: Column) -> Column:
    """A third of a code of ``length`` characters, named by length and number, read ``shift`` places further on."""
    start = F.floor(length * number / 3).cast("int")
    end = F.floor(length * (number + 1) / 3).cast("int")
    text = F.substring(code, F.greatest(start + shift, F.lit(0)) + 1, end - start)
    return F.concat_ws(":", length.cast("string"), number.cast("string"), text)


def _known_pieces(code: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda n: _piece(code, F.char_length(code), n, F.lit(0)))


def _possible_pieces(code: Column) -> Column:
    """The pieces that a known code within two edits may share with this one."""
    near = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    thirds = F.sequence(F.lit(0), F.lit(2))
    return F.array_distinct(
        F.flatten(
            F.flatten(
                F.transform(
                    near,
                    lambda more: F.transform(
                        thirds,
                        lambda n: F.transform(near, lambda shift: _piece(code, F.char_length(code) + more, n, shift)),
                    ),
                )
            )
        )
    )


def _entries(codes: DataFrame, traces: Column) -> DataFrame:
    """Each code under the hashes of its ``traces``; the codes are compared later, so equal hashes do no harm."""
    return codes.select("*", F.explode(traces).alias("trace")).withColumn("trace", F.xxhash64("trace"))


def _entries_to_meet(codes: DataFrame, traces: Column, wanted: DataFrame) -> DataFrame:
    """The entries of ``codes`` without most of those that ``wanted`` lacks."""
    return with_possible(_entries(codes, traces), wanted, "trace").filter("possible").drop("possible")


def repair_codes(used: DataFrame, known: DataFrame, code: str = "itemnum") -> DataFrame:
    """One row per code of ``used`` that ``known`` lacks, with the nearest known code.

    Case and surrounding spaces don't count; NULL and empty codes are left out. ``distance`` is
    NULL if no known code is within two edits. ``suggestion`` is NULL if several are equally near.
    """
    known = known.select(normalized_code(code).alias("known")).filter("known <> ''").distinct()
    known = stored(known, "known-codes")
    unknown = used.select(normalized_code(code).alias(code)).filter(F.col(code) != "").groupBy(code)
    unknown = unknown.agg(F.count("*").alias("rows")).join(known, F.col(code) == F.col("known"), "left_anti")
    unknown = stored(unknown, "unknown-codes")

    length, own, codes = F.char_length("known"), F.char_length(code), unknown.select(code)
    wanted = stored(_entries(codes.filter(own <= LONGEST_LISTED + MOST_EDITS), _deletions(F.col(code))), "wanted-traces")
    possible = stored(_entries(codes.filter(own > LONGEST_LISTED - MOST_EDITS), _possible_pieces(F.col(code))), "wanted-pieces")
    listed = _entries_to_meet(known.filter(length <= LONGEST_LISTED), _deletions(F.col("known")), wanted)
    pieces = _entries_to_meet(known.filter(length > LONGEST_LISTED), _known_pieces(F.col("known")), possible)
    met = wanted.join(listed, "trace").unionByName(possible.join(pieces, "trace")).select(code, "known").distinct()
    near = met.withColumn("distance", F.levenshtein(code, "known", MOST_EDITS)).filter("distance > 0")
    near = near.groupBy(code, "distance").agg(F.count("*").alias("candidates"), F.min("known").alias("known"))
    best = near.groupBy(code).agg(F.min(F.struct("distance", "candidates", "known")).alias("best"))
    return unknown.join(best, code, "left").select(
        code,
        "rows",
        F.col("best.distance").cast("int").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.known")).alias("suggestion"),
    )
