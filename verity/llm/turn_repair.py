"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A good conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn. Every conversation becomes a signature with one
letter per turn, which tells role and fault. All signatures together form an
automaton that shares their endings: sorted from the end, each distinct ending
is met once. For every ending and every state of the grammar it holds the
cheapest way to finish, so conversations that end alike are solved together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_type

from verity.session import stored


ROWS_PER_BATCH = 1000
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn that is kept leads.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_ORDERLY = {"su", "ua", "au"}
_DROPPED = "-"
_SPACES = r"\x20\x09-\x0D"


def _expected(state: int) -> int:
    """The state after the only turn that can be added: an answer to a user, else a user turn."""
    return ASSISTANT if state == USER else USER


# For each grammar state of an ending: cost, rank of its edits among the four in ASCII order,
# edits up to the next turn, and the state after them.
Ending = tuple[tuple[int, int, str, int], ...]


def _ranked(best: list[tuple[int, str, str, int]]) -> Ending:
    """Allow insertions before each way to go on, then rank the results."""
    for _ in best:
        for state, known in enumerate(best):
            cost, order, edits, after = best[_expected(state)]
            best[state] = min(known, (cost + INSERT_COST, "I" + order, "I" + edits, after))
    orders = sorted({order for _, order, _, _ in best})
    return tuple((cost, orders.index(order), edits, after) for cost, order, edits, after in best)


_TOO_MUCH = 1 << 60
FINISHED = _ranked([(0 if state in (START, ASSISTANT) else _TOO_MUCH, "", "", state) for state in range(4)])


def extend(ending: Ending, letter: str) -> Ending:
    """The ending with one more turn before it.

    Letters are role initials, capital if the turn is cut short, ``x`` for
    any other role, and ``-`` for a turn that must go.
    """

    def option(cost: int, edit: str, after: int) -> tuple[int, str, str, int]:
        # Digits rank the edits that follow.
        return cost + ending[after][0], f"{edit}{ending[after][1]}", edit, after

    best = []
    for state in range(4):
        options = [option(DELETE_COST, "D", state)]
        if letter != _DROPPED:
            extra = TRUNCATED_COST if letter.isupper() else 0
            options.append(option(extra + RETYPE_COST, "R", _expected(state)))
            kept = _KEPT.get(letter.lower(), {}).get(state)
            if kept is not None:
                options.append(option(extra, "K", kept))
        best.append(min(options))
    return _ranked(best)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of reversed signatures that arrive sorted; only the latest one's endings are held."""
    before, endings = "", [FINISHED]
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column("backwards").to_pylist():
            same = 0
            while same < min(len(before), len(backwards)) and before[same] == backwards[same]:
                same += 1
            del endings[same + 1 :]
            for letter in backwards[same:]:
                endings.append(extend(endings[-1], letter))
            before, state, audit = backwards, START, []
            for ending in reversed(endings):
                _, _, edits, state = ending[state]
                audit.append(edits)
            costs.append(endings[-1][START][0])
            audits.append("".join(audit))
        columns = [batch.column("backwards"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["backwards", "cost", "audit"])


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``backwards``, ``cost`` and ``audit`` of each distinct reversed signature."""
    rows = signatures.select("backwards").distinct().repartitionByRange("backwards").sortWithinPartitions("backwards")
    return rows.mapInArrow(_solve, "backwards string, cost long, audit string")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_PER_BATCH)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*some), types)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _described(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and reversed signature of every conversation; its turns arrive in order, one after the other."""
    for key, turns in groupby(rows, key=itemgetter(0)):
        counts, letters = dict.fromkeys(_COUNTS, 0), bytearray()
        before = last = None
        for _, present, turn, initial, fault in turns:
            if not present:
                continue
            if turn is not None:
                counts["gaps"] += max(turn - last - 1, 0) if last is not None else 0
                last = turn
            counts["illegal"] += before is not None and before + initial not in _ORDERLY
            before = initial
            letter = initial if initial in _KEPT else "x"
            if fault:
                counts[fault] += 1
                letter = letter.upper() if fault == "truncated" else _DROPPED
            letters += letter.encode()
        yield key, *counts.values(), letters[::-1].decode()


def _ordered(turns: DataFrame, present: str | None) -> DataFrame:
    """The columns in use, with nulls of role and text as one space, and a digest that tells turns apart."""
    known = F.lit(True) if present is None else F.coalesce(F.col(present), F.lit(False))
    role, text = (F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", known.alias("present"), F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", "role", "text").cast("binary"))))


def _fault(repeated: Column) -> Column:
    blank = ~F.col("text").rlike(f"[^{_SPACES}]")
    ended = F.col("text").rlike(rf"[.!?][{_SPACES}]*\z")
    return F.when(blank, "blank").when(repeated, "duplicate").when(~ended, "truncated")


def conversation_plans(turns: DataFrame, present: str | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, null
    first, then by role and a digest of the text. ``present`` may name a boolean column;
    turns without it don't count, but their conversation is still reported.

    Returns ``conv_id``, ``gaps`` (turn numbers missing in between), ``blank``, ``duplicate``
    and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles
    don't follow each other), ``cost``, and ``audit``: K(eep), R(ole changed),
    D(elete) and I(nsert) in order; of equally cheap ones the first in ASCII order.
    """
    rows = _ordered(turns, present).repartition("conv_id")
    turn = F.col("turn").asc_nulls_first()
    time = F.row_number().over(Window.partitionBy("conv_id", "present", "digest").orderBy(turn))
    rows = rows.withColumn("time", time).select("*", _fault(F.col("time") > 1).alias("fault")).drop("text")
    rows = rows.sortWithinPartitions("conv_id", turn, "role", "digest", "time")
    rows = rows.select("conv_id", "present", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    names, key = ["conv_id", *_COUNTS, "backwards"], turns.schema["conv_id"].dataType
    types = [to_arrow_type(key), *[pa.int64()] * len(_COUNTS), pa.string()]
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    described = rows.mapInArrow(
        lambda batches: _batches(_described(_rows(batches)), names, types),
        f"conv_id {key.simpleString()}, {counts}, backwards string",
    )
    described = stored(described, "signatures")
    solved = stored(cheapest_edits(described), "edits")
    return described.join(solved, "backwards").select("conv_id", *_COUNTS, "cost", "audit")


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits."""
    state = START
    for edit in audit:
        role, text = "assistant" if state == USER else "user", ""
        if edit != "I":
            *_, known, text = next(turns)
            role = known if edit == "K" else role
        if edit != "D":
            state = {"s": SYSTEM, "u": USER}.get(role[0], ASSISTANT)
            yield role, text


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Carry out the edits; each conversation starts with its audit and leaves a first row without a turn."""
    for key, turns in groupby(rows, key=itemgetter(0)):
        _, audit, _, _ = next(turns)
        yield key, 0, None, None
        for position, turn in enumerate(_edited(audit, turns), 1):
            yield key, position, *turn


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, turns in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, position, role, text in turns:
            if position:
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
        yield key, digest.hexdigest()


def _repair(turns: DataFrame, plans: DataFrame, present: str | None) -> DataFrame:
    rows = _ordered(turns, present).filter("present").withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit")
    rows = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    order = [F.col("audit").asc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "digest"]
    rows = rows.sortWithinPartitions("conv_id", *order).select("conv_id", "audit", "role", "text")
    key = turns.schema["conv_id"].dataType
    names, types = ["conv_id", "position", "role", "text"], [to_arrow_type(key), pa.int64(), pa.string(), pa.string()]
    return rows.mapInArrow(
        lambda batches: _batches(_repaired(_rows(batches)), names, types),
        f"conv_id {key.simpleString()}, position long, role string, text string",
    )


def repaired_turns(turns: DataFrame, plans: DataFrame, present: str | None = None) -> DataFrame:
    """The turns of every conversation after the edits of ``conversation_plans``.

    Returns ``conv_id``, ``position`` (from 1), ``role`` and ``text``; inserted turns have
    empty texts. A conversation without turns left has no rows.
    """
    return _repair(turns, plans, present).filter("position > 0")


def repair_report(turns: DataFrame, present: str | None = None) -> DataFrame:
    """``conversation_plans`` with ``repaired_sha256``, the SHA-256 of the repaired turns.

    They are written as ``role:text`` and joined by newlines.
    """
    plans = stored(conversation_plans(turns, present), "plans")
    key = turns.schema["conv_id"].dataType
    types = [to_arrow_type(key), pa.string()]
    digests = _repair(turns, plans, present).mapInArrow(
        lambda batches: _batches(_digests(_rows(batches)), ["conv", "repaired_sha256"], types),
        f"conv {key.simpleString()}, repaired_sha256 string",
    )
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
