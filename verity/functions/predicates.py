"""Violation predicates: one Boolean Column per row-check rule.

A row violates a rule when its predicate is true. Every predicate except the
null check is NULL on a NULL value, so ``count_if`` and ``filter`` let NULL
values pass while they still count in the denominator. All are built-in
expressions, so they stay inside whole-stage codegen and push down where the
Parquet reader can use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.verdict import quoted
from verity.rules import literal_bound


def full_match_pattern(pattern: str) -> str:
    """Anchor a Java regex so it must match the whole value.

    ``rlike`` searches for a substring and ``$`` accepts a trailing newline, so
    ``\\A(?:...)\\z`` is the exact whole-value match.
    """
    return r"\A(?:" + pattern + r")\z"


def is_null(c: Column) -> Column:
    return c.isNull()


def out_of_range(c: Column, low=None, high=None) -> Column:
    """Below ``low`` or above ``high``; bounds pass, a missing bound is open."""
    lo, hi = literal_bound(low), literal_bound(high)
    parts = []
    if lo is not None:
        parts.append(c < F.lit(lo))
    if hi is not None:
        parts.append(c > F.lit(hi))
    if not parts:
        raise ValueError("a range check needs at least one bound")
    return parts[0] if len(parts) == 1 else (parts[0] | parts[1])


def shorter_than(c: Column, n) -> Column:
    """Length in characters (code points), untrimmed, below ``n``."""
    return F.length(c) < F.lit(literal_bound(n))


def longer_than(c: Column, n) -> Column:
    return F.length(c) > F.lit(literal_bound(n))


def length_differs(c: Column, n) -> Column:
    return F.length(c) != F.lit(literal_bound(n))


def blank(c: Column) -> Column:
    """Empty once leading and trailing spaces (U+0020 only) are removed."""
    return F.trim(c) == F.lit("")


def not_positive(c: Column) -> Column:
    return c <= F.lit(0)


def mismatches(c: Column, pattern: str) -> Column:
    """Does not match ``pattern`` (Java syntax) over its whole length."""
    return ~c.rlike(full_match_pattern(pattern))


def in_future(c: Column, as_of: dt.date) -> Column:
    """Later than the run date ``as_of``; the run date itself passes."""
    return c > F.lit(as_of)


def comparable(rule_type: str, df: DataFrame, column: str) -> tuple[Column, Column | None]:
    """A column as its check compares it, and a flag for values that cannot be compared.

    Text is read as a number by range and positive checks and as a date by the
    future-date check. Text that is neither becomes NULL and raises the flag, so
    one malformed value is an error of its own group and never stops a scan.
    """
    value = quoted(column)
    wanted = {"RANGE_CHECK": "double", "POSITIVE_CHECK": "double", "NOT_FUTURE_DATE_CHECK": "date"}.get(rule_type)
    if wanted is None or df.schema[column].dataType.typeName() not in ("string", "varchar", "char"):
        return value, None
    read = value.try_cast(wanted)
    return read, value.isNotNull() & read.isNull()


def violation(rule_type: str, c: Column, rule, as_of: dt.date | None) -> Column:
    """The violation predicate of a row-check rule on column ``c``."""
    if rule_type == "NULL_CHECK":
        return is_null(c)
    if rule_type == "RANGE_CHECK":
        return out_of_range(c, rule.min_value, rule.max_value)
    if rule_type == "MIN_LENGTH_CHECK":
        return shorter_than(c, rule.min_value)
    if rule_type == "MAX_LENGTH_CHECK":
        return longer_than(c, rule.max_value)
    if rule_type == "EXACT_LENGTH_CHECK":
        return length_differs(c, rule.min_value)
    if rule_type == "EMPTY_STRING_CHECK":
        return blank(c)
    if rule_type == "POSITIVE_CHECK":
        return not_positive(c)
    if rule_type == "REGEX_CHECK":
        return mismatches(c, rule.pattern)
    if rule_type == "NOT_FUTURE_DATE_CHECK":
        if as_of is None:
            raise ValueError("NOT_FUTURE_DATE_CHECK needs a run date")
        return in_future(c, as_of)
    raise ValueError(f"{rule_type} is not a row check")
