"""The rule model: one validated rule as the planner sees it.

Rule config rows are control data (tens to thousands of rows), so they are
collected to the driver once per run and turned into ``Rule`` objects. Source
rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The row checks: a row fails when one Boolean predicate on it is true.
ROW_CHECK_TYPES = (
    "NULL_CHECK",
    "RANGE_CHECK",
    "MIN_LENGTH_CHECK",
    "MAX_LENGTH_CHECK",
    "EXACT_LENGTH_CHECK",
    "EMPTY_STRING_CHECK",
    "POSITIVE_CHECK",
    "REGEX_CHECK",
    "NOT_FUTURE_DATE_CHECK",
)
# All eleven supported rule types.
RULE_TYPES = ROW_CHECK_TYPES + ("DUPLICATE_CHECK", "CUSTOM_SQL")
# The subset the modular runner knows.
MODULAR_TYPES = ("NULL_CHECK", "RANGE_CHECK", "MIN_LENGTH_CHECK", "DUPLICATE_CHECK")

DUPLICATE_MODES = ("groups", "rows")


def split_columns(text: str | None) -> tuple[str, ...]:
    """Column list of a rule: comma separated, items trimmed, empties dropped."""
    if text is None:
        return ()
    return tuple(part.strip() for part in text.split(",") if part.strip())


def format_bound(value: float | int | None) -> str:
    """Bound as written in a label: whole numbers without a decimal part."""
    if value is None:
        return "NULL"
    number = float(value)
    if number.is_integer():
        return str(int(number))
    return repr(number)


def literal_bound(value: float | int | None):
    """Bound as compared: whole numbers as integers so large keys stay exact."""
    if value is None:
        return None
    number = float(value)
    if number.is_integer():
        return int(number)
    return number


@dataclass(frozen=True)
class Rule:
    """One rule applied to one table (a config row or a flattened suite rule)."""

    ordinal: int
    rule_id: str | None
    rule_type: str | None
    database_name: str | None
    schema_name: str | None
    table_name: str | None
    column_names: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    threshold: float | None = None
    severity: str | None = None
    is_active: bool | None = True
    created_by: str | None = None
    pattern: str | None = None
    custom_sql: str | None = None
    duplicate_mode: str | None = None
    family: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def columns(self) -> tuple[str, ...]:
        return split_columns(self.column_names)

    @property
    def effective_threshold(self) -> float:
        return 0.0 if self.threshold is None else float(self.threshold)

    @property
    def counts_rows(self) -> bool:
        """Duplicate rules count rows only when asked; groups are the default."""
        return (self.duplicate_mode or "groups").strip().lower() == "rows"

    @property
    def source_location(self) -> str:
        return f"{self.database_name}.{self.schema_name}.{self.table_name}"

    @property
    def table_key(self) -> str:
        """Tables are matched case-insensitively."""
        return f"{self.database_name}.{self.schema_name}.{self.table_name}".upper()

    def with_(self, **changes) -> Rule:
        return replace(self, **changes)


def rule_label(rule: Rule) -> str:
    """The ``rule_expression`` text recorded for a rule."""
    c = rule.column_names
    kind = rule.rule_type
    if kind == "NULL_CHECK":
        return f"{c} IS NOT NULL"
    if kind == "RANGE_CHECK":
        return f"{c} BETWEEN {format_bound(rule.min_value)} AND {format_bound(rule.max_value)}"
    if kind == "MIN_LENGTH_CHECK":
        return f"LENGTH({c}) >= {format_bound(rule.min_value)}"
    if kind == "MAX_LENGTH_CHECK":
        return f"LENGTH({c}) <= {format_bound(rule.max_value)}"
    if kind == "EXACT_LENGTH_CHECK":
        return f"LENGTH({c}) = {format_bound(rule.min_value)}"
    if kind == "EMPTY_STRING_CHECK":
        return f"{c} IS EMPTY"
    if kind == "POSITIVE_CHECK":
        return f"{c} > 0"
    if kind == "REGEX_CHECK":
        return f"{c} MATCHES {rule.pattern}"
    if kind == "NOT_FUTURE_DATE_CHECK":
        return f"{c} <= CURRENT_DATE"
    if kind == "DUPLICATE_CHECK":
        return f"DUPLICATE CHECK ON ({c})"
    if kind == "CUSTOM_SQL":
        return "CUSTOM SQL"
    return f"{kind} ON ({c})"


def missing_parameter(rule: Rule) -> str | None:
    """Name the required parameter a rule lacks, or None when it has them all."""
    kind = rule.rule_type
    if kind == "RANGE_CHECK" and rule.min_value is None and rule.max_value is None:
        return "RANGE_CHECK needs min_value or max_value"
    if kind in ("MIN_LENGTH_CHECK", "EXACT_LENGTH_CHECK") and rule.min_value is None:
        return f"{kind} needs min_value"
    if kind == "MAX_LENGTH_CHECK" and rule.max_value is None:
        return "MAX_LENGTH_CHECK needs max_value"
    if kind == "REGEX_CHECK" and not rule.pattern:
        return "REGEX_CHECK needs a pattern"
    if kind == "CUSTOM_SQL" and not (rule.custom_sql or "").strip():
        return "CUSTOM_SQL needs a query"
    if kind in RULE_TYPES and kind != "CUSTOM_SQL" and not rule.columns:
        return f"{kind} needs a column"
    return None
