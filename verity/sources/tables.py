"""Resolve source tables by their three-part name.

A rule names its table as ``database.schema.table``. A ``TableCatalog`` maps such
a name to a DataFrame: ``ParquetCatalog`` reads a folder of tables that stands
for one database and schema, ``SessionCatalog`` asks the session's own catalogs,
and ``ResolverCatalog`` asks a function. Names are case-insensitive and every
part counts: a table of another database or schema is a missing table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# The database and schema that a folder of source tables stands for.
SOURCE_NAMESPACE = "ASSET_DB.RAW"


class MissingTable(LookupError):
    """The named table does not exist."""


class TableCatalog:
    """Maps three-part or bare table names to DataFrames."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._frames: dict[str, DataFrame] = {}
        self._missing: dict[str, str] = {}

    def _load(self, qualifiers: list[str], table: str) -> DataFrame:
        """Open a table; ``qualifiers`` are the lower-cased parts before its name, if any."""
        raise NotImplementedError

    def table(self, name: str) -> DataFrame:
        """The DataFrame of a table given by bare or qualified name."""
        parts = [part.strip().lower() for part in name.split(".")]
        key = ".".join(parts)
        if key not in self._frames and key not in self._missing:
            try:
                self._frames[key] = self._load(parts[:-1], parts[-1])
            except (PySparkException, LookupError) as exc:
                self._missing[key] = f"Table {name} does not exist: {exc}"
        if key in self._missing:
            raise MissingTable(self._missing[key])
        return self._frames[key]

    def resolve(self, database: str | None, schema: str | None, table: str | None) -> DataFrame:
        if not table:
            raise MissingTable("No table name given")
        return self.table(".".join(part for part in (database, schema, table) if part))

    def exists(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except MissingTable:
            return False

    def bind(self, query: str, database: str | None = None, schema: str | None = None) -> tuple[str, dict[str, DataFrame]]:
        """The tables that a query reads, by the names under which the returned text reads them.

        Names of one part are looked up in ``schema``, those of two parts in
        ``database``. Spark analyzes the query in a session without views and
        reports each table that it misses, with its place in the text; there the
        qualifiers are taken off. Raises ``MissingTable`` for a table that this
        catalog lacks. Other errors of the query are left to whoever runs it.
        """
        session = self.spark.newSession()
        found: dict[str, DataFrame] = {}
        names: dict[str, str] = {}
        hidden: dict[str, tuple[str, list[str]]] = {}
        home = [part for part in (database, schema) if part]
        while True:
            try:
                session.sql(query)
                break
            except PySparkException as exc:
                problem, told, places = exc.getCondition(), exc.getMessageParameters() or {}, exc.getQueryContext()
            if problem == "REQUIRES_SINGLE_PART_NAMESPACE":
                # Spark gives no place for names of three parts, but for those of two.
                shorter = _shortened(query, _name_parts(told["namespace"]), hidden)
                if shorter != query:
                    query = shorter
                    continue
            if problem != "TABLE_OR_VIEW_NOT_FOUND" or not places:
                break
            parts = _name_parts(told["relationName"])
            parts = hidden[parts[0]][1] + parts[1:] if parts[0] in hidden else parts
            full = ".".join([*home[: max(0, 3 - len(parts))], *parts]).lower()
            if full not in names:
                name = parts[-1] if parts[-1].lower() not in found else f"{parts[-1]}_{len(found)}"
                names[full], found[name.lower()] = name, self.table(full)
                session.createDataFrame([], found[name.lower()].schema).createOrReplaceTempView(f"`{name}`")
            query = f"{query[: places[0].startIndex()]}`{names[full]}`{query[places[0].stopIndex() + 1 :]}"
        for short, (original, _) in hidden.items():
            query = query.replace(short, original)
        return query, found


def _name_parts(name: str) -> list[str]:
    """The parts of a name as Spark quotes it in messages."""
    return [part.replace("``", "`") for part in name.strip("`").split("`.`")]


def _shortened(query: str, namespace: list[str], hidden: dict[str, tuple[str, list[str]]]) -> str:
    """Put a made-up name in place of a namespace, wherever its text stands; ``hidden`` keeps what it stood for."""
    dot = r"\s*\.\s*"

    def short(match: re.Match) -> str:
        name = f"namespace_{uuid.uuid4().hex}"
        hidden[name] = match[0], namespace
        return name

    return re.sub(dot.join(f"`?{re.escape(part)}`?" for part in namespace) + f"(?={dot})", short, query)


class ParquetCatalog(TableCatalog):
    """Tables stored as ``<root>/<name>.parquet`` or ``<root>/<name>`` (a file or a folder).

    With a ``namespace`` (``database.schema``), qualified names must lie in it.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.namespace = namespace.lower().split(".") if namespace else None

    def _load(self, qualifiers: list[str], table: str) -> DataFrame:
        if qualifiers and self.namespace and qualifiers != self.namespace[-len(qualifiers):]:
            raise MissingTable(f"no schema {'.'.join(qualifiers)}")
        try:
            return self.spark.read.parquet(f"{self.root}/{table}.parquet")
        except PySparkException:
            return self.spark.read.parquet(f"{self.root}/{table}")


class SessionCatalog(TableCatalog):
    """Tables of the session's catalogs; bare names are looked up in ``database`` if one is given."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark)
        self.database = database

    def _load(self, qualifiers: list[str], table: str) -> DataFrame:
        home = qualifiers or ([self.database] if self.database else [])
        return self.spark.table(".".join([*home, table]))


class ResolverCatalog(TableCatalog):
    """Tables supplied by a caller's ``(database, schema, table) -> DataFrame``
    function; any error it raises means the table is missing."""

    def __init__(self, spark: SparkSession, resolver):
        super().__init__(spark)
        self.resolver = resolver

    def resolve(self, database: str | None, schema: str | None, table: str | None) -> DataFrame:
        key = f"{database}.{schema}.{table}".lower()
        if key not in self._frames:
            try:
                self._frames[key] = self.resolver(database, schema, table)
            except Exception as exc:
                raise MissingTable(f"Table {database}.{schema}.{table} does not exist: {exc}") from exc
        return self._frames[key]

    def _load(self, qualifiers: list[str], table: str) -> DataFrame:
        database, schema = ([None, None] + qualifiers)[-2:]
        return self.resolve(database, schema, table)


def open_catalog(spark: SparkSession, source: str | TableCatalog) -> TableCatalog:
    """The catalog a job reads: the one given, or the tables of a folder."""
    return source if isinstance(source, TableCatalog) else ParquetCatalog(spark, source, SOURCE_NAMESPACE)


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The actual column name matching ``name`` case-insensitively, or None."""
    wanted = name.strip().lower()
    for column in df.columns:
        if column.lower() == wanted:
            return column
    return None
