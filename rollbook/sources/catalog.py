"""Manage databases and external tables in the Spark catalog. These operations never write or delete data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.frames import quoted
from rollbook.workspace import new_folder

_DEFINITION_PROPERTY = "rollbook.definition"
_HOME_PROPERTY = "rollbook.home"
_SHOWN_PROPERTY = "rollbook.shown"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ensure_database(spark: SparkSession, name: str) -> None:
    if not spark.catalog.databaseExists(quoted(name)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")


@contextmanager
def use_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the current database for the duration of a ``with`` block, creating it if needed."""
    _ensure_database(spark, name)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def new_database(spark: SparkSession) -> str:
    """Create an empty database in the workspace and return its name."""
    name = f"rollbook_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_sql_string_literal(new_folder(spark, 'database'))}"
    )
    return name


def table_definition(
    schema: StructType, file_format: str, layout_clause: str = ""
) -> str:
    """Build the ``CREATE TABLE`` DDL between name and location. ``layout_clause`` sets bucketing or partitioning."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    return f"({columns}) USING {file_format} {layout_clause}"


def partition_value(name: str) -> str:
    """Extract the value from a partition spec or directory name, such as ``signup_year=2020``."""
    return unquote(name.partition("=")[2])


class CatalogEntry:
    """Catalog entry for an external table whose files are all stored under the root directory ``home``.

    If ``home`` is omitted, a registered table keeps its current root and a new table uses one under the database location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        database: str | None = None,
        home: str | None = None,
    ):
        self._spark = spark
        self.database = database or spark.catalog.currentDatabase()
        _ensure_database(spark, self.database)
        self.name = f"{quoted(self.database)}.{quoted(name)}"
        self.home = (
            home
            or self._properties().get(_HOME_PROPERTY)
            or f"{spark.catalog.getDatabase(quoted(self.database)).locationUri}/{name.lower()}.rollbook"
        )

    def declare(self, definition: str, location: str) -> None:
        """Register the table with the given :func:`table_definition` and location, replacing any existing entry."""
        if self._own_properties(definition):
            self._alter(f"SET LOCATION {_sql_string_literal(location)}")
            return
        if self._spark.catalog.tableExists(self.name):
            self._drop_but_keep_files()
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {self.name} {definition} LOCATION {_sql_string_literal(location)} TBLPROPERTIES "
            f"('{_DEFINITION_PROPERTY}' = {_sql_string_literal(definition)}, '{_HOME_PROPERTY}' = {_sql_string_literal(self.home)})"
        )

    def shown_change(self, definition: str) -> str | None:
        """Return the last value set by :meth:`note_shown_change`, if the table's definition and root still match."""
        return self._own_properties(definition).get(_SHOWN_PROPERTY)

    def note_shown_change(self, name: str) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{_SHOWN_PROPERTY}' = {_sql_string_literal(name)})"
        )

    def partition_values(self) -> list[str]:
        """Return the partition values registered in the catalog."""
        return [
            partition_value(name)
            for (name,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def add_partitions(self, column: str, locations: dict[str, str]) -> None:
        clauses = (
            f"{self._partition(column, value)} LOCATION {_sql_string_literal(path)}"
            for value, path in locations.items()
        )
        self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def move_partition(self, column: str, value: str, location: str) -> None:
        self._alter(
            f"{self._partition(column, value)} SET LOCATION {_sql_string_literal(location)}"
        )

    def drop_partition(self, column: str, value: str) -> None:
        self._alter(f"DROP IF EXISTS {self._partition(column, value)}")

    @staticmethod
    def _partition(column: str, value: str) -> str:
        return f"PARTITION ({quoted(column)} = {_sql_string_literal(value)})"

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _properties(self) -> dict[str, str]:
        if not self._spark.catalog.tableExists(self.name):
            return {}
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _own_properties(self, definition: str) -> dict[str, str]:
        """Return the table properties if the definition and root directory match, otherwise an empty dict."""
        props = self._properties()
        return (
            props
            if (props.get(_DEFINITION_PROPERTY), props.get(_HOME_PROPERTY))
            == (definition, self.home)
            else {}
        )

    def _drop_but_keep_files(self) -> None:
        """Drop the table. A managed table is first pointed at a nonexistent path so Spark does not delete its data."""
        catalog = self._spark.catalog
        if catalog.getTable(self.name).tableType == "MANAGED":
            if any(column.isPartition for column in catalog.listColumns(self.name)):
                raise ValueError(
                    f"{self.name} is managed and partitioned; replacing it would delete its files."
                )
            self._alter(
                f"SET LOCATION {_sql_string_literal(f'{self.home}/unused-{uuid.uuid4().hex}')}"
            )
        self._spark.sql(f"DROP TABLE {self.name}")
