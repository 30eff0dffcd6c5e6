"""Building small inputs and comparing results."""

import os
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.schema import MEMBER_COLUMNS, MEMBER_SCHEMA
from rollbook.sources.datasets import TABLE_SCHEMAS
from rollbook.sources.journal import Change, Journal

SPACED_HEADER = ", ".join(MEMBER_COLUMNS)
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Stopped(Exception):
    """Stands for an application that is killed at an awkward moment."""


def stop(*_: object) -> None:
    raise Stopped


def run_with_simulated_crashes[Result](job: Callable[[], Result]) -> Result:
    """Stop a job right after each step that it records in a table's journal, and start it again until it ends."""
    record, stops = Journal.record, 0

    def record_and_stop(journal: Journal, change: Change) -> None:
        record(journal, change)
        if change.step is not None:
            raise Stopped

    with mock.patch.object(Journal, "record", record_and_stop):
        while stops < 50:
            try:
                result = job()
            except (Stopped, StreamingQueryException) as error:
                if Stopped.__name__ not in f"{error!r} {error}":
                    raise
                stops += 1
            else:
                assert stops, "The job recorded no step."
                return result
    raise AssertionError("The job does not get ahead.")


def with_task_failure(rows: DataFrame) -> DataFrame:
    """Rows whose tasks fail when they run."""
    return rows.where(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )


def _arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    named = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(named, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """A DataFrame from tuples, or from dicts in which absent columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def members(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, MEMBER_SCHEMA, rows)


def member_line(**values: object) -> str:
    """A CSV line of the member columns, in which absent ones are empty."""
    return ",".join(str(values.get(name, "")) for name in MEMBER_COLUMNS)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(schema, rows), path)


def backdate(path: Path, days: int) -> None:
    """Give a file the date that it would have kept if it had been moved in."""
    then = time.time() - days * 86_400
    os.utime(path, (then, then))


def write_data_set(folder: Path, tables: Mapping[str, list]) -> str:
    """A data set with the given tables; the others are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """A folder of text files from their lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """The columns, like a DataFrame's ``dtypes``, and the rows of a DuckDB statement over a data set's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        types = (str(kind).lower().replace(" ", "") for kind in result.types)
        return [
            (name, _SPARK_TYPES.get(kind, kind))
            for name, kind in zip(result.columns, types)
        ], result.fetchall()


def physical_plan(result: DataFrame, mode: str = "simple") -> str:
    """What ``explain`` would print."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), mode
    )


def collect_rows(result: DataFrame) -> list[tuple]:
    return [tuple(row) for row in result.collect()]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sorted by the exact columns, so that tiny differences between floats cannot change the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(rows: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """The same rows, each as often, in any order."""
    tolerant = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(rows) == tolerant


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(collect_rows(result), expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert result.dtypes == columns
    assert_rows(result, rows)


def edit_distance(left: str, right: str) -> int:
    """The fewest insertions, deletions and replacements between two texts, by the textbook table."""
    above = list(range(len(right) + 1))
    for i, letter in enumerate(left, start=1):
        row = [i]
        for j, other in enumerate(right):
            row.append(min(row[j] + 1, above[j + 1] + 1, above[j] + (letter != other)))
        above = row
    return above[-1]


def components(edges: Iterable[tuple[int, int]]) -> dict[int, frozenset[int]]:
    """The connected nodes of each node on an edge."""
    found: dict[int, frozenset[int]] = {}
    for a, b in edges:
        joined = found.get(a, frozenset([a])) | found.get(b, frozenset([b]))
        found.update(dict.fromkeys(joined, joined))
    return found
