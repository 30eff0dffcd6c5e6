"""Parse CSV text in the ``raw_line`` column into typed rows. Malformed lines never fail the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.functions.csv_fields import (
    narrowest_type,
    split_fields,
    inferred_type_name,
    cast_field,
)
from rollbook.functions.text import folded, null_if_empty
from rollbook.operators.frames import with_computed
from rollbook.schema import MEMBER_COLUMNS, MEMBER_SCHEMA


def is_header() -> Column:
    return F.col("line_no").eqNullSafe(1)


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and blank lines from numbered lines."""
    return lines_df.filter(~is_header() & (F.trim("raw_line") != ""))


def header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file, unless it is blank."""
    return lines_df.filter(is_header() & (F.trim("raw_line") != ""))


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` with its header in ``raw_line``, or an empty string if it has no header."""
    headers_df = lines_df.select(
        "file_name",
        F.when(is_header(), F.col("raw_line")).otherwise("").alias("raw_line"),
    )
    return (
        headers_df.distinct()
        .groupBy("file_name")
        .agg(F.max("raw_line").alias("raw_line"))
    )


def is_member_header(header: Column) -> Column:
    """Check whether a header lists exactly the member columns, in schema order."""
    return F.transform(split_fields(header), folded) == F.lit(list(MEMBER_COLUMNS))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return with_computed(lines_df, "fields", split_fields(F.col("raw_line")))


def parse_members_as_text(lines_df: DataFrame) -> DataFrame:
    """Parse data lines by position into string member columns. Empty and missing fields become null."""
    fields = (
        null_if_empty(F.get("fields", position)).alias(name)
        for position, name in enumerate(MEMBER_COLUMNS)
    )
    return _with_fields(lines_df).select(*fields)


def parse_members(
    lines_df: DataFrame,
    layouts_df: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the member columns and ``defect`` to data lines, mapping fields by position or by :func:`header_layouts`.

    Empty, missing and unparseable fields become null. ``defect`` is ``field_count`` if a line has the wrong number
    of fields, else ``bad_number`` if a numeric cast failed, else null. With ``layouts_df``, the fields named in
    ``extra_cols`` (lowercase) are added as strings in the array column ``extra``.
    """
    positions, num_fields = range(len(MEMBER_COLUMNS)), len(MEMBER_COLUMNS)
    if layouts_df is not None:
        lines_df = lines_df.join(
            layouts_df.select("file_name", "names", "positions"), "file_name"
        )
        positions, num_fields = [
            F.get("positions", index) - 1 for index in positions
        ], F.size("names")
    fields = {
        name: F.get("fields", position)
        for name, position in zip(MEMBER_COLUMNS, positions)
    }
    values = {
        column.name: cast_field(fields[column.name], column.dataType)
        for column in MEMBER_SCHEMA
    }
    if extra_cols:
        extra_positions = (
            F.array_position("names", name).cast("int") - 1 for name in extra_cols
        )
        values["extra"] = F.array(
            *(null_if_empty(F.get("fields", position)) for position in extra_positions)
        )
    numeric_cols = [
        column.name
        for column in MEMBER_SCHEMA
        if not isinstance(column.dataType, StringType)
    ]
    has_invalid_number = reduce(
        or_, (F.col(name).isNull() & (fields[name] != "") for name in numeric_cols)
    )
    defect = F.when(F.size("fields") != num_fields, "field_count").when(
        has_invalid_number, "bad_number"
    )
    return (
        _with_fields(lines_df)
        .withColumns(values)
        .withColumn("defect", defect)
        .drop("fields", "names", "positions")
    )


def header_layouts(headers_df: DataFrame) -> DataFrame:
    """Return each file's member column ``positions`` (1-based, 0 if missing) and its schema drift.

    Drift is reported as ``missing_columns``, ``unknown_columns`` (original spelling) and a ``reordered`` flag.
    ``names`` match ignoring padding and case. Duplicate names use the first occurrence, and empty names are ignored.
    """
    expected_names = F.lit(list(MEMBER_COLUMNS))
    header_names = F.transform(
        split_fields(F.col("raw_line")), lambda name: F.trim(name)
    )
    unknown_names = F.filter(
        header_names,
        lambda name: (name != "") & ~F.array_contains(expected_names, folded(name)),
    )
    matched_positions = F.array_remove("positions", 0)
    return (
        headers_df.withColumn("names", F.transform(header_names, folded))
        .withColumn(
            "positions",
            F.transform(
                expected_names, lambda name: F.array_position("names", name).cast("int")
            ),
        )
        .select(
            "file_name",
            "names",
            "positions",
            F.array_except(expected_names, "names").alias("missing_columns"),
            F.array_distinct(unknown_names).alias("unknown_columns"),
            (matched_positions != F.sort_array(matched_positions)).alias("reordered"),
        )
    )


def header_deviations(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and mismatched ``column_name``, with ``deviation`` set to ``missing`` or ``unknown``.

    If a file's header is blank or absent, all member columns are reported as missing.
    """
    return (
        header_layouts(file_headers(lines_df))
        .withColumnsRenamed(
            {"missing_columns": "missing", "unknown_columns": "unknown"}
        )
        .unpivot("file_name", ["missing", "unknown"], "deviation", "columns")
        .select("file_name", F.explode("columns").alias("column_name"), "deviation")
    )


def infer_types_by_file(lines_df: DataFrame) -> DataFrame:
    """Return the name, narrowest type and non-empty count of each file's columns, using all its numbered lines.

    Per-file inference shows which file introduced schema drift, which a single schema per directory would hide.
    """
    field = F.col("field")
    exploded_fields = F.posexplode(split_fields(F.col("raw_line"))).alias(
        "position", "field"
    )
    column_stats_df = (
        data_lines(lines_df)
        .select("file_name", exploded_fields)
        .filter(field != "")
        .groupBy("file_name", "position")
        .agg(F.max(narrowest_type(field)).alias("widest"), F.count("*").alias("filled"))
    )
    return (
        header_lines(lines_df)
        .select("file_name", exploded_fields)
        .join(column_stats_df, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            F.trim(field).alias("column_name"),
            inferred_type_name(F.col("widest")).alias("inferred_type"),
            F.coalesce("filled", F.lit(0)).alias("filled"),
        )
    )
