"""Upserts of CSV increments with schema drift: columns may be reordered, missing or added from file to file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.changes import filter_rows_with_id, filter_rows_without_id
from rollbook.functions.aggregates import last_non_null_by
from rollbook.operators.upsert import apply_patches
from rollbook.plans.csv_loads import delivery_step
from rollbook.schema import (
    LINE_SCHEMA,
    MEMBER_COLUMNS,
    MEMBER_KEY,
    MEMBER_SCHEMA,
    MEMBER_VALUES,
)
from rollbook.sources.csv_files import extract_header_layouts, read_numbered_lines
from rollbook.sources.csv_lines import data_lines, parse_members
from rollbook.sources.tables import AppendTable, SnapshotTable
from rollbook.workspace import materialize

MAX_ADDED_COLUMNS = 1_000


def load_with_drift(
    table: SnapshotTable, folder: str, quarantine: AppendTable
) -> DataFrame:
    """Upsert a folder's lines into a member table with unique ids, ordered by file name and then line number.

    Unknown header names are lowercased and added to the table as string columns. Lines with a null id are written
    to ``quarantine``. Rerunning creates no duplicates, even after more files have arrived.

    Returns the files whose header has ``missing_columns`` or ``unknown_columns``, or is ``reordered``.
    """
    lines = read_numbered_lines(table.spark, folder)
    layouts = extract_header_layouts(lines)
    step = delivery_step(lines)
    table.create(MEMBER_SCHEMA)
    quarantine.create(LINE_SCHEMA)
    if step not in table.steps():
        new_cols = _added_columns(layouts)
        rejected_line = F.when(F.col(MEMBER_KEY).isNull(), F.col("raw_line"))
        parsed = materialize(
            parse_members(data_lines(lines), layouts, new_cols).withColumn(
                "raw_line", rejected_line
            )
        )
        quarantine.append(
            step,
            filter_rows_without_id(parsed)
            .select(LINE_SCHEMA.names)
            .subtract(quarantine.rows()),
        )

        values = {name: F.col(name) for name in MEMBER_VALUES}
        values |= {name: F.get("extra", index) for index, name in enumerate(new_cols)}
        latest = (
            last_non_null_by(expr, F.struct("file_name", "line_no")).alias(name)
            for name, expr in values.items()
        )
        patches = filter_rows_with_id(parsed).groupBy(MEMBER_KEY).agg(*latest)
        table.apply(
            step,
            apply_patches(
                table.read(), table.aligned(patches), MEMBER_KEY, keep_extra=True
            ),
        )
    has_drift = (F.size("missing_columns") + F.size("unknown_columns") > 0) | F.col(
        "reordered"
    )
    return layouts.filter(has_drift).drop("names", "positions")


def _added_columns(layouts: DataFrame) -> list[str]:
    unknown_names = layouts.select(F.explode("names").alias("name")).filter(
        ~F.col("name").isin("", *MEMBER_COLUMNS)
    )
    new_cols = sorted(
        row.name for row in unknown_names.distinct().take(MAX_ADDED_COLUMNS + 1)
    )
    if len(new_cols) > MAX_ADDED_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_ADDED_COLUMNS} new columns. Do the files start with data?"
        )
    return new_cols
