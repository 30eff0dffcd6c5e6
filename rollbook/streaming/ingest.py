"""Streaming jobs that append incoming records to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.schema import MEMBER_COLUMNS, MEMBER_SCHEMA
from rollbook.sources.csv_files import parsing, with_header_numbers
from rollbook.sources.csv_lines import parse_members
from rollbook.sources.tables import AppendTable
from rollbook.streaming.distinct import deduplicate_stream
from rollbook.streaming.runner import StreamRun
from rollbook.workspace import staged


def ingest_csv_lines(
    lines: DataFrame,
    member_table: AppendTable,
    quarantine: AppendTable,
    run: StreamRun,
    *,
    by_header: bool = False,
) -> StreamingQuery:
    """Parse CSV lines from ``stream_lines``, append valid rows to ``member_table`` and quarantine the rest."""
    is_valid = F.col("defect").isNull()
    member_columns = ["file_name", *MEMBER_COLUMNS]
    quarantine_columns = ["file_name", "raw_line", "defect"]
    member_table.create(parse_members(lines).select(member_columns).schema)
    quarantine.create(parse_members(lines).select(quarantine_columns).schema)

    def write_batch(batch_df: DataFrame, step: str) -> None:
        with (
            parsing(with_header_numbers(batch_df), by_header=by_header) as parsed_df,
            staged(
                member_table.spark,
                parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line"))),
            ) as df,
        ):
            member_table.append(step, df.filter(is_valid).select(member_columns))
            quarantine.append(step, df.filter(~is_valid).select(quarantine_columns))

    return run.start(lines, write_batch)


def archive_records(
    increments: DataFrame, archive: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append each distinct member record once, regardless of how often or how late it is redelivered."""
    archive.create(MEMBER_SCHEMA)
    new_records = deduplicate_stream(increments, MEMBER_COLUMNS)
    return run.start_stateful(
        new_records, lambda batch_df, step: archive.append(step, batch_df), into=archive
    )
