"""Predefined queries over a dataset's archived CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.csv_files import read_members, read_members_by_header
from rollbook.sources.csv_lines import header_deviations, infer_types_by_file
from rollbook.sources.datasets import read_table
from rollbook.sources.folders import write_folder
from rollbook.sources.replay import replay_csv_files
from rollbook.workspace import new_folder

logger = logging.getLogger(__name__)


def csv_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export files as typed member rows, flagging malformed lines."""
    return read_members(
        spark, replay_csv_files(read_table(spark, data_dir, "export_lines"))
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each legacy file."""
    return infer_types_by_file(read_table(spark, data_dir, "legacy_lines"))


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy files into the member schema. Write a report of missing and unknown columns and log its path."""
    csv_dir = replay_csv_files(read_table(spark, data_dir, "legacy_lines"))
    members_df, report_df = read_members_by_header(spark, csv_dir)
    report_dir = new_folder(spark, "column-report")
    write_folder(report_df, report_dir)
    logger.info("Each file's missing and unknown columns are in %s", report_dir)
    return members_df


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy file's missing and unknown columns relative to the member schema."""
    return header_deviations(read_table(spark, data_dir, "legacy_lines"))
