"""Readers for a dataset: a directory that stores the forum's tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import (
    INCREMENT_SCHEMA,
    LABEL_SCHEMA,
    LINE_SCHEMA,
    MEMBER_SCHEMA,
    REVIEW_SCHEMA,
)

TABLE_SCHEMAS = {
    "members": MEMBER_SCHEMA,
    "existing_members": MEMBER_SCHEMA,
    "member_increments": INCREMENT_SCHEMA,
    "member_labels": LABEL_SCHEMA,
    "pair_reviews": REVIEW_SCHEMA,
    "export_lines": LINE_SCHEMA,
    "initial_lines": LINE_SCHEMA,
    "increment_lines": LINE_SCHEMA,
    "legacy_lines": LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full member export, which may contain null or duplicate IDs."""
    return read_table(spark, data_dir, "members")


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member master table, which has one row per ID."""
    return read_table(spark, data_dir, "existing_members")


def read_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental batches of inserts and updates for the master table. ``row_id`` is unique."""
    return read_table(spark, data_dir, "member_increments")
