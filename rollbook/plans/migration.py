"""Migrate an all-string member table to the declared schema and reconcile the source with the target."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rollbook.functions.aggregates import total
from rollbook.functions.csv_fields import narrowest_type, inferred_type_name, cast_field
from rollbook.schema import MEMBER_SCHEMA
from rollbook.sources.csv_files import read_lines
from rollbook.sources.csv_lines import data_lines, parse_members_as_text
from rollbook.sources.tables import SnapshotTable


def load_as_text(table: SnapshotTable, folder: str) -> None:
    """Create or replace a table with one row of raw string fields per data line in the folder."""
    table.load(parse_members_as_text(data_lines(read_lines(table.spark, folder))))


def migrate(
    source: SnapshotTable, target: SnapshotTable, cast_failures: SnapshotTable
) -> DataFrame:
    """Cast all ``source`` rows into ``target``, and copy the source rows with a failed cast to ``cast_failures``.

    The source is only read and the other tables are fully overwritten, so it is safe to rerun after a failure.
    Returns the :func:`reconcile` result for the stored source and target tables.
    """
    source_df = source.read()
    casts = {
        field.name: cast_field(F.col(field.name), field.dataType)
        for field in MEMBER_SCHEMA
    }
    cast_failures.load(
        source_df.filter(
            F.greatest(
                *(
                    F.col(name).isNotNull() & value.isNull()
                    for name, value in casts.items()
                )
            )
        )
    )
    target.load(source_df.withColumns(casts))
    return reconcile(source_df, target.read())


def reconcile(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compute per-column reconciliation metrics in one pass over each table.

    ``filled`` counts the non-null source values, ``inferred_type`` is the narrowest type that fits them all, and
    ``lost_values`` counts those that became null. ``total`` sums the target values, or their lengths for strings.
    """

    def build_source_metrics(field: StructField) -> list[Column]:
        value = F.col(field.name)
        widest_type = F.max(F.when(value.isNotNull(), narrowest_type(value)))
        return [
            F.count(value).alias("filled"),
            inferred_type_name(widest_type).alias("inferred_type"),
        ]

    def build_target_metrics(field: StructField) -> list[Column]:
        amount = (
            F.length(field.name)
            if isinstance(field.dataType, StringType)
            else F.col(field.name)
        )
        exact_sum = total(amount.cast("decimal(38, 0)"))
        return [
            F.count("*").alias("row_count"),
            F.count(field.name).alias("kept"),
            exact_sum.alias("total"),
        ]

    lost_values = (F.col("filled") - F.col("kept")).alias("lost_values")
    metrics_df = _aggregate_per_column(source_df, build_source_metrics).join(
        _aggregate_per_column(target_df, build_target_metrics), "column_name"
    )
    return metrics_df.select(
        "column_name", "row_count", "filled", "inferred_type", lost_values, "total"
    )


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[StructField], list[Column]]
) -> DataFrame:
    column_metrics = (
        F.struct(F.lit(field.name).alias("column_name"), *build_metrics(field))
        for field in MEMBER_SCHEMA
    )
    return df.agg(F.array(*column_metrics).alias("columns")).select(F.inline("columns"))
