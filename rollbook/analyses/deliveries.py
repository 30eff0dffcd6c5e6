"""Data quality checks to run on increments before or after loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.changes import build_change_log, filter_rows_with_id
from rollbook.functions.counters import is_valid_count
from rollbook.operators.frames import union_all
from rollbook.schema import COUNTER_COLUMNS, MEMBER_COLUMNS, MEMBER_KEY, MEMBER_VALUES


def find_duplicate_increment_ids(members: DataFrame, increment: DataFrame) -> DataFrame:
    """Find duplicate ids in an increment, with the number of rows a naive upsert would produce for each."""
    existing_ids = members.select(MEMBER_KEY, F.lit(True).alias("stored"))
    incoming_ids = increment.select(MEMBER_KEY, F.lit(True).alias("sent"))
    return (
        filter_rows_with_id(union_all([existing_ids, incoming_ids]))
        .groupBy(MEMBER_KEY)
        .agg(
            F.count("stored").alias("table_rows"),
            F.count("sent").alias("increment_rows"),
        )
        .filter(F.col("increment_rows") > 1)
        .withColumn(
            "result_rows", F.greatest("table_rows", F.lit(1)) * F.col("increment_rows")
        )
    )


def count_noop_rows_per_batch(increments: DataFrame) -> DataFrame:
    """Count each batch's total rows and those that have no id, have no values, or duplicate an earlier record."""
    all_values_null = ~F.greatest(*(F.col(name).isNotNull() for name in MEMBER_VALUES))
    batch_counts = increments.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(MEMBER_KEY).isNull()).alias("rows_without_id"),
        F.count_if(all_values_null).alias("rows_without_values"),
    )
    first_occurrences = increments.groupBy(*MEMBER_COLUMNS).agg(
        F.min("batch_no").alias("batch_no")
    )
    return (
        batch_counts.join(
            first_occurrences.groupBy("batch_no").count(), "batch_no", "left"
        )
        .withColumn("repeated_rows", F.col("row_count") - F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def find_counter_regressions(master: DataFrame, increments: DataFrame) -> DataFrame:
    """Find increment rows that decreased a counter. Counters only increase, so these indicate stale records.

    Changes to or from an invalid count are excluded, since they are not evidence of a stale record.
    """
    int_columns = {name: F.col(name).cast("int") for name in ("old_value", "new_value")}
    changes = build_change_log(master, increments, COUNTER_COLUMNS).withColumns(
        int_columns
    )
    old, new = F.col("old_value"), F.col("new_value")
    return changes.filter(is_valid_count(old) & is_valid_count(new) & (new < old))
