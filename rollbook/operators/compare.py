"""Comparison of two tables as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import quoted


def check_same_columns(actual: DataFrame, expected: DataFrame) -> None:
    """Raise ``ValueError`` if column names or types differ. Column order and nullability are ignored."""
    actual_dtypes = set(actual.dtypes)
    expected_dtypes = set(expected.dtypes)
    if actual_dtypes != expected_dtypes:
        raise ValueError(
            f"The columns differ: only actual has {sorted(actual_dtypes - expected_dtypes)}, "
            f"only expected has {sorted(expected_dtypes - actual_dtypes)}."
        )


def compare_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each distinct row with its count per side (``actual_rows``, ``expected_rows``) and a ``verdict``.

    The comparison is null-safe. It uses one aggregation instead of a join on all columns, so duplicates are
    combined before the shuffle.
    """
    check_same_columns(actual, expected)
    actual_count = F.col("actual_rows")
    expected_count = F.col("expected_rows")
    return (
        actual.withColumn("_is_actual", F.lit(True))
        .unionByName(expected.withColumn("_is_actual", F.lit(False)))
        .groupBy(*map(quoted, actual.columns))
        .agg(
            F.count_if("_is_actual").alias("actual_rows"),
            F.count_if(~F.col("_is_actual")).alias("expected_rows"),
        )
        .withColumn(
            "verdict",
            F.when(expected_count == 0, "only_actual")
            .when(actual_count == 0, "only_expected")
            .when(actual_count == expected_count, "equal")
            .otherwise("count_differs"),
        )
    )


def compare_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Summarize :func:`compare_rows` by verdict. For identical tables, the only verdict is ``equal``."""
    return (
        compare_rows(actual, expected)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.sum("actual_rows").alias("actual_rows"),
            F.sum("expected_rows").alias("expected_rows"),
        )
    )
