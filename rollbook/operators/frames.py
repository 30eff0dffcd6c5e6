"""General-purpose DataFrame and query plan helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column or table name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip the whitespace that CSV headers leave around column names."""
    return df.toDF(*(name.strip() for name in df.columns))


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst normally inlines a column's expression into every pushed-down filter, once per reference.
    It does not inline through a generator, and exploding a single-element array preserves the row count.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, max_rows: int, *keys: str
) -> DataFrame:
    """Repartition a DataFrame of at most ``max_rows`` rows by ``keys``, scaling the partition count with its size.

    Adaptive query execution (AQE) coalesces partitions by compressed size, which for narrow rows is a small fraction
    of the memory needed to sort or count them. AQE does not override an explicit partition count.
    """
    num_partitions = max(
        max_rows // rows_per_task + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)
