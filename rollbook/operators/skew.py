"""Hot key detection and data skew handling."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.frames import quoted, with_computed
from rollbook.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# Hash buckets per potentially frequent key; enough that few rare keys collide with a frequent one.
_BUCKETS_PER_KEY = 16


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide a DataFrame's partitioning on ``key`` from the planner to force a shuffle before a join.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregate or a bucketed table would keep its existing partitioning, leaving a hot key in a single task.
    """
    return with_computed(df, key, F.col(quoted(key)))


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary aggregated by the join keys.

    Spark can split a hot key across tasks, or broadcast the summary if it is small at runtime.
    """
    return df.join(_hide_partitioning(summary, keys[0]), list(keys), how)


def prepare_skew_join(hot_rows: DataFrame, key: str) -> DataFrame:
    """Prepare hot-key rows for a sort-merge join, so that Spark can split the skewed partitions.

    Without the hint, Spark may switch to a broadcast join after the shuffle if the other side is small,
    which limits parallelism to about one task per key.
    """
    return _hide_partitioning(hot_rows, key).hint("merge")


class FrequentKeys(NamedTuple):
    """``condition`` matches all rows of every frequent key, and all rows of a few false-positive keys."""

    condition: Column
    total_rows: int


def find_frequent_keys(df: DataFrame, key: str, k: int) -> FrequentKeys | None:
    """Find candidate heavy hitters, the keys with at least 1/``k`` of all rows. Return None if there are none.

    Eagerly scans the key column. Rows are counted per hash bucket, as in a Count-Min sketch, so the keys themselves
    are not shuffled. Only the buckets that reach the threshold are collected, and there are at most ``k`` of them.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(k * _BUCKETS_PER_KEY))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    bucket_counts = bucket_counts.withColumn(
        "total", bucket_counts.agg(F.sum("count")).scalar()
    )
    frequent = bucket_counts.filter(F.col("count") * k >= F.col("total")).collect()
    return (
        FrequentKeys(bucket.isin([row.bucket for row in frequent]), frequent[0].total)
        if frequent
        else None
    )


def find_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return the :func:`find_frequent_keys` condition for keys that would fill an average shuffle partition, if any."""
    frequent = find_frequent_keys(
        df, key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return frequent.condition if frequent else None


def apply_by_key_frequency(
    df: DataFrame, key: str, *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply separate per-key transforms to hot and non-hot keys, and union the results.

    ``ordinary`` receives only keys with fewer rows than an average shuffle partition, so it can use a window
    partitioned by the key, which takes a single shuffle. ``hot`` receives all other rows and must handle the skew.
    Eagerly scans the key column to find hot keys, and materializes their rows because ``hot`` may read them repeatedly.
    """
    is_hot = find_hot_keys(df, key)
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.filter(~is_hot)).unionByName(hot(materialize(df.filter(is_hot))))


def prefilter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Cheaply prefilter for duplicate detection: keep all rows with a duplicate key, plus a few false positives."""

    def candidates(subset: DataFrame) -> DataFrame:
        hash_count = F.count("*").over(Window.partitionBy(F.xxhash64(key)))
        return (
            subset.withColumn("_repeated", hash_count > 1)
            .filter("_repeated")
            .drop("_repeated")
        )

    is_hot = find_hot_keys(df, key)
    return (
        candidates(df)
        if is_hot is None
        else candidates(df.filter(~is_hot)).unionByName(df.filter(is_hot))
    )
