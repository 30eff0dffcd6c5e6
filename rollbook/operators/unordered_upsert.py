"""Idempotent, order-independent patches for upserting out-of-order data.

Each value carries its position in the intended order, and only overwrites a value from an earlier position. Files can
therefore be processed in any order, split into arbitrary micro-batches, and replayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positioned_patches(
    rows: DataFrame, key: str, values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, with a struct of ``position`` and latest non-null ``value`` for each column."""

    def latest_non_null(name: str) -> Column:
        positioned_value = F.struct(
            F.struct(*order).alias("position"), F.col(name).alias("value")
        )
        return F.max(F.when(F.col(name).isNotNull(), positioned_value)).alias(name)

    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*map(latest_non_null, values))
    )


def merge_positioned(patches: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Merge two :func:`positioned_patches` results, keeping the latest value per key and column."""
    return (
        patches.unionByName(others)
        .groupBy(key)
        .agg(*(F.max(c).alias(c) for c in patches.drop(key).columns))
    )


def extract_patch_values(patches: DataFrame, key: str) -> DataFrame:
    """Extract the values from a :func:`positioned_patches` result for use in an upsert."""
    return patches.select(
        key, *(F.col(name)["value"].alias(name) for name in patches.drop(key).columns)
    )
