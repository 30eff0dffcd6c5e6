"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def last_non_null_by(value: Column, order_col: Column) -> Column:
    """Return the last non-null value by ``order_col``. Unlike a window, this allows map-side partial aggregation."""
    return F.max_by(value, F.when(value.isNotNull(), order_col))
