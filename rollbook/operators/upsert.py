"""Upserts: an increment patches a master table column by column, and a null means "keep the old value"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.aggregates import last_non_null_by
from rollbook.operators.frames import quoted, trim_column_names, union_all
from rollbook.operators.skew import find_hot_keys, prepare_skew_join
from rollbook.workspace import materialize_all


def _conform_to_master(
    increment: DataFrame, master: DataFrame, key: str, keep_extra: bool
) -> DataFrame:
    """Conform the increment to the master's schema, filling missing columns with null."""
    increment = trim_column_names(increment)
    source_cols = {name.lower(): name for name in increment.columns}
    if key.lower() not in source_cols:
        raise ValueError(
            f"The increment has no key column {key!r}; it has {increment.columns}."
        )
    columns = []
    for field in master.schema:
        name = source_cols.pop(field.name.lower(), None)
        columns.append(
            (F.col(quoted(name)) if name else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )
    return increment.select(
        *columns, *(map(quoted, source_cols.values()) if keep_extra else ())
    )


def join_old_and_new(old: DataFrame, new: DataFrame, key: str, how: str) -> DataFrame:
    """Join two versions of a table under the aliases "old" and "new". Each keeps its own key column."""
    join_condition = F.col(f"old.{quoted(key)}") == F.col(f"new.{quoted(key)}")
    return old.alias("old").join(new.alias("new"), join_condition, how)


def _patched_columns(master: DataFrame, increment: DataFrame) -> list[Column]:
    """Build the upsert's output columns to select from :func:`join_old_and_new`, given a conformed ``increment``."""
    extra_cols = increment.columns[len(master.columns) :]
    patched = [
        F.coalesce(f"new.{quoted(name)}", f"old.{quoted(name)}").alias(name)
        for name in master.columns
    ]
    return [*patched, *(F.col(quoted(name)) for name in extra_cols)]


def upsert(
    master: DataFrame, increment: DataFrame, key: str, *, keep_extra: bool = False
) -> DataFrame:
    """Upsert ``increment`` into ``master``. Keys may be null, duplicated or skewed on either side.

    Each pair of rows with a matching key produces one row, with the increment's non-null values and the master's
    values otherwise. Unmatched rows, including those with a null key, are kept unchanged.
    The increment is cast to the master's types. Its extra columns are dropped unless ``keep_extra`` is set.

    Eagerly scans the keys of both sides to find hot keys that would skew a full outer join. If there are any,
    their rows are materialized, so that neither side is read more than three times in total.
    """
    increment = _conform_to_master(increment, master, key, keep_extra)
    is_hot = find_hot_keys(
        master.select(quoted(key)).union(increment.select(quoted(key))), quoted(key)
    )
    if is_hot is None:
        return _apply_patches(master, increment, key, "full")
    non_hot_result = _apply_patches(
        master.filter(~is_hot), increment.filter(~is_hot), key, "full"
    )
    hot_sides = materialize_all([master.filter(is_hot), increment.filter(is_hot)])
    return non_hot_result.unionByName(_apply_hot_key_patches(*hot_sides, key))


def _apply_patches(
    master: DataFrame, increment: DataFrame, key: str, how: str
) -> DataFrame:
    return join_old_and_new(master, increment, key, how).select(
        *_patched_columns(master, increment)
    )


def _apply_hot_key_patches(
    master: DataFrame, increment: DataFrame, key: str
) -> DataFrame:
    """Upsert hot keys with an inner join, because Spark cannot split skewed partitions in a full outer join.

    The two joins are equivalent once each side is padded with a row of nulls for every key found only on the other.
    """
    key_column = F.col(quoted(key))

    def add_missing_keys(side: DataFrame, other: DataFrame) -> DataFrame:
        missing_keys = (
            other.select(key_column)
            .distinct()
            .join(side.select(key_column).distinct(), key, "left_anti")
        )
        return prepare_skew_join(union_all([side, missing_keys]), key)

    patched = _apply_patches(
        add_missing_keys(master, increment),
        add_missing_keys(increment, master),
        key,
        "inner",
    )
    return union_all(
        [
            patched,
            master.filter(key_column.isNull()),
            increment.filter(key_column.isNull()),
        ]
    )


def apply_patches(
    master: DataFrame,
    patches: DataFrame,
    key: str,
    *,
    keep_extra: bool = False,
    only_patched: bool = False,
    before: str | None = None,
) -> DataFrame:
    """Upsert like :func:`upsert`, but skip hot key detection. Keys must be unique on each side.

    ``only_patched`` excludes master rows that have no patch. ``before`` names an additional struct
    column holding the original master row, which is null for an inserted key.
    """
    patches = _conform_to_master(patches, master, key, keep_extra)
    columns = _patched_columns(master, patches)
    if before:
        old_row = F.struct(*(f"old.{quoted(name)}" for name in master.columns))
        columns.append(
            F.when(F.col(f"old.{quoted(key)}").isNotNull(), old_row).alias(before)
        )
    return join_old_and_new(
        master, patches, key, "right" if only_patched else "full"
    ).select(*columns)


def latest_values(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each column's latest non-null value per key, equivalent to applying all rows in order."""
    sort_key = F.struct(*order)
    return df.groupBy(*keys).agg(
        *(last_non_null_by(F.col(name), sort_key).alias(name) for name in values)
    )


def latest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each non-null key."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*order))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
