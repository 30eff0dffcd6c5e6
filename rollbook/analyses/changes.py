"""Change tracking for incremental loads of the member table.

``master`` is a member table with unique, non-null ids. ``increments`` are upserted in delivery order: a new
id is inserted, and each non-null value overwrites the stored one. Rows without an id are ignored.

Increments may be heavily skewed towards one member. No window here runs over all rows of such a hot key:
they are first aggregated per batch or per chunk of rows.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.analyses.duplicates import deduplicate
from rollbook.analyses.emails import clean_emails
from rollbook.functions.aggregates import total
from rollbook.functions.counters import is_valid_count
from rollbook.functions.dates import signup_year
from rollbook.operators.frames import union_all
from rollbook.operators.skew import apply_by_key_frequency
from rollbook.operators.upsert import join_old_and_new, latest_values
from rollbook.schema import DELIVERY_ORDER, MEMBER_COLUMNS, MEMBER_KEY, MEMBER_VALUES


def filter_rows_with_id(increments: DataFrame) -> DataFrame:
    """Return the rows that have a member id and can be upserted."""
    return increments.filter(F.col(MEMBER_KEY).isNotNull())


def filter_rows_without_id(increments: DataFrame) -> DataFrame:
    """Return the rows that have no member id and cannot be upserted."""
    return increments.filter(F.col(MEMBER_KEY).isNull())


def compact_increments(increments: DataFrame) -> DataFrame:
    """Compact increments to one row per member, equivalent to applying all their rows in delivery order."""
    return latest_values(
        filter_rows_with_id(increments), [MEMBER_KEY], MEMBER_VALUES, DELIVERY_ORDER
    )


def _forward_fill_columns(
    values: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    return {name: F.last(name, ignorenulls=True).over(window) for name in values}


def _build_member_states(
    master: DataFrame, increments: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return each member's initial ``state`` (null ``batch_no``) and the state after each batch that changed it.

    ``previous`` holds the preceding state and is null for a member's first row.
    """
    batch_updates = latest_values(
        filter_rows_with_id(increments), [MEMBER_KEY, "batch_no"], values, ["row_id"]
    )
    member_window = Window.partitionBy(MEMBER_KEY).orderBy(
        F.asc_nulls_first("batch_no")
    )
    return (
        union_all([master.select(MEMBER_KEY, *values), batch_updates])
        .withColumns(_forward_fill_columns(values, member_window))
        .select(MEMBER_KEY, "batch_no", F.struct(*values).alias("state"))
        .withColumn("previous", F.lag("state").over(member_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
    )


def build_version_history(master: DataFrame, increments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with versions valid from ``from_batch`` until ``to_batch``; null is unbounded."""
    member_window = Window.partitionBy(MEMBER_KEY).orderBy(
        F.asc_nulls_first("batch_no")
    )
    return _build_member_states(master, increments, MEMBER_VALUES).select(
        MEMBER_KEY,
        "state.*",
        F.row_number().over(member_window).alias("version_no"),
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(member_window).alias("to_batch"),
    )


def get_snapshot_as_of(history: DataFrame, batch_no: int) -> DataFrame:
    """Return the member table as of the end of a batch, given the output of :func:`build_version_history`."""
    start = F.col("from_batch")
    end = F.col("to_batch")
    is_effective = (start.isNull() | (start <= batch_no)) & (
        end.isNull() | (end > batch_no)
    )
    return history.filter(is_effective).select(*MEMBER_COLUMNS)


def compute_provider_deltas(changes: DataFrame, *keys: str) -> DataFrame:
    """Compute the net change in ``member_count`` and ``posts_count`` per provider and ``keys``.

    ``changes`` holds a member's email and posts in the ``state`` and ``previous`` structs. The new state is
    added and the previous one is subtracted.
    """
    signed_states = [
        F.struct(
            f"{state}.email", f"{state}.posts", F.lit(sign).cast("long").alias("sign")
        )
        for state, sign in (("state", 1), ("previous", -1))
    ]
    return (
        clean_emails(changes.select(*keys, F.inline(F.array(*signed_states))))
        .groupBy(*keys, "provider")
        .agg(
            total("sign").alias("member_count"),
            total(F.col("sign") * F.col("posts")).alias("posts_count"),
        )
    )


def compute_provider_totals_per_batch(
    master: DataFrame, increments: DataFrame
) -> DataFrame:
    """Compute member and post totals per email provider after each batch.

    The totals are running sums of deltas, so the table is read once rather than once per batch.
    """
    deltas = compute_provider_deltas(
        _build_member_states(master, increments, ("email", "posts")), "batch_no"
    )
    provider_window = Window.partitionBy("provider").orderBy(
        F.asc_nulls_first("batch_no")
    )
    totals = deltas.select(
        "provider",
        F.col("batch_no").alias("since"),
        F.lead("batch_no").over(provider_window).alias("until"),
        F.sum("member_count").over(provider_window).alias("member_count"),
        F.sum("posts_count").over(provider_window).alias("posts_count"),
    ).withColumn("batches", increments.agg(F.collect_set("batch_no")).scalar())
    since, until = F.col("since"), F.col("until")
    effective_batches = F.filter(
        "batches",
        lambda batch: (since.isNull() | (since <= batch))
        & (until.isNull() | (batch < until)),
    )
    return totals.filter(F.col("member_count") > 0).select(
        F.explode(effective_batches).alias("batch_no"),
        "provider",
        "member_count",
        "posts_count",
    )


def compute_cohort_activity(master: DataFrame, increments: DataFrame) -> DataFrame:
    """Count members who gained posts, and the posts gained, per batch and signup year. Unknown posts count as 0.

    Growth is measured against a member's highest earlier count, so recovery from a stale record is not counted.
    """
    posts = F.when(
        is_valid_count(F.col("state.posts")), F.col("state.posts").cast("long")
    )
    gained = F.col("gained")
    previous_max = F.max(posts).over(_preceding_rows_window([MEMBER_KEY], ["batch_no"]))
    return (
        _build_member_states(master, increments, ("joined", "posts"))
        .withColumn("gained", posts - F.coalesce(previous_max, F.lit(0)))
        .filter(F.col("batch_no").isNotNull() & (gained > 0))
        .groupBy("batch_no", signup_year(F.col("state.joined")).alias("signup_year"))
        .agg(F.count("*").alias("active_members"), F.sum(gained).alias("posts_gained"))
    )


def build_change_log(
    master: DataFrame,
    increments: DataFrame,
    values: Sequence[str] = MEMBER_VALUES,
    *,
    rows_per_stretch: int = 100_000,
) -> DataFrame:
    """Return one row per increment row and changed column in ``values``, with the old and new values as strings."""
    updates = filter_rows_with_id(increments).select(
        MEMBER_KEY, *values, *DELIVERY_ORDER
    )
    replayed = apply_by_key_frequency(
        union_all([master.select(MEMBER_KEY, *values), updates]),
        MEMBER_KEY,
        ordinary=partial(_with_old_values, values=values, within=[MEMBER_KEY]),
        hot=partial(
            _with_old_values_by_chunk, values=values, rows_per_stretch=rows_per_stretch
        ),
    )
    stack_args = [
        expr
        for name in values
        for expr in (
            F.lit(name),
            F.col(f"old_{name}").cast("string"),
            F.col(name).cast("string"),
        )
    ]
    unpivoted = F.stack(F.lit(len(values)), *stack_args).alias(
        "column_name", "old_value", "new_value"
    )
    return (
        replayed.filter(F.col("row_id").isNotNull())
        .select("row_id", MEMBER_KEY, unpivoted)
        .filter(
            F.col("new_value").isNotNull()
            & ~F.col("new_value").eqNullSafe(F.col("old_value"))
        )
        .select("row_id", "column_name", MEMBER_KEY, "old_value", "new_value")
    )


def _preceding_rows_window(within: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*within).orderBy(*map(F.asc_nulls_first, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_old_values(
    rows: DataFrame, values: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``old_<name>``, the last non-null value before each row. Rows without ``row_id`` hold initial values."""
    old_values = _forward_fill_columns(
        values, _preceding_rows_window(within, DELIVERY_ORDER)
    )
    return rows.withColumns(
        {f"old_{name}": value for name, value in old_values.items()}
    )


def _with_old_values_by_chunk(
    rows: DataFrame, values: Sequence[str], rows_per_stretch: int
) -> DataFrame:
    """Add ``old_<name>`` by splitting each batch into chunks of row ids and replaying each independently.

    A member's initial values for a chunk are derived from the net updates of the preceding chunks.
    """
    chunk_keys = [MEMBER_KEY, "batch_no", "stretch"]
    rows = rows.withColumn("stretch", F.floor(F.col("row_id") / rows_per_stretch))
    chunk_updates = latest_values(rows, chunk_keys, values, ["row_id"])
    initial_values = chunk_updates.withColumns(
        _forward_fill_columns(
            values, _preceding_rows_window([MEMBER_KEY], ["batch_no", "stretch"])
        )
    )
    return _with_old_values(union_all([rows, initial_values]), values, chunk_keys).drop(
        "stretch"
    )


def compute_minimal_increment(master: DataFrame, export: DataFrame) -> DataFrame:
    """Diff ``master`` against a full export and return an increment containing only the changed values.

    ``change_kind`` is ``insert``, ``update``, or ``missing`` for a member who is absent from the export.
    A null in the export is not a change, since an upsert cannot clear a value.
    """
    changed_values = {
        name: F.when(
            ~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), F.col(f"new.{name}")
        )
        for name in MEMBER_VALUES
    }
    change_kind = (
        F.when(F.col(f"old.{MEMBER_KEY}").isNull(), "insert")
        .when(F.col(f"new.{MEMBER_KEY}").isNull(), "missing")
        .when(
            reduce(or_, (value.isNotNull() for value in changed_values.values())),
            "update",
        )
    )
    columns = [value.alias(name) for name, value in changed_values.items()]
    member_id = F.coalesce(f"old.{MEMBER_KEY}", f"new.{MEMBER_KEY}").alias(MEMBER_KEY)
    return (
        join_old_and_new(master, deduplicate(export), MEMBER_KEY, "full")
        .select(member_id, *columns, change_kind.alias("change_kind"))
        .filter(F.col("change_kind").isNotNull())
    )
