"""Streaming upserts of member increments. Rows are applied in delivery order, even if they arrive out of order.

To support this, ``patch_table`` stores the merged patch for each member seen in the stream, along with each value's
position in the delivery order. A micro-batch rewrites only the id ranges that contain its members.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.analyses.changes import compute_provider_deltas, filter_rows_without_id
from rollbook.functions.emails import MAJOR_PROVIDERS
from rollbook.operators.unordered_upsert import (
    merge_positioned,
    extract_patch_values,
    positioned_patches,
)
from rollbook.operators.upsert import apply_patches
from rollbook.plans.batch_loads import store_master
from rollbook.schema import DELIVERY_ORDER, MEMBER_KEY, MEMBER_VALUES
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import AppendTable, SnapshotTable
from rollbook.streaming.runner import StreamRun, add_to_totals
from rollbook.workspace import staged

_merge_member_patches = partial(merge_positioned, key=MEMBER_KEY)


def maintain_members(
    increments: DataFrame,
    member_table: RangeTable,
    patch_table: RangeTable,
    quarantine: AppendTable,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert increments into a member table with unique ids. Rows without an id are appended to ``quarantine``."""
    build_patches = partial(
        positioned_patches, key=MEMBER_KEY, values=MEMBER_VALUES, order=DELIVERY_ORDER
    )
    quarantine.create(increments.schema)
    patch_table.create(build_patches(increments).schema)

    def upsert_members(target: DataFrame, patches: DataFrame) -> DataFrame:
        return apply_patches(
            target,
            extract_patch_values(patch_table.lookup(patches), MEMBER_KEY),
            MEMBER_KEY,
        )

    def write_batch(batch_df: DataFrame, step: str) -> None:
        quarantine.append(step, filter_rows_without_id(batch_df))
        with staged(member_table.spark, build_patches(batch_df)) as patches:
            patch_table.merge(step, patches, _merge_member_patches)
            member_table.merge(step, patches, upsert_members)

    return run.start(increments, write_batch)


def maintain_provider_posts(
    increments: DataFrame,
    master: DataFrame,
    accounts: SnapshotTable,
    patch_table: RangeTable,
    totals: SnapshotTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain member and post counts per major email provider, starting from ``master``.

    The master's emails and post counts are written once to the bucketed ``accounts`` table, which is never rewritten
    or shuffled again. Only the members in a micro-batch are reclassified, and their old contributions are retracted.
    """
    value_columns = ("email", "posts")
    state = F.struct(*value_columns)
    build_patches = partial(
        positioned_patches, key=MEMBER_KEY, values=value_columns, order=DELIVERY_ORDER
    )

    def update_totals(changes: DataFrame, step: str) -> None:
        deltas = compute_provider_deltas(changes).filter(
            F.col("provider").isin(*MAJOR_PROVIDERS.values())
        )
        add_to_totals(totals, step, deltas, ["member_count", "posts_count"])

    def write_batch(batch_df: DataFrame, step: str) -> None:
        with staged(accounts.spark, build_patches(batch_df)) as patches:
            baseline_df = accounts.read().join(
                accounts.aligned(patches.select(MEMBER_KEY)), MEMBER_KEY, "left_semi"
            )
            existing_patches = patch_table.lookup(patches)
            before_df = apply_patches(
                baseline_df,
                extract_patch_values(existing_patches, MEMBER_KEY),
                MEMBER_KEY,
            )
            updates = extract_patch_values(
                _merge_member_patches(existing_patches, patches), MEMBER_KEY
            )
            # Update the totals first, because they depend on the stored patches from before the merge.
            update_totals(
                apply_patches(
                    before_df, updates, MEMBER_KEY, before="previous"
                ).withColumn("state", state),
                step,
            )
            patch_table.merge(step, patches, _merge_member_patches)

    store_master(accounts, master.select(MEMBER_KEY, *value_columns))
    patch_table.create(build_patches(increments).schema)
    null_state = F.lit(None).cast(master.select(*value_columns).schema)
    update_totals(
        master.select(state.alias("state"), null_state.alias("previous")),
        "opening-balance",
    )
    return run.start(increments, write_batch)


def current_provider_posts(totals: SnapshotTable) -> DataFrame:
    """Return the totals from :func:`maintain_provider_posts` for providers with at least one member."""
    return totals.read().filter(F.col("member_count") > 0)
