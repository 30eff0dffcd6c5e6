"""Incremental loads of numbered batches into a member table with unique ids.

The table is bucketed by id, so an upsert shuffles only the increment.
"""

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from rollbook.analyses.changes import (
    compact_increments,
    filter_rows_with_id,
    filter_rows_without_id,
)
from rollbook.functions.aggregates import total
from rollbook.operators.upsert import apply_patches, latest_values
from rollbook.schema import INCREMENT_SCHEMA, MEMBER_KEY, MEMBER_VALUES
from rollbook.sources.tables import PartitionedTable, SnapshotTable
from rollbook.workspace import materialize

LOAD_LOG_SCHEMA = (
    "batch_no int, rows_read bigint, rows_without_id bigint, members_added bigint, "
    "members_changed bigint, table_rows bigint, table_posts bigint"
)
# Maximum number of patches per task on the build side of a shuffle hash join.
MAX_HASHED_PATCHES = 500_000


def batch_step(batch_no: int) -> str:
    """Return the step name that marks a table as loaded up to and including this batch."""
    return f"batch-{batch_no}"


def store_master(
    table: SnapshotTable, master: DataFrame, buckets: int | None = None
) -> None:
    """Run the initial load of ``master``, unless the table already exists.

    An upsert runs one task per bucket. The default is one bucket per input split of ``master``, and at least one per
    core, so that an initially small table can still handle large increments. The bucket count grows with the table.
    """
    if table.exists():
        return
    num_cores = table.spark.sparkContext.defaultParallelism
    max_buckets = int(table.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = buckets or min(max(master.rdd.getNumPartitions(), num_cores), max_buckets)
    table.load(master.repartition(buckets, MEMBER_KEY), bucket_by=(buckets, MEMBER_KEY))


def apply_at_once(table: SnapshotTable, increments: DataFrame, step: str) -> None:
    """Apply any number of batches in a single rewrite of the table."""
    table.apply(
        step,
        apply_patches(
            table.read(), table.aligned(compact_increments(increments)), MEMBER_KEY
        ),
    )


def apply_batch_by_batch(
    table: SnapshotTable, increments: DataFrame, quarantine: PartitionedTable
) -> None:
    """Apply pending batches in ascending order, writing a load log entry for each.

    A batch and its entry are committed atomically, so an interrupted run resumes at the first uncommitted batch.
    Rows with a null id are written to ``quarantine``, which is partitioned by ``batch_no``.
    """
    batch_counts = increments.groupBy("batch_no").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col(MEMBER_KEY).isNull()).alias("rows_without_id"),
    )
    batches = sorted(batch_counts.collect())
    committed_steps = set(table.steps())
    pending = [
        batch for batch in batches if batch_step(batch.batch_no) not in committed_steps
    ]
    if pending and pending != batches[-len(pending) :]:
        raise ValueError(
            f"Batch {pending[0].batch_no} would overwrite the values of a later one that is applied."
        )
    if not pending:
        quarantine.create(INCREMENT_SCHEMA)
        return
    batch_numbers = [batch.batch_no for batch in pending]
    pending_rows = increments.filter(F.col("batch_no").isin(batch_numbers))
    quarantine.replace_partitions(
        None, filter_rows_without_id(pending_rows), batch_numbers
    )
    patches = latest_values(
        filter_rows_with_id(pending_rows),
        ["batch_no", MEMBER_KEY],
        MEMBER_VALUES,
        ["row_id"],
    )
    patches = materialize(patches, partition_by="batch_no")
    for batch in pending:
        _apply_and_log_batch(
            table, patches.filter(F.col("batch_no") == batch.batch_no), batch
        )


def _apply_and_log_batch(table: SnapshotTable, patches: DataFrame, batch: Row) -> None:
    """Apply one batch, observing its load log metrics during the write to avoid an extra scan.

    If a bucket's patches fit in memory, a shuffle hash join is used to avoid sorting the table by id.
    """
    master = table.read()
    patches = table.aligned(patches)
    before = F.col("before")
    if batch.rows_read <= MAX_HASHED_PATCHES * table.buckets():
        patches = patches.hint("shuffle_hash")
    metrics = Observation()
    patched = apply_patches(master, patches, MEMBER_KEY, before="before").observe(
        metrics,
        F.count_if(before.isNull()).alias("members_added"),
        F.count_if(before != F.struct(*master.columns)).alias("members_changed"),
        F.count("*").alias("table_rows"),
        total("posts").alias("table_posts"),
    )
    table.apply(
        batch_step(batch.batch_no),
        patched.drop("before"),
        lambda: batch.asDict() | metrics.get,
    )


def read_load_log(table: SnapshotTable) -> DataFrame:
    """Return one row per batch committed by :func:`apply_batch_by_batch` and not rolled back."""
    return table.figures(LOAD_LOG_SCHEMA)


def rollback_batch(table: SnapshotTable, batch_no: int) -> None:
    """Roll back the latest batch without rewriting any data. Repeating the rollback is a no-op."""
    table.withdraw(batch_step(batch_no))
