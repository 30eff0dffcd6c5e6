"""Run streaming queries that commit each micro-batch to journaled tables exactly once.

Spark replays the last micro-batch after a restart. Each micro-batch has a step name, and tables skip steps they
have already committed, so the replay only writes to tables that are still missing the batch.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.tables import SnapshotTable, StoredTable

Commit = Callable[[DataFrame, str], None]

# These jobs accept arbitrarily late data, so their state is unbounded. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling for new files. Without one, it processes
    the available files and stops. Keep a checkpoint together with its tables: with a new checkpoint, the query
    reprocesses all files.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Commit, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with the DataFrame and step name of each micro-batch."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is tied to the checkpoint, so steps stay unique when a new query starts again at batch 0.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_stateful(
        self, stream_df: DataFrame, write_batch: Commit, into: StoredTable
    ) -> StreamingQuery:
        """Like :meth:`start`, for stateful queries. ``write_batch`` reads the updated rows once to write ``into``."""

        def process_stateful_batch(batch_df: DataFrame, step: str) -> None:
            if step in into.steps():
                # The table will skip this batch, but the state store only advances if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, step)

        with _with_default_settings(stream_df.sparkSession, _STATE_SETTINGS):
            return self.start(stream_df, process_stateful_batch, "update")


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query started in the block inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def add_to_totals(
    table: SnapshotTable, step: str, deltas: DataFrame, sum_columns: list[str]
) -> None:
    """Add a micro-batch's ``sum_columns`` to the stored running totals, grouping by all other columns."""
    combined_df = table.read().unionByName(deltas) if table.exists() else deltas
    group_keys = [column for column in deltas.columns if column not in sum_columns]
    table.apply(
        step,
        combined_df.groupBy(*group_keys).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        ),
    )
