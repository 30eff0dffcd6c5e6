"""Scratch storage for intermediate results, in a directory accessible to all executors.

Intermediate results are written as Parquet. Unlike cached blocks, they survive executor loss
and give Spark accurate size statistics for choosing a join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.sources.filesystem import StoragePath

_RUN_FOLDER = f"rollbook-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's workspace directory."""
    return str(
        StoragePath(spark, shared_folder(spark))
        / _RUN_FOLDER
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def clear_workspace(spark: SparkSession) -> None:
    """Delete this run's workspace directory. DataFrames that read from it become unusable."""
    (StoragePath(spark, shared_folder(spark)) / _RUN_FOLDER).remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage. ``partition_by`` enables partition pruning."""
    spark = df.sparkSession
    staging_dir = new_folder(spark, "stage")
    df.write.parquet(staging_dir, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running jobs do not accumulate them.

    The data is read back in the given session, because a micro-batch's session may have adaptive execution disabled.
    """
    staging_dir = new_folder(spark, "stage")
    try:
        df.write.parquet(staging_dir)
        yield spark.read.schema(df.schema).parquet(staging_dir)
    finally:
        StoragePath(spark, staging_dir).remove()


def materialize_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics collected during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on a small number of independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def run_concurrently[Result](
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run a small number of independent Spark actions concurrently, so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
