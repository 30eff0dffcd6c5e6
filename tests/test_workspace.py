from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook.workspace import (
    clear_workspace,
    materialize,
    materialize_and_measure,
    run_concurrently,
    shared_folder,
)
from tests.support import Stopped, assert_rows, stop


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, metrics = materialize_and_measure(
        spark.range(4), total=F.sum("id")
    )
    assert metrics == {"total": 6}
    assert_rows(materialized_df, [(0,), (1,), (2,), (3,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_clear_workspace_removes_only_results_from_current_run(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "another-job").mkdir()
    materialize(spark.range(1))
    assert len(list(tmp_path.iterdir())) == 2
    clear_workspace(spark)
    assert list(tmp_path.iterdir()) == [tmp_path / "another-job"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(Stopped):
        run_concurrently(spark, [spark.range(5).count, stop])
