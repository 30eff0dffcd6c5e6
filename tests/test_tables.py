"""Tables stay consistent across failed writes and restarts, and never delete files they do not own."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from rollbook.sources import tables
from rollbook.sources.catalog import CatalogEntry, new_database, use_database
from rollbook.sources.folders import read_folder, write_folder
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.support import Stopped, assert_rows, with_task_failure, make_dataframe, stop

SCHEMA = "id bigint, label string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens the same table location in a new database, simulating a restart with an empty catalog."""

    def _open_table(table_cls=SnapshotTable, *args, **options):
        return table_cls(
            spark,
            "things",
            *args,
            database=new_database(spark),
            location=str(tmp_path),
            **options,
        )

    return _open_table


@pytest.mark.parametrize("file_format", ["parquet", "avro", "orc"])
def test_folder_round_trip(spark, rows, tmp_path, file_format):
    values = [(1, " É🦊 "), (1, " É🦊 "), (None, ""), (2**63 - 1, None)]
    output_dir = tmp_path / "out"
    write_folder(rows(*values), str(output_dir), file_format)
    assert list(output_dir.glob(f"*.{file_format}"))
    assert_rows(read_folder(spark, str(output_dir), file_format), values)
    with pytest.raises(AnalysisException, match="already exists"):
        write_folder(rows(), str(output_dir), file_format)


def test_use_database_restores_previous_database_on_exit(spark, database):
    with use_database(spark, database):
        assert spark.catalog.currentDatabase() == database
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_table_is_external_and_preserves_schema_and_format(
    spark, rows, open_table, tmp_path, file_format
):
    open_table(file_format=file_format).load(rows((1, "a")))
    table = open_table()
    table.apply("more", table.read().union(rows((2, "b"))))
    stored_df = spark.table(table.name)
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    assert stored_df.dtypes == rows().dtypes
    assert all(
        str(tmp_path) in file and file.endswith(file_format)
        for file in stored_df.inputFiles()
    )
    assert_rows(stored_df, [(1, "a"), (2, "b")])


def test_load_overwrites_data_schema_and_step_history(spark, rows, open_table):
    table = open_table()
    table.load(rows((1, "a")))
    table.apply("one", rows((2, "b")))
    table.load(make_dataframe(spark, "other int", []))
    assert (table.read().dtypes, table.read().count(), table.steps()) == (
        [("other", "int")],
        0,
        [],
    )


def test_apply_is_idempotent_across_restarts(rows, open_table):
    open_table().load(rows((1, "a")))
    for _ in range(2):
        table = open_table()
        table.apply("double", table.read().union(table.read()))
    assert_rows(open_table().read(), [(1, "a"), (1, "a")])


@pytest.mark.parametrize("bucket_by", [None, (2, "id")])
def test_failed_write_preserves_existing_rows(spark, rows, open_table, bucket_by):
    table = open_table()
    table.load(rows((1, "old")), bucket_by=bucket_by)
    with pytest.raises(Exception, match="made to fail"):
        table.apply("next", with_task_failure(table.read()))
    assert_rows(spark.table(table.name), [(1, "old")])
    table.apply("next", rows((1, "new")))
    assert_rows(spark.table(table.name), [(1, "new")])


def test_retry_syncs_catalog_with_committed_write(spark, rows, database, monkeypatch):
    table = SnapshotTable(spark, "things", database=database)
    table.load(rows((1, "old")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CatalogEntry, "declare", stop)
        table.apply("next", rows((1, "new")))
    assert_rows(spark.table(table.name), [(1, "old")])
    SnapshotTable(spark, "things", database=database).apply("next", rows((1, "again")))
    assert_rows(spark.table(table.name), [(1, "new")])


def test_concurrent_write_conflict_fails_slower_writer(rows, open_table):
    open_table().load(rows())
    slow_writer = open_table()
    fast_writer = open_table()

    def commit_conflicting_write() -> dict:
        fast_writer.apply("quick", rows((1, "quick")))
        return {}

    with pytest.raises(FileExistsError):
        slow_writer.apply("slow", rows((2, "slow")), commit_conflicting_write)
    assert_rows(slow_writer.read(), [(1, "quick")])


def test_registered_table_resolves_location_from_catalog(
    spark, rows, database, tmp_path
):
    table = SnapshotTable(
        spark, "things", database=database, location=str(tmp_path / "it's here")
    )
    table.load(rows())
    table.apply("one", rows((1, "a")))
    reopened_table = SnapshotTable(spark, "things", database=database)
    assert reopened_table.steps() == ["one"]
    assert_rows(reopened_table.read(), [(1, "a")])


def test_only_latest_step_can_be_rolled_back(rows, open_table):
    table = open_table()
    table.load(rows((0, "loaded")))
    table.apply("one", rows((1, "one")))
    table.apply("two", rows((2, "two")))
    with pytest.raises(ValueError, match="before 'two'"):
        table.withdraw("one")
    for _ in range(2):
        open_table().withdraw("two")
        assert_rows(table.read(), [(1, "one")])
    with pytest.raises(ValueError, match="not kept"):
        table.withdraw("one")
    table.apply("two", rows((2, "corrected")))
    assert_rows(table.read(), [(2, "corrected")])


def test_interrupted_rollback_completes_on_retry(spark, rows, database, monkeypatch):
    table = SnapshotTable(spark, "things", database=database)
    table.load(rows((1, "old")))
    table.apply("next", rows((1, "new")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CatalogEntry, "declare", stop)
        table.withdraw("next")
    SnapshotTable(spark, "things", database=database).withdraw("next")
    assert_rows(spark.table(table.name), [(1, "old")])


def test_cleanup_removes_only_snapshots_from_current_run(rows, open_table, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    open_table().load(rows((0, "earlier run")))
    (previous_run_snapshot,) = tmp_path.glob("data-*")
    table = open_table()
    for i in range(4):
        table.apply(str(i), rows((i, "this run")))
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert [Path(urlparse(uri).path) for uri in table.unused_folders()] == [
        previous_run_snapshot
    ]
    assert (tmp_path / "notes.txt").exists()


def test_adopting_existing_table_preserves_its_files(spark, rows, database):
    rows((1, "theirs")).write.saveAsTable(f"{database}.things")
    table = SnapshotTable(spark, "things", database=database)
    original_files = table.read().inputFiles()
    table.apply("more", table.read().union(rows((2, "ours"))))
    assert_rows(table.read(), [(1, "theirs"), (2, "ours")])
    assert_rows(spark.read.parquet(*original_files), [(1, "theirs")])


def test_managed_partitioned_table_is_not_replaced(spark, rows, database):
    rows((1, "theirs")).write.partitionBy("label").saveAsTable(f"{database}.things")
    with pytest.raises(ValueError, match="would delete"):
        SnapshotTable(spark, "things", database=database).load(rows())
    assert_rows(spark.table(f"{database}.things"), [(1, "theirs")])


def test_partitions_are_replaced_added_and_dropped_independently(rows, open_table):
    table = open_table(PartitionedTable, "label")
    table.load(rows((1, "kept"), (2, "a/b c%"), (3, "dropped")))
    unaffected_files = {
        file for file in table.read().inputFiles() if "label=kept" in file
    }
    table.replace_partitions("one", rows((4, "a/b c%"), (5, "added")), ["dropped"])
    for instance in (table, open_table(PartitionedTable, "label")):
        assert_rows(instance.read(), [(1, "kept"), (4, "a/b c%"), (5, "added")])
    assert unaffected_files
    assert unaffected_files < set(table.read().inputFiles())


def test_partitions_cannot_mix_formats(rows, open_table):
    open_table(AppendTable, file_format="orc").append("one", rows((1, "a")))
    with pytest.raises(ValueError, match="not stored as parquet"):
        open_table(AppendTable, file_format="parquet").append("two", rows((2, "b")))


def test_append_is_atomic_and_idempotent(rows, open_table):
    table = open_table(AppendTable)
    table.create(rows().schema)
    assert_rows(table.rows(), [])
    table.append("one", rows((1, "a")))
    with pytest.raises(Exception, match="made to fail"):
        table.append("two", with_task_failure(table.rows()))
    table = open_table(AppendTable)
    table.append("one", rows((1, "a")))
    table.append("two", rows((2, "b")))
    assert_rows(table.rows(), [(1, "a"), (2, "b")])
    assert_rows(table.rows("two"), [(2, "b")])


def test_restart_registers_only_partitions_missing_from_catalog(
    spark, rows, database, monkeypatch
):
    table = AppendTable(spark, "things", database=database)
    for number in range(3):
        table.append(f"step{number}", rows((number, "a")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CatalogEntry, "add_partitions", stop)
        table.append("step3", rows((3, "a")))

    original_alter = CatalogEntry._alter
    statements = []
    monkeypatch.setattr(CatalogEntry, "partition_values", stop)
    monkeypatch.setattr(
        CatalogEntry,
        "_alter",
        lambda entry, ddl: statements.append(ddl) or original_alter(entry, ddl),
    )
    assert AppendTable(spark, "things", database=database).rows().count() == 4
    assert " ".join(statements).count("PARTITION (") == 1
    statements.clear()
    assert AppendTable(spark, "things", database=database).rows().count() == 4
    assert statements == []


def test_bucket_count_increases_with_table_size(spark, rows, open_table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BUCKET_BYTES", 10_000)
    table = open_table()
    large_df = spark.range(2_000).selectExpr("id", "md5(string(id)) AS label")
    table.load(rows((1, "a")), bucket_by=(2, "id"))
    table.apply("grow", table.aligned(large_df))
    assert table.buckets() == 2
    table.apply("next", table.read())
    assert open_table().buckets() == len(table.read().inputFiles()) > 4
    assert (
        table.read().join(table.aligned(large_df).hint("merge"), "id").count() == 2_000
    )


def test_merge_splits_large_ranges_and_rewrites_only_affected_ranges(
    rows, open_table, tmp_path
):
    table = open_table(RangeTable, "id", 10)
    table.load(rows((-(2**63), "old"), (50, "old"), (2**63 - 1, "old")))
    table.merge(
        "grow", rows(*((key, "grown") for key in range(100))), lambda _, new: new
    )
    split_partitions = table.partitions()
    for step in ("one", "two", "two", "three"):
        table.merge(step, rows((7, step)), lambda old, new: old.union(new))
    assert (
        len(split_partitions) > 5
        and len(split_partitions.items() - table.partitions().items()) == 1
    )
    assert len(list(tmp_path.glob("data-*/key_range=*"))) == len(split_partitions) + 1

    table = open_table(RangeTable, "id", 10)
    assert table.rows().count() == 105
    assert_rows(
        table.lookup(rows((7, ""), (500, ""))),
        [(7, label) for label in ("grown", "one", "two", "three")],
    )
    scanned_ids = {row.id for row in table.rows_near([(40, 60)]).collect()}
    assert set(range(40, 61)) <= scanned_ids and len(scanned_ids) < 70


def test_partitioned_table_cannot_be_read_as_snapshot(rows, open_table):
    open_table(RangeTable, "id").load(rows((1, "a")))
    with pytest.raises(ValueError, match="another kind of job"):
        open_table().read()
    assert open_table().unused_folders() == []
