"""Tests for schema drift, migration and erasure. All members and malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from rollbook.plans import drifting_loads, migration
from rollbook.plans.erasure import MemberRecords
from rollbook.schema import INCREMENT_SCHEMA, MEMBER_COLUMNS, MEMBER_SCHEMA
from rollbook.sources.catalog import new_database
from rollbook.sources.tables import AppendTable, SnapshotTable
from tests.support import (
    SPACED_HEADER,
    Stopped,
    assert_rows,
    make_dataframe,
    member_line,
    members,
    run_with_simulated_crashes,
    stop,
    write_files,
)

MASTER = [{"member_id": 1, "name": "gone"}, {"member_id": 2, "referred_by": 1}]
INCREMENTS = [
    {"row_id": 1, "batch_no": 1, "member_id": 1, "posts": 5},
    {"row_id": 2, "batch_no": 1, "member_id": 3, "referred_by": 99},
    {"row_id": 3, "batch_no": 2, "member_id": 2, "posts": 7},
    {"row_id": 4, "batch_no": 2, "referred_by": 1},
]
EXPORT = [{"member_id": 2}, {"member_id": 2}, {"member_id": 3}, {"name": "no id"}]


@pytest.fixture
def reopened(spark, tmp_path):
    """Return a table factory that simulates an application restart with an empty catalog."""

    def open_table(name, table_cls=SnapshotTable, **options):
        return table_cls(
            spark,
            name,
            database=new_database(spark),
            location=str(tmp_path / name),
            **options
        )

    return open_table


@pytest.fixture
def open_records(reopened):
    return lambda: MemberRecords(
        *map(reopened, ("members", "history", "increments", "erased"))
    )


def test_new_columns_evolve_schema_and_reruns_are_idempotent(reopened, tmp_path):
    def load():
        return drifting_loads.load_with_drift(
            reopened("members"), csv_dir, reopened("aside", AppendTable)
        )

    files = {
        "1.csv": [SPACED_HEADER, "1,ann,,,,5", ",no id"],
        "2.csv": ["POSTS,member_id", "0,1", "n/a,1", "3,2"],
    }
    csv_dir = write_files(tmp_path / "files", files)
    run_with_simulated_crashes(load)
    assert reopened("members").read().schema == MEMBER_SCHEMA
    write_files(
        tmp_path / "files",
        {"3.csv": ["member_id, Home.Page ,line_no", "2,here,x", "2,,y"]},
    )
    drift_df = load().select("file_name", "unknown_columns", "reordered")

    assert_rows(
        drift_df, [("2.csv", [], True), ("3.csv", ["Home.Page", "line_no"], False)]
    )
    members_df = reopened("members").read()
    assert members_df.columns == [*MEMBER_COLUMNS, "home.page", "line_no"]
    expected = [("ann", 0, None, None), (None, 3, "here", "y")]
    assert_rows(members_df.select("name", "posts", "`home.page`", "line_no"), expected)
    assert_rows(reopened("aside", AppendTable).rows(), [("1.csv", 3, ",no id")])


def test_migration_preserves_lossy_rows_and_recovers_from_crash(
    reopened, tmp_path, monkeypatch
):
    lines = [
        member_line(member_id=2**63 - 1, name=" é🦊", posts=posts)
        for posts in ("7", "7.0", "")
    ]
    source = reopened("old", file_format="avro")
    target = reopened("new")
    lossy_table = reopened("lossy")
    migration.load_as_text(
        source, write_files(tmp_path / "files", {"a.csv": [SPACED_HEADER, *lines]})
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(target, "load", stop)
        migration.migrate(source, target, lossy_table)

    column_stats = {
        name: stats
        for name, *stats in migration.migrate(source, target, lossy_table).collect()
    }
    assert column_stats["member_id"] == [3, 3, "bigint", 0, 3 * (2**63 - 1)]
    assert column_stats["name"] == [3, 3, "string", 0, 9]
    assert column_stats["posts"] == [3, 2, "double", 1, 7]
    assert column_stats["joined"] == [3, 0, "string", 0, 0]
    assert all(file.endswith(".avro") for file in source.read().inputFiles())
    assert target.read().schema == MEMBER_SCHEMA
    assert_rows(lossy_table.read().select("posts"), [("7.0",)])


def test_erased_member_is_purged_from_files_and_never_restored(
    spark, open_records, tmp_path
):
    records = open_records()
    records.store(
        members(spark, MASTER), make_dataframe(spark, INCREMENT_SCHEMA, INCREMENTS)
    )
    report = records.erase_missing(members(spark, EXPORT))
    assert [tuple(stats.values()) for stats in report.values()] == [
        (1, 1),
        (2, 2),
        (1, 1),
    ]
    files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 1 in pq.read_table(file)["member_id"].to_pylist()
    ]
    assert {file.parts[-3] for file in files} == {"erased"}

    columns = ("member_id", "posts", "referred_by")
    records.receive(
        make_dataframe(
            spark,
            INCREMENT_SCHEMA,
            [*INCREMENTS, {"row_id": 5, "batch_no": 3, "member_id": 1, "posts": 9}],
        )
    )
    assert_rows(records.members.read().select(*columns), [(2, 7, 0), (3, None, 99)])
    records.withdraw(2)
    assert_rows(records.members.read().select(*columns), [(2, None, 0), (3, None, 99)])


def test_rerun_after_crash_completes_erasure_and_logs_orphaned_directories(
    spark, open_records, monkeypatch, caplog
):
    records = open_records()
    records.store(
        members(spark, MASTER), make_dataframe(spark, INCREMENT_SCHEMA, INCREMENTS)
    )
    monkeypatch.setattr(records.history, "load", stop)
    with pytest.raises(Stopped):
        records.erase_missing(members(spark, EXPORT))

    records = open_records()
    report = records.erase_missing(members(spark, EXPORT))
    assert [stats["rows_removed"] for stats in report.values()] == [0, 2, 0]
    assert_rows(
        records.history.read().select("member_id", "version_no"),
        [(2, 1), (2, 2), (3, 1)],
    )
    assert records.history.unused_folders()[0] in caplog.text
