"""Tests for batch job crash recovery, reruns and rollbacks. All members and malformed lines are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.analyses.sql import upserted_master_sql
from rollbook.plans import batch_loads, csv_loads, report, sql, yearly_table
from rollbook.schema import INCREMENT_SCHEMA, MEMBER_SCHEMA
from rollbook.sources.catalog import new_database
from rollbook.sources.csv_files import read_numbered_lines
from rollbook.sources.datasets import read_export, read_increments, read_master
from rollbook.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.awkward_data import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import (
    SPACED_HEADER,
    assert_matches_sql,
    assert_rows,
    backdate,
    with_task_failure,
    make_dataframe,
    member_line,
    members,
    run_with_simulated_crashes,
    write_files,
)


@pytest.fixture
def initial(tmp_path):
    lines = [
        member_line(member_id=1, name="ann", posts=1),
        member_line(member_id=2, name="bob", posts=2),
    ]
    return write_files(tmp_path / "initial", {"a.csv": [SPACED_HEADER, *lines]})


@pytest.fixture
def increment(tmp_path):
    """Write an increment with a duplicate ID and a null ID, so that applying it twice is detectable."""
    files = {
        "1.csv": [
            SPACED_HEADER,
            member_line(member_id=2, posts=5),
            "",
            member_line(name="no id"),
            "3,short",
        ],
        "2.csv": [
            SPACED_HEADER,
            member_line(member_id=2, posts=6),
            member_line(member_id=4, posts="n/a"),
        ],
        "3.csv": [SPACED_HEADER, member_line(member_id=5, name="eve")],
    }
    return write_files(tmp_path / "increment", files)


@pytest.fixture
def reopened(spark, tmp_path):
    """Return a table factory that simulates an application restart with an empty catalog."""

    def open_table(table_cls, name, *args):
        return table_cls(
            spark,
            name,
            *args,
            database=new_database(spark),
            location=str(tmp_path / name),
        )

    return open_table


def read_member_summary(table: SnapshotTable):
    return table.read().select("member_id", "name", "posts")


def test_report_truncates_printed_output_but_saves_all_rows(spark, database, tmp_path):
    lines = [
        member_line(
            member_id=i,
            ip_address=f"10.{i // 256}.{i % 256}.1",
            joined=NEW_YEAR_EPOCH - i % 2,
        )
        for i in range(510)
    ]
    printed = []
    report.run_report(
        spark,
        write_files(tmp_path, {"a.csv": [SPACED_HEADER, *lines]}),
        database,
        show=printed.append,
    )
    (output,) = printed
    assert "Year with the most signups: 2019, 2020" in output
    assert "Month with the fewest birthdays: none" in output
    assert output.count(".x\n") == 500
    assert spark.table(f"{database}.ip_occurby3octets").count() == 510
    assert spark.table(f"{database}.max_referral").columns == [
        "referred_by_name",
        "no_of_people_referred",
    ]


def test_publish_after_partial_failure_overwrites_all_tables(
    spark, database, small_dir, awkward_dir
):
    old_results = report.analyse(read_export(spark, small_dir))
    with pytest.raises(Exception, match="made to fail"):
        report.publish(
            spark,
            old_results
            | {
                "posts_by_provider": with_task_failure(old_results["posts_by_provider"])
            },
            database,
        )
    assert len(spark.catalog.listTables(database)) == 5
    published = report.publish(
        spark, report.analyse(read_export(spark, awkward_dir)), database
    )
    assert_matches_sql(report.table_totals(published), awkward_dir, sql.PUBLISH_RESULTS)


def test_full_load_returns_same_counts_on_rerun(reopened, initial, increment):
    for _ in range(2):
        table = reopened(SnapshotTable, "members")
        assert csv_loads.run_load(table, initial, increment) == {
            "initial": 2,
            "incremented": 7,
        }
    assert table.read().schema == MEMBER_SCHEMA


def test_increment_is_applied_exactly_once_despite_crashes(
    reopened, initial, increment, tmp_path
):
    csv_loads.load_initial(reopened(SnapshotTable, "members"), initial)
    run_with_simulated_crashes(
        lambda: csv_loads.load_increment(reopened(SnapshotTable, "members"), increment)
    )
    table = reopened(SnapshotTable, "members")
    next_increment = write_files(
        tmp_path / "later",
        {"1.csv": [SPACED_HEADER, member_line(member_id=1, posts=0)]},
    )
    csv_loads.load_increment(table, next_increment)
    csv_loads.load_increment(table, increment)
    inserted_rows = [
        (3, "short", None),
        (4, None, None),
        (5, "eve", None),
        (None, "no id", None),
    ]
    assert_rows(
        read_member_summary(table),
        [(1, "ann", 0), (2, "bob", 5), (2, "bob", 6), *inserted_rows],
    )


def test_increment_is_identified_by_content(reopened, initial, increment, tmp_path):
    table = reopened(SnapshotTable, "members")
    csv_loads.run_load(table, initial, increment)
    backdate(Path(increment, "1.csv"), days=1)
    copy_dir = shutil.copytree(
        increment, tmp_path / "copy", copy_function=shutil.copyfile
    )
    assert [
        csv_loads.load_increment(table, str(csv_dir)).count()
        for csv_dir in (increment, copy_dir)
    ] == [7, 7]
    write_files(
        copy_dir, {"3.csv": [SPACED_HEADER, member_line(member_id=5, name="eva")]}
    )
    assert_rows(
        csv_loads.load_increment(table, str(copy_dir))
        .filter("member_id = 5")
        .select("name"),
        [("eva",)],
    )


def test_positional_load_warns_on_reordered_header(reopened, initial, caplog):
    csv_loads.load_initial(reopened(SnapshotTable, "members"), initial)
    assert "header" not in caplog.text
    write_files(
        Path(initial),
        {"swapped.csv": [SPACED_HEADER.replace("name, email", "email, name")]},
    )
    csv_loads.load_initial(reopened(SnapshotTable, "members"), initial)
    assert "header of swapped.csv" in caplog.text


def test_validated_load_records_every_line_outcome_despite_crashes(
    spark, reopened, initial, increment
):
    def load():
        audit_tables = {
            name: reopened(AppendTable, name) for name in ("ledger", "quarantine")
        }
        lines_df = read_numbered_lines(spark, increment)
        return csv_loads.load_validated(
            reopened(SnapshotTable, "members"), lines_df, "monday", **audit_tables
        )

    csv_loads.load_initial(reopened(SnapshotTable, "members"), initial)
    outcomes_df = run_with_simulated_crashes(load)
    rejected = [
        ("1.csv", 2, "superseded"),
        ("1.csv", 4, "missing_id"),
        ("1.csv", 5, "field_count"),
    ]
    rejected.append(("2.csv", 3, "bad_number"))
    assert_rows(
        outcomes_df.drop("member_id"),
        [*rejected, ("2.csv", 2, "updated"), ("3.csv", 2, "inserted")],
    )
    quarantined_df = reopened(AppendTable, "quarantine").rows()
    assert_rows(quarantined_df.drop("raw_line"), rejected)
    assert_rows(
        quarantined_df.filter(F.col("outcome") == "field_count").select("raw_line"),
        [("3,short",)],
    )
    assert_rows(
        read_member_summary(reopened(SnapshotTable, "members")),
        [(1, "ann", 1), (2, "bob", 6), (5, "eve", None)],
    )


def test_batch_load_resumes_after_crashes_and_rolls_back_latest_batch(
    spark, reopened, awkward_dir
):
    increments_df = read_increments(spark, awkward_dir)

    def load():
        table = reopened(SnapshotTable, "members")
        quarantine = reopened(PartitionedTable, "aside", "batch_no")
        batch_loads.store_master(table, read_master(spark, awkward_dir), buckets=3)
        batch_loads.apply_batch_by_batch(table, increments_df, quarantine)
        return table, quarantine

    table, quarantine = run_with_simulated_crashes(load)
    assert_matches_sql(table.read(), awkward_dir, f"FROM {upserted_master_sql()}")
    assert_matches_sql(
        batch_loads.read_load_log(table), awkward_dir, sql.RESUMABLE_INCREMENT_LOAD
    )
    null_id_sql = (
        "SELECT row_id, batch_no FROM member_increments WHERE member_id IS NULL"
    )
    assert_matches_sql(
        quarantine.read().select("row_id", "batch_no"), awkward_dir, null_id_sql
    )

    for _ in range(2):
        batch_loads.rollback_batch(reopened(SnapshotTable, "members"), 7)
        assert_matches_sql(
            table.read(), awkward_dir, f"FROM {upserted_master_sql('batch_no < 7')}"
        )
    assert_rows(
        batch_loads.read_load_log(table).select("batch_no"), [(-2,), (0,), (1,), (4,)]
    )


def test_rejects_out_of_order_batch(spark, reopened):
    table = reopened(SnapshotTable, "members")
    quarantine = reopened(PartitionedTable, "aside", "batch_no")
    rows = [{"row_id": i, "batch_no": i, "member_id": 1, "posts": i} for i in (1, 2)]
    batch_loads.store_master(table, members(spark, []))
    batch_loads.apply_batch_by_batch(
        table, make_dataframe(spark, INCREMENT_SCHEMA, rows[1:]), quarantine
    )
    with pytest.raises(ValueError, match="Batch 1"):
        batch_loads.apply_batch_by_batch(
            table, make_dataframe(spark, INCREMENT_SCHEMA, rows), quarantine
        )
    assert_rows(read_member_summary(table), [(1, None, 2)])


def test_upsert_by_year_moves_members_and_rewrites_only_changed_partitions(
    spark, reopened
):
    table = reopened(PartitionedTable, "members", yearly_table.YEAR_COLUMN)
    joined = {
        1: NEW_YEAR_EPOCH - 400 * SECONDS_PER_DAY,
        2: NEW_YEAR_EPOCH - SECONDS_PER_DAY,
        3: NEW_YEAR_EPOCH,
    }
    yearly_table.store_by_year(
        table,
        members(
            spark, [{"member_id": n, "joined": joined[n], "posts": n} for n in joined]
        ),
    )
    unchanged_files = {
        file for file in table.read().inputFiles() if "signup_year=2018" in file
    }
    updates = [
        {"member_id": 1, "posts": 1},
        {"member_id": 2, "joined": NEW_YEAR_EPOCH},
        {"member_id": 4, "joined": -1},
    ]
    increments_df = make_dataframe(
        spark,
        INCREMENT_SCHEMA,
        [{"row_id": n, "batch_no": 1, **row} for n, row in enumerate(updates)],
    )

    year_stats_df = yearly_table.upsert_by_year(table, increments_df, "one")
    assert_rows(
        year_stats_df,
        [
            (0, 0, 1, 0, True),
            (2018, 1, 1, 1, False),
            (2019, 1, 0, 0, True),
            (2020, 1, 2, 5, True),
        ],
    )
    assert_rows(
        table.read().select("member_id", "signup_year"),
        [(1, 2018), (2, 2020), (3, 2020), (4, 0)],
    )
    assert unchanged_files
    assert unchanged_files < set(table.read().inputFiles())
