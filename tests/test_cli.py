"""End-to-end tests for typical CLI workflows. All member data is synthetic."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from rollbook.analyses.sql import POSTS_BY_PROVIDER, upserted_master_sql
from rollbook.cli import main as cli
from rollbook.sources.folders import read_folder
from rollbook.streaming import sql as streaming
from tests.support import (
    SPACED_HEADER,
    assert_matches_sql,
    assert_rows,
    member_line,
    write_files,
)


@pytest.fixture
def command(spark, database, capsys):
    """Provide a function that runs a CLI command against the test database and returns its stdout."""

    def run_command(*args: str) -> str:
        cli.run(spark, [*args, "--database", database])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def initial(tmp_path):
    lines = [
        member_line(member_id=key, email=f"user{key}@gmail.example", posts=key)
        for key in (1, 2)
    ]
    return write_files(tmp_path / "initial", {"a.csv": [SPACED_HEADER, *lines]})


@pytest.fixture
def increment(tmp_path):
    lines = [
        member_line(member_id=2, posts=20),
        member_line(member_id=3),
        "4,cut short",
    ]
    return write_files(tmp_path / "increment", {"a.csv": [SPACED_HEADER, *lines]})


def test_report(spark, database, command, initial):
    assert "3  Gmail" in command("report", initial, "--format", "avro")
    assert_rows(spark.table(f"{database}.providergrp_df"), [("Gmail", 3)])


def test_load_step_by_step(spark, database, command, initial, increment, tmp_path):
    assert (
        command("initial-load", initial, "--location", str(tmp_path / "table"))
        == "initial: 2 rows\n"
    )
    for _ in range(2):
        assert command("validated-increment", increment).endswith(
            "incremented: 3 rows\n"
        )
    assert_rows(
        spark.table(f"{database}.member_details_quarantine").select("raw_line"),
        [("4,cut short",)],
    )

    reordered_dir = write_files(
        tmp_path / "reordered", {"a.csv": ["Posts, member_id", "100,1"]}
    )
    assert command("increment", reordered_dir, "--by-header") == "incremented: 3 rows\n"
    assert "120  Gmail" in command("report-table")
    assert command("history").count("applied: files-") == 2


def test_named_step_is_idempotent_and_validation_maps_columns_by_header(
    spark, database, command, initial, increment, tmp_path
):
    command("initial-load", initial)
    reordered_dir = write_files(
        tmp_path / "reordered", {"a.csv": ["Posts, member_id", "100,1", "n/a,2"]}
    )
    command("validated-increment", reordered_dir, "--by-header", "--step", "monday")
    command("increment", increment, "--step", "monday")
    assert_rows(
        spark.table(f"{database}.member_details").select("member_id", "posts"),
        [(1, 100), (2, 2)],
    )


def test_schema_drift_adds_new_columns(spark, database, command, initial, tmp_path):
    command("initial-load", initial)
    assert "[Motto]" in command(
        "drifting-increment",
        write_files(tmp_path / "new", {"a": ["member_id,Motto", "1,hi"]}),
    )
    assert_rows(
        spark.table(f"{database}.member_details").select("posts", "motto"),
        [(1, "hi"), (2, None)],
    )


def test_erasure_reports_each_table(command, awkward_dir):
    input_paths = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("existing_members", "member_increments", "members")
    )
    stdout = command("erase", *input_paths)
    assert re.findall(r"(\w+): [1-9]\d* rows removed", stdout) == [
        "members",
        "history",
        "increments",
    ]


def test_batches_and_rollback(spark, database, command, awkward_dir):
    input_paths = (
        f"{awkward_dir}/existing_members.parquet",
        f"{awkward_dir}/member_increments.parquet",
    )
    assert re.findall(
        r"^\| *(-?\d+)", command("apply-batches", *input_paths), re.MULTILINE
    ) == ["-2", "0", "1", "4", "7"]
    assert [command("rollback", "batch-7") for _ in range(2)] == [
        "withdrawn: batch-7\n",
        "not applied: batch-7\n",
    ]
    assert_matches_sql(
        spark.table(f"{database}.member_details"),
        awkward_dir,
        f"FROM {upserted_master_sql('batch_no < 7')}",
    )


def test_stream_csv_and_stream_report(
    spark, database, command, increment, awkward_dir, tmp_path
):
    command("stream-csv", increment, "--checkpoint", str(tmp_path / "one"))
    assert_rows(
        spark.table(f"{database}.member_details_ingested").select("member_id"),
        [(2,), (3,)],
    )
    command(
        "stream-report",
        f"{awkward_dir}/members*.parquet",
        "--checkpoint",
        str(tmp_path / "two"),
    )
    assert_matches_sql(
        spark.table(f"{database}.member_details_report"),
        awkward_dir,
        streaming.STREAM_MEMBER_REPORT,
    )


@pytest.mark.parametrize(
    ("subject", "table", "statement"),
    [
        ("members", "member_details", "STREAM_INCREMENT_UPSERT"),
        ("provider-posts", "member_details_provider_posts", "STREAM_POSTS_BY_PROVIDER"),
        ("daily-signups", "member_details_daily_signups", "STREAM_DAILY_SIGNUPS"),
        (
            "network-alerts",
            "member_details_network_alerts",
            "STREAM_NETWORK_SIGNUP_ALERTS",
        ),
        (
            "referral-matches",
            "member_details_referral_matches",
            "STREAM_REFERRAL_MATCH",
        ),
        ("archive", "member_details_archive", "STREAM_DROP_REDELIVERIES"),
    ],
)
def test_stream_increments_to_avro(
    spark, database, command, awkward_dir, tmp_path, subject, table, statement
):
    input_paths = (
        f"{awkward_dir}/existing_members.parquet",
        f"{awkward_dir}/member_incr*.parquet",
    )
    command(
        "stream-increments",
        *input_paths,
        "--maintain",
        subject,
        "--checkpoint",
        str(tmp_path),
        "--format",
        "avro",
    )
    stored_df = spark.table(f"{database}.{table}").drop("key_range", "load_step")
    assert_matches_sql(stored_df, awkward_dir, getattr(streaming, statement))


def test_query_writes_to_output_directory(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.run(spark, ["query", "posts_by_provider", awkward_dir, "--output", output_dir])
    assert_matches_sql(read_folder(spark, output_dir), awkward_dir, POSTS_BY_PROVIDER)


def test_load_runs_in_subprocess(initial, increment, tmp_path):
    args = [
        "load",
        "initial",
        "increment",
        "--database",
        "forum",
        "--location",
        "table",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "rollbook", *args],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[2])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (result.returncode, result.stdout) == (
        0,
        "initial: 2 rows\nincremented: 4 rows\n",
    ), result.stderr
