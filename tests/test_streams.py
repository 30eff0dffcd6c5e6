"""Streaming jobs produce the expected results despite late or out-of-order files and repeated restarts."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from rollbook.schema import MEMBER_COLUMNS
from rollbook.sources.catalog import new_database
from rollbook.sources.csv_files import stream_lines
from rollbook.sources.datasets import TABLE_SCHEMAS, read_master
from rollbook.sources.folders import stream_folder
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import AppendTable, SnapshotTable
from rollbook.streaming import ingest, report, signups, sql, upserts
from rollbook.streaming.runner import StreamRun
from tests.awkward_data import (
    EDGE_CASE_FILES,
    EDGE_CASE_MEMBERS,
    generate_edge_case_tables,
)
from tests.support import (
    SPACED_HEADER,
    assert_matches_sql,
    assert_rows,
    backdate,
    member_line,
    run_with_simulated_crashes,
    write_files,
    write_parquet,
)


class StreamingAppRun:
    """A single run of a streaming application. Reuses the checkpoint and data files but starts with an empty catalog."""

    def __init__(self, spark, folder, interval=None):
        database = new_database(spark)

        def open_table(table_cls, name, **options):
            return table_cls(
                spark, name, **options, database=database, location=str(folder / name)
            )

        self.run = StreamRun(str(folder / "checkpoint"), interval)
        self.snapshot = partial(open_table, SnapshotTable)
        self.appended = partial(open_table, AppendTable)
        self.ranged = partial(open_table, RangeTable, keys_per_range=16)


def archive(stream, master, app):
    table = app.appended("archive")
    ingest.archive_records(stream, table, app.run).awaitTermination()
    return table.rows()


def member_table(stream, master, app):
    table = app.ranged("members")
    quarantine = app.appended("aside")
    if not table.exists():
        table.load(master)
    upserts.maintain_members(
        stream, table, app.ranged("sent"), quarantine, app.run
    ).awaitTermination()
    return table.rows().union(quarantine.rows().select(*MEMBER_COLUMNS))


def provider_posts(stream, master, app):
    accounts = app.snapshot("accounts")
    totals = app.snapshot("totals")
    upserts.maintain_provider_posts(
        stream, master, accounts, app.ranged("sent"), totals, app.run
    ).awaitTermination()
    return upserts.current_provider_posts(totals)


def daily_signups(stream, master, app):
    daily_counts = app.snapshot("days")
    signups.maintain_daily_signups(
        stream, master, app.snapshot("ids"), daily_counts, app.run
    ).awaitTermination()
    return daily_counts.read()


def network_alerts(stream, master, app):
    alerts = app.snapshot("alerts")
    signups.maintain_network_alerts(
        stream, master, app.snapshot("ids"), alerts, app.run
    ).awaitTermination()
    return alerts.read()


def referral_matches(stream, master, app):
    matches = app.ranged("matches")
    signups.match_referrals(
        stream, app.ranged("seen", key="joined"), matches, app.run
    ).awaitTermination()
    return matches.rows()


def member_report(stream, master, app):
    results = app.snapshot("results")
    report.maintain_report(
        stream, app.snapshot("tallies"), app.ranged("names"), results, app.run
    ).awaitTermination()
    return results.read()


NULL_ID_ROWS_SQL = (
    f"SELECT {', '.join(MEMBER_COLUMNS)} FROM member_increments WHERE member_id IS NULL"
)
JOBS = {
    archive: ("member_increments", sql.STREAM_DROP_REDELIVERIES),
    member_table: (
        "member_increments",
        f"{sql.STREAM_INCREMENT_UPSERT} UNION ALL {NULL_ID_ROWS_SQL}",
    ),
    provider_posts: ("member_increments", sql.STREAM_POSTS_BY_PROVIDER),
    daily_signups: ("member_increments", sql.STREAM_DAILY_SIGNUPS),
    network_alerts: ("member_increments", sql.STREAM_NETWORK_SIGNUP_ALERTS),
    referral_matches: ("member_increments", sql.STREAM_REFERRAL_MATCH),
    member_report: ("members", sql.STREAM_MEMBER_REPORT),
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_despite_crashes_and_out_of_order_data(
    spark, awkward_dir, tmp_path, configure, job
):
    configure({"spark.sql.shuffle.partitions": 2})
    source, expected_sql = JOBS[job]
    schema = TABLE_SCHEMAS[source]
    rows = generate_edge_case_tables()[source]
    input_dir = tmp_path / "arrivals"
    random.Random(1).shuffle(rows)

    def run_job():
        stream = stream_folder(spark, str(input_dir), schema)
        return job(
            stream, read_master(spark, awkward_dir), StreamingAppRun(spark, tmp_path)
        )

    write_parquet(input_dir / "0.parquet", schema, rows[0::3])
    run_job()
    write_parquet(input_dir / "1.parquet", schema, rows[1::3])
    run_with_simulated_crashes(run_job)
    write_parquet(input_dir / "2.parquet", schema, rows[2::3])
    backdate(input_dir / "2.parquet", days=31)
    result = run_job()
    assert not result.isEmpty()
    assert_matches_sql(result, awkward_dir, expected_sql)


def run_ingestion(spark, folder, files_per_batch=None, by_header=False):
    app = StreamingAppRun(spark, folder)
    lines = stream_lines(spark, str(folder / "arrivals"), files_per_batch)
    tables = app.appended("members"), app.appended("quarantine")
    ingest.ingest_csv_lines(
        lines, *tables, app.run, by_header=by_header
    ).awaitTermination()
    return tables


def test_backdated_edge_case_csv_files_are_ingested_exactly_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionNum": 1})
    write_files(tmp_path / "arrivals", {"new.csv": [SPACED_HEADER]})
    run_ingestion(spark, tmp_path)
    write_files(tmp_path / "arrivals", EDGE_CASE_FILES)
    for name in EDGE_CASE_FILES:
        backdate(tmp_path / "arrivals" / name, days=31)
    run_ingestion(spark, tmp_path)
    members, quarantine = run_ingestion(spark, tmp_path)
    assert_rows(
        members.rows().select("file_name", "member_id", "name"),
        [row[:3] for row in EDGE_CASE_MEMBERS if not row[3]],
    )
    assert_rows(quarantine.rows(), [("tab.csv", "\t", "field_count")])


def test_csv_ingestion_maps_columns_by_header(spark, tmp_path):
    write_files(
        tmp_path / "arrivals",
        {"a.csv": ["posts,member_id", "5,1", "6"], "b.csv": ["Member_Id", "2"]},
    )
    members, quarantine = run_ingestion(spark, tmp_path, by_header=True)
    assert_rows(members.rows().select("member_id", "posts"), [(1, 5), (2, None)])
    assert_rows(quarantine.rows(), [("a.csv", "6", "field_count")])


def test_csv_lines_are_loaded_or_quarantined_exactly_once_despite_crashes(
    spark, tmp_path
):
    lines = [
        SPACED_HEADER,
        member_line(member_id=1),
        member_line(member_id=1),
        "",
        "made-up damage",
    ]
    write_files(tmp_path / "arrivals", {"a.csv": lines, "b.csv": lines})
    members, quarantine = run_with_simulated_crashes(
        lambda: run_ingestion(spark, tmp_path, files_per_batch=1)
    )
    assert_rows(
        members.rows().select("file_name", "member_id"),
        [("a.csv", 1), ("b.csv", 1)] * 2,
    )
    assert_rows(
        quarantine.rows(),
        [(name, "made-up damage", "field_count") for name in ("a.csv", "b.csv")],
    )


def test_each_micro_batch_is_visible_to_catalog_readers_while_stream_runs(
    spark, awkward_dir, tmp_path
):
    app = StreamingAppRun(spark, tmp_path, "100 milliseconds")
    schema = TABLE_SCHEMAS["member_increments"]
    table = app.ranged("members")
    table.load(read_master(spark, awkward_dir))
    (tmp_path / "arrivals").mkdir()
    stream = stream_folder(spark, str(tmp_path / "arrivals"), schema)
    query = upserts.maintain_members(
        stream, table, app.ranged("sent"), app.appended("aside"), app.run
    )
    try:
        for value in (100, 200):
            staging_path = tmp_path / "draft.parquet"
            write_parquet(
                staging_path,
                schema,
                [{"row_id": value, "batch_no": 1, "member_id": 1, "posts": value}],
            )
            staging_path.rename(tmp_path / "arrivals" / f"{value}.parquet")
            query.processAllAvailable()
            assert_rows(
                spark.table(table.name).filter(F.col("member_id") == 1).select("posts"),
                [(value,)],
            )
    finally:
        query.stop()
