"""Query wrappers that run the streaming jobs on a dataset.

Each query replays a table as a file stream, runs the job to completion against a new database in the workspace,
and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.aggregates import total
from rollbook.operators.frames import union_all
from rollbook.schema import MEMBER_TABLE
from rollbook.sources.catalog import new_database
from rollbook.sources.csv_files import stream_lines
from rollbook.sources.datasets import (
    read_export,
    read_increments,
    read_master,
    read_table,
)
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.replay import files_per_batch, replay_as_stream, replay_csv_files
from rollbook.sources.tables import AppendTable, SnapshotTable
from rollbook.streaming import ingest, report, signups, upserts
from rollbook.streaming.runner import StreamRun
from rollbook.workspace import new_folder

# Number of micro-batches per replay. The results don't depend on it.
MICRO_BATCHES = 2


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_folder(spark, "checkpoint"))


def _stream_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(read_increments(spark, data_dir), MICRO_BATCHES)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of loaded rows, quarantined lines and loaded posts per ingested CSV file."""
    database = new_database(spark)
    member_table = AppendTable(spark, "ingested_members", database=database)
    quarantine = AppendTable(spark, "ingest_quarantine", database=database)
    input_dir = replay_csv_files(read_table(spark, data_dir, "export_lines"))
    lines = stream_lines(
        spark, input_dir, files_per_batch(spark, input_dir, MICRO_BATCHES)
    )
    ingest.ingest_csv_lines(
        lines, member_table, quarantine, _new_run(spark)
    ).awaitTermination()
    return (
        union_all([member_table.rows(), quarantine.rows()])
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("defect").isNull()).alias("loaded_rows"),
            F.count("defect").alias("quarantined_rows"),
            total("posts").alias("loaded_posts"),
        )
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated member records archived from the increment stream."""
    archive = AppendTable(spark, "record_archive", database=new_database(spark))
    ingest.archive_records(
        _stream_increments(spark, data_dir), archive, _new_run(spark)
    ).awaitTermination()
    return archive.rows()


def stream_increment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table after upserting all increments."""
    database = new_database(spark)
    member_table, patch_table = (
        RangeTable(spark, name, database=database)
        for name in (MEMBER_TABLE, "sent_values")
    )
    quarantine = AppendTable(spark, "rows_without_id", database=database)
    member_table.load(read_master(spark, data_dir))
    increments = _stream_increments(spark, data_dir)
    upserts.maintain_members(
        increments, member_table, patch_table, quarantine, _new_run(spark)
    ).awaitTermination()
    return member_table.rows()


def stream_posts_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member and post counts per major email provider after processing all increments."""
    database = new_database(spark)
    accounts = SnapshotTable(spark, "provider_accounts", database=database)
    patches = RangeTable(spark, "sent_values", database=database)
    totals = SnapshotTable(spark, "provider_posts", database=database)
    increments = _stream_increments(spark, data_dir)
    master = read_master(spark, data_dir)
    upserts.maintain_provider_posts(
        increments, master, accounts, patches, totals, _new_run(spark)
    ).awaitTermination()
    return upserts.current_provider_posts(totals)


def stream_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine results of the member report after streaming all export files."""
    database = new_database(spark)
    aggregates = SnapshotTable(spark, "report_tallies", database=database)
    referrers = RangeTable(spark, "report_referrers", database=database)
    results = SnapshotTable(spark, "report_results", database=database)
    members = replay_as_stream(read_export(spark, data_dir), MICRO_BATCHES)
    report.maintain_report(
        members, aggregates, referrers, results, _new_run(spark)
    ).awaitTermination()
    return results.read()


def stream_daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new members per signup date, and how many of them were reported more than a day late."""
    database = new_database(spark)
    known_ids, totals = (
        SnapshotTable(spark, name, database=database)
        for name in ("known_ids", "daily_signups")
    )
    increments = _stream_increments(spark, data_dir)
    master = read_master(spark, data_dir)
    signups.maintain_daily_signups(
        increments, master, known_ids, totals, _new_run(spark)
    ).awaitTermination()
    return totals.read()


def stream_network_signup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for networks with at least five new members in a one-hour window sliding every ten minutes."""
    database = new_database(spark)
    known_ids, alerts = (
        SnapshotTable(spark, name, database=database)
        for name in ("known_ids", "network_alerts")
    )
    increments = _stream_increments(spark, data_dir)
    master = read_master(spark, data_dir)
    signups.maintain_network_alerts(
        increments, master, known_ids, alerts, _new_run(spark)
    ).awaitTermination()
    return alerts.read()


def stream_referral_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members in the increment stream whose referrer joined at most a week before them."""
    database = new_database(spark)
    signup_table = RangeTable(spark, "seen_signups", "joined", database=database)
    match_table = RangeTable(spark, "referral_matches", database=database)
    increments = _stream_increments(spark, data_dir)
    signups.match_referrals(
        increments, signup_table, match_table, _new_run(spark)
    ).awaitTermination()
    return match_table.rows()
