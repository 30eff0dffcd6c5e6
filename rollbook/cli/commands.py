"""CLI command handlers, run after the current database is set. Their docstrings are used as CLI help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import (
    batch_loads,
    csv_loads,
    drifting_loads,
    erasure,
    migration,
    report,
)
from rollbook.queries import QUERIES
from rollbook.schema import INCREMENT_SCHEMA, MEMBER_SCHEMA
from rollbook.sources.csv_files import read_numbered_lines, stream_lines
from rollbook.sources.folders import stream_folder, write_folder
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    StoredTable,
)
from rollbook.streaming import ingest, signups, upserts
from rollbook.streaming.report import maintain_report
from rollbook.streaming.runner import StreamRun

INCREMENT_STREAMS = (
    "members",
    "provider-posts",
    "daily-signups",
    "network-alerts",
    "referral-matches",
    "archive",
)


def _get_member_table(spark: SparkSession, args: Namespace) -> SnapshotTable:
    return SnapshotTable(
        spark, args.table, location=args.location, file_format=args.format
    )


def _get_streaming_member_table(spark: SparkSession, args: Namespace) -> RangeTable:
    return RangeTable(
        spark, args.table, location=args.location, file_format=args.format
    )


def _get_auxiliary_table[Table: StoredTable](
    spark: SparkSession,
    args: Namespace,
    kind: type[Table],
    suffix: str,
    **table_options: str,
) -> Table:
    """Return an auxiliary table whose name and location are the member table's with ``suffix`` appended."""
    name = f"{args.table}_{suffix}"
    location = args.location and f"{args.location.rstrip('/')}_{suffix}"
    return kind(
        spark, name, location=location, file_format=args.format, **table_options
    )


def _read_master(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(MEMBER_SCHEMA).parquet(args.master)


def report_on_folder(spark: SparkSession, args: Namespace) -> None:
    """Analyse a folder of member CSV files, print the report and save its six tables."""
    report.run_report(
        spark,
        args.folder,
        args.database,
        by_header=args.by_header,
        file_format=args.format,
    )


def report_on_table(spark: SparkSession, args: Namespace) -> None:
    """Analyse the member table, print the report and save its six tables."""
    table = _get_member_table(spark, args)
    results = report.analyse(
        _get_streaming_member_table(spark, args).rows()
        if table.is_partitioned()
        else table.read()
    )
    print(
        report.render(spark, report.publish(spark, results, args.database, args.format))
    )


def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the member table from a folder of CSV files."""
    members = csv_loads.load_initial(
        _get_member_table(spark, args), args.folder, by_header=args.by_header
    )
    print(f"initial: {members.count()} rows")


def increment(spark: SparkSession, args: Namespace) -> None:
    """Upsert a folder of CSV files into the member table, unless it was applied before."""
    members = csv_loads.load_increment(
        _get_member_table(spark, args), args.folder, args.step, by_header=args.by_header
    )
    print(f"incremented: {members.count()} rows")


def validated_increment(spark: SparkSession, args: Namespace) -> None:
    """Like increment, but damaged and superseded lines go to <table>_quarantine."""
    table = _get_member_table(spark, args)
    aux_table = partial(_get_auxiliary_table, spark, args, AppendTable)
    lines = read_numbered_lines(spark, args.folder)
    step = args.step or csv_loads.delivery_step(lines)
    outcomes = csv_loads.load_validated(
        table,
        lines,
        step,
        ledger=aux_table("ledger"),
        quarantine=aux_table("quarantine"),
        by_header=args.by_header,
    )
    outcomes.groupBy("outcome").count().orderBy("outcome").show()
    print(f"incremented: {table.read().count()} rows")


def drifting_increment(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV files in order by their headers, adding unknown columns to a member table with unique ids."""
    table = _get_member_table(spark, args)
    quarantine = _get_auxiliary_table(spark, args, AppendTable, "lines_without_id")
    drift_report = _get_auxiliary_table(spark, args, SnapshotTable, "header_deviations")
    drift_report.load(drifting_loads.load_with_drift(table, args.folder, quarantine))
    drift_report.read().orderBy("file_name").show(truncate=False)
    print(f"incremented: {table.read().count()} rows")


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy an all-text member table to <table>_typed, keep rows that lose a value in <table>_lossy, and compare."""
    aux_table = partial(_get_auxiliary_table, spark, args, SnapshotTable)
    migration.migrate(
        _get_member_table(spark, args), aux_table("typed"), aux_table("lossy")
    ).show(truncate=False)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the accounts that a full export lacks from the member table, <table>_history and <table>_increments."""
    aux_table = partial(_get_auxiliary_table, spark, args, SnapshotTable)
    records = erasure.MemberRecords(
        _get_member_table(spark, args),
        *map(aux_table, ("history", "increments", "erased")),
    )
    if not (records.history.exists() and records.members.exists()):
        records.store(
            _read_master(spark, args),
            spark.read.schema(INCREMENT_SCHEMA).parquet(args.increments),
        )
    for table, metrics in records.erase_missing(
        spark.read.schema(MEMBER_SCHEMA).parquet(args.export)
    ).items():
        print(
            f"{table}: {metrics['rows_removed']} rows removed, {metrics['referrals_cleared']} referrals cleared"
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Create the member table, upsert one increment, and count the rows after each."""
    counts = csv_loads.run_load(
        _get_member_table(spark, args),
        args.initial,
        args.increment,
        by_header=args.by_header,
    )
    for stage, row_count in counts.items():
        print(f"{stage}: {row_count} rows")


def apply_batches(spark: SparkSession, args: Namespace) -> None:
    """Apply the batches in a Parquet folder that the member table lacks, and print the load log."""
    table = _get_member_table(spark, args)
    batch_loads.store_master(table, _read_master(spark, args))
    quarantine = _get_auxiliary_table(
        spark, args, PartitionedTable, "without_id", partition_column="batch_no"
    )
    batch_loads.apply_batch_by_batch(
        table, spark.read.schema(INCREMENT_SCHEMA).parquet(args.increments), quarantine
    )
    batch_loads.read_load_log(table).orderBy("batch_no").show(len(table.steps()))


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Withdraw the newest step, by the name that history gives it, from the member table."""
    table = _get_member_table(spark, args)
    was_applied = args.step in table.steps()
    table.withdraw(args.step)
    print(f"{'withdrawn' if was_applied else 'not applied'}: {args.step}")


def history(spark: SparkSession, args: Namespace) -> None:
    """List the steps applied to the member table, and the folders that it no longer needs."""
    table = _get_member_table(spark, args)
    for step in table.steps():
        print(f"applied: {step}")
    for folder in table.unused_folders():
        print(f"unused: {folder}")


def stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV files that arrive in a folder to <table>_ingested, quarantining malformed lines."""
    lines = stream_lines(spark, args.folder, args.files_per_batch)
    aux_table = partial(_get_auxiliary_table, spark, args, AppendTable)
    run = StreamRun(args.checkpoint, args.interval)
    tables = aux_table("ingested"), aux_table("malformed")
    ingest.ingest_csv_lines(
        lines, *tables, run, by_header=args.by_header
    ).awaitTermination()


def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Keep the report in <table>_report current while Parquet files of members arrive in a folder."""
    members = stream_folder(spark, args.folder, MEMBER_SCHEMA, args.files_per_batch)
    aux_table = partial(_get_auxiliary_table, spark, args)
    run = StreamRun(args.checkpoint, args.interval)
    aggregates = aux_table(SnapshotTable, "report_tallies")
    referrers = aux_table(RangeTable, "report_referrers")
    maintain_report(
        members, aggregates, referrers, aux_table(SnapshotTable, "report"), run
    ).awaitTermination()


def stream_increments(spark: SparkSession, args: Namespace) -> None:
    """Keep the member table, or one beside it, current while Parquet files of increments arrive in a folder."""
    stream = stream_folder(
        spark, args.increments, INCREMENT_SCHEMA, args.files_per_batch
    )
    master = _read_master(spark, args)
    run = StreamRun(args.checkpoint, args.interval)
    table_types = SnapshotTable, AppendTable, RangeTable
    snapshot_table, append_table, range_table = (
        partial(_get_auxiliary_table, spark, args, cls) for cls in table_types
    )
    match args.maintain:
        case "members":
            table = _get_streaming_member_table(spark, args)
            if not table.is_partitioned():
                table.load(
                    _get_member_table(spark, args).read() if table.exists() else master
                )
            stream_query = upserts.maintain_members(
                stream,
                table,
                range_table("sent"),
                append_table("streamed_without_id"),
                run,
            )
        case "provider-posts":
            tables = (
                snapshot_table("provider_accounts"),
                range_table("provider_sent"),
                snapshot_table("provider_posts"),
            )
            stream_query = upserts.maintain_provider_posts(stream, master, *tables, run)
        case "daily-signups":
            tables = snapshot_table("daily_signups_known_ids"), snapshot_table(
                "daily_signups"
            )
            stream_query = signups.maintain_daily_signups(stream, master, *tables, run)
        case "network-alerts":
            tables = snapshot_table("network_alerts_known_ids"), snapshot_table(
                "network_alerts"
            )
            stream_query = signups.maintain_network_alerts(stream, master, *tables, run)
        case "referral-matches":
            tables = range_table("seen_signups", key="joined"), range_table(
                "referral_matches"
            )
            stream_query = signups.match_referrals(stream, *tables, run)
        case "archive":
            stream_query = ingest.archive_records(stream, append_table("archive"), run)
    stream_query.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data set, and write its result or show the first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_folder(result, args.output, args.format)
    else:
        result.show(truncate=False)
