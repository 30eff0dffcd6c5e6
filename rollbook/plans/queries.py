"""Predefined queries that run the batch jobs on a dataset. Each uses a new database in the workspace."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analyses.changes import compact_increments
from rollbook.operators.upsert import apply_patches
from rollbook.plans import (
    batch_loads,
    csv_loads,
    drifting_loads,
    erasure,
    migration,
    report,
    yearly_table,
)
from rollbook.schema import MEMBER_COLUMNS, MEMBER_KEY, MEMBER_TABLE
from rollbook.sources.catalog import new_database
from rollbook.sources.datasets import (
    read_export,
    read_increments,
    read_master,
    read_table,
)
from rollbook.sources.replay import replay_csv_files
from rollbook.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from rollbook.workspace import new_folder, run_concurrently

logger = logging.getLogger(__name__)


def _csv_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return replay_csv_files(read_table(spark, data_dir, name))


def _load_folders(spark: SparkSession, data_dir: str) -> list[str]:
    replay_tasks = [
        partial(_csv_folder, spark, data_dir, name)
        for name in ("initial_lines", "increment_lines")
    ]
    return run_concurrently(spark, replay_tasks)


def _new_member_table(spark: SparkSession, database: str) -> SnapshotTable:
    return SnapshotTable(
        spark, MEMBER_TABLE, database=database, location=new_folder(spark, MEMBER_TABLE)
    )


def member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report on the export's CSV files: print it, save its tables and return all result rows."""
    return report.run_report(
        spark, _csv_folder(spark, data_dir, "export_lines"), new_database(spark)
    )


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the report's six tables and return the row count and total of each stored table."""
    results = report.analyse(read_export(spark, data_dir))
    return report.table_totals(report.publish(spark, results, new_database(spark)))


def report_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rows of the report's six tables, as shown in the printed report."""
    return report.top_rows(report.analyse(read_export(spark, data_dir)))


def report_after_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report on the stored member table after applying all increments."""
    database = new_database(spark)
    table = _new_member_table(spark, database)
    patches = compact_increments(read_increments(spark, data_dir))
    table.load(apply_patches(read_master(spark, data_dir), patches, MEMBER_KEY))
    return report.union_results(
        report.publish(spark, report.analyse(table.read()), database)
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member table after the initial load from CSV files."""
    table = _new_member_table(spark, new_database(spark))
    return csv_loads.load_initial(table, _csv_folder(spark, data_dir, "initial_lines"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member table after upserting a folder of CSV increment files."""
    initial_folder, increment_folder = _load_folders(spark, data_dir)
    table = _new_member_table(spark, new_database(spark))
    csv_loads.load_initial(table, initial_folder)
    return csv_loads.load_increment(table, increment_folder)


def load_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member table's row count after the initial load and after the incremental load."""
    table = _new_member_table(spark, new_database(spark))
    counts = csv_loads.run_load(table, *_load_folders(spark, data_dir))
    count_columns = [
        F.lit(count).cast("long").alias(stage) for stage, count in counts.items()
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(*count_columns)
        .unpivot([], list(counts), "stage", "row_count")
    )


def validated_increment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert a CSV increment, and return the outcome of each line."""
    database = new_database(spark)
    table = _new_member_table(spark, database)
    csv_loads.load_initial(table, _csv_folder(spark, data_dir, "initial_lines"))
    return csv_loads.load_validated(
        table,
        read_table(spark, data_dir, "increment_lines"),
        "increment",
        ledger=AppendTable(spark, "increment_ledger", database=database),
        quarantine=AppendTable(spark, "increment_quarantine", database=database),
    )


def resumable_increment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the increments to the stored master one batch at a time and return the load log."""
    database = new_database(spark)
    table = _new_member_table(spark, database)
    batch_loads.store_master(table, read_master(spark, data_dir))
    quarantine = PartitionedTable(
        spark, "rows_without_id", "batch_no", database=database
    )
    batch_loads.apply_batch_by_batch(
        table, read_increments(spark, data_dir), quarantine
    )
    return batch_loads.read_load_log(table)


def increment_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored master after applying all batches and rolling back the latest one."""
    table = _new_member_table(spark, new_database(spark))
    batch_loads.store_master(table, read_master(spark, data_dir))
    increments = read_increments(spark, data_dir)
    batch_no = F.col("batch_no")
    latest_batch = increments.agg(F.max(batch_no)).first()[0]
    if latest_batch is not None:
        batch_loads.apply_at_once(
            table, increments.filter(batch_no < latest_batch), "earlier-batches"
        )
        batch_loads.apply_at_once(
            table,
            increments.filter(batch_no == latest_batch),
            batch_loads.batch_step(latest_batch),
        )
        batch_loads.rollback_batch(table, latest_batch)
    return table.read()


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increments into a master partitioned by signup year and return per-partition metrics."""
    table = PartitionedTable(
        spark, MEMBER_TABLE, yearly_table.YEAR_COLUMN, database=new_database(spark)
    )
    yearly_table.store_by_year(table, read_master(spark, data_dir))
    return yearly_table.upsert_by_year(
        table, read_increments(spark, data_dir), "all-batches"
    )


def schema_drift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the legacy files, mapping columns by header, and return the member table with ``signature`` added."""
    database = new_database(spark)
    table = _new_member_table(spark, database)
    quarantine = AppendTable(spark, "lines_without_id", database=database)
    deviations = SnapshotTable(spark, "header_deviations", database=database)
    deviations.load(
        drifting_loads.load_with_drift(
            table, _csv_folder(spark, data_dir, "legacy_lines"), quarantine
        )
    )
    logger.info("The files whose headers deviate are listed in %s", deviations.name)
    members = table.read()
    signature = (
        F.col("signature")
        if "signature" in members.columns
        else F.lit(None).cast("string")
    )
    return members.select(*MEMBER_COLUMNS, signature.alias("signature"))


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts that are missing from the export from all stored tables, and return the history table."""
    database = new_database(spark)
    table_names = (MEMBER_TABLE, "member_history", "kept_increments", "erased_ids")
    records = erasure.MemberRecords(
        *(SnapshotTable(spark, name, database=database) for name in table_names)
    )
    records.store(read_master(spark, data_dir), read_increments(spark, data_dir))
    for table_name, metrics in records.erase_missing(
        read_export(spark, data_dir)
    ).items():
        logger.info("Erased from %s: %s", table_name, metrics)
    return records.history.read()


def avro_table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an all-string Avro member table to the declared schema and return the per-column reconciliation."""
    database = new_database(spark)
    source = SnapshotTable(spark, "member_texts", database=database, file_format="avro")
    migration.load_as_text(source, _csv_folder(spark, data_dir, "initial_lines"))
    cast_failures = SnapshotTable(spark, "rows_with_lost_values", database=database)
    return migration.migrate(source, _new_member_table(spark, database), cast_failures)
