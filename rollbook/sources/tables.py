"""External catalog tables with atomic, idempotent overwrites.

Spark cannot overwrite a table that the same plan reads, and an overwrite that fails halfway loses the
old rows. Each write therefore has three phases: write the new files to a new directory, record that directory
in a journal next to the data, and point the catalog at it. The journal entry is the commit point. Without it
the change has no effect, and with it the catalog is synced the next time the table is used.

Each change is identified by its *step*, such as a batch number. Steps already in the journal are
skipped, which gives a restarted job exactly-once semantics.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.operators.frames import quoted
from rollbook.sources.catalog import CatalogEntry, partition_value, table_definition
from rollbook.sources.filesystem import StoragePath
from rollbook.sources.folders import resolve_format
from rollbook.sources.journal import Change, Journal

MAX_BUCKET_BYTES = 256 << 20

_DATA_PREFIX = "data-"


class StoredTable(ABC):
    """Base class that manages a table's name, location and journal.

    By default the table is created in the current database, under that database's directory, and is stored as
    Avro if available, otherwise as Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        database: str | None = None,
        location: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self._entry = CatalogEntry(
            spark, name, database, location and str(StoragePath(spark, location))
        )
        self.name = self._entry.name
        self._home = StoragePath(spark, self._entry.home)
        self._journal = Journal(self._home / "journal")
        changes = self._journal.changes()
        self._format = resolve_format(
            spark, file_format or (changes[-1].file_format if changes else None)
        )
        self._shown_folder: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._journal.changes())

    def is_partitioned(self) -> bool:
        """Return whether the table is stored as partitions rather than snapshots."""
        return (
            self.exists()
            and "PARTITIONED BY"
            in self._journal.changes()[-1].definition.rpartition(" USING ")[2]
        )

    def steps(self) -> list[str]:
        """Return the steps applied since the last full load, oldest first, excluding any that were rolled back."""
        return [
            change.step for change in self._journal.changes() if change.step is not None
        ]

    def read(self) -> DataFrame:
        """Read the table through the catalog, as of the latest commit."""
        self._update_catalog()
        return self.spark.table(self.name)

    def _has_applied(self, step: str | None) -> bool:
        """Return whether a step is committed. Syncs the catalog first, in case a previous run failed before that."""
        self._update_catalog()
        return step in self.steps()

    def _commit(self, change: Change) -> None:
        self._journal.record(replace(change, file_format=self._format))
        self._update_catalog()

    def _update_catalog(self) -> None:
        if changes := self._journal.changes():
            if self.is_partitioned() != isinstance(self, PartitionedTable):
                raise ValueError(
                    f"{self.name} is kept by another kind of job. Only a full load can take it over."
                )
            self._show(changes)

    @abstractmethod
    def _show(self, changes: list[Change]) -> None:
        """Sync the catalog with the table state produced by these changes."""

    def _new_folder(self) -> str:
        return (
            f"{_DATA_PREFIX}{len(self._journal.changes()):08d}-{uuid.uuid4().hex[:12]}"
        )


class SnapshotTable(StoredTable):
    """A table that is fully overwritten with a new snapshot on each write.

    An instance retains the latest two snapshots it wrote: the previous one is needed by in-flight readers
    and :meth:`withdraw`. Snapshots from earlier runs are not deleted; see :meth:`unused_folders`.
    """

    def __init__(self, spark: SparkSession, name: str, **table_options: str | None):
        super().__init__(spark, name, **table_options)
        self._own_folders: list[StoragePath] = []

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            folder = self._new_folder()
            (self._home / folder).make_folder()
            self._commit(
                Change(
                    "load",
                    folder=folder,
                    definition=table_definition(schema, self._format),
                )
            )

    def load(self, df: DataFrame, *, bucket_by: tuple[int, str] | None = None) -> None:
        """Overwrite the data and schema, and reset the step history. ``bucket_by`` is (bucket count, key column)."""
        self._replace(df, Change("load", bucket_by=bucket_by))

    def apply(
        self, step: str, df: DataFrame, figures: Callable[[], dict[str, Any]] = dict
    ) -> None:
        """Overwrite the table with ``df``, which may read from it, unless the step was already applied.

        ``figures`` is called after the write and returns metrics to store with the step. The bucket count
        is increased when the buckets grow too large.
        """
        if self._has_applied(step):
            return
        bucket_by = self._grown_bucketing()
        if bucket_by != self._bucketing():
            df = df.repartition(*bucket_by)
        self._replace(df, Change("apply", step, bucket_by=bucket_by), figures)

    def withdraw(self, step: str) -> None:
        """Roll back ``step``, which must be the latest one. Does nothing if the step is not applied."""
        if not self._has_applied(step):
            return
        *previous_changes, latest_change = self._journal.changes()
        if latest_change.step != step:
            raise ValueError(
                f"Step {step!r} cannot be withdrawn before {latest_change.step!r}."
            )
        if (
            not previous_changes
            or not (self._home / previous_changes[-1].folder).exists()
        ):
            raise ValueError(
                f"The contents of {self.name} before step {step!r} are not kept."
            )
        self._own_folders.clear()
        self._commit(Change("withdraw", step))

    def figures(self, schema: str) -> DataFrame:
        """Return the stored metrics, with one row per applied step that recorded any."""
        folders = [
            change.folder for change in self._journal.changes() if change.figures
        ]
        entries = self.spark.read.schema(
            f"folder string, figures struct<{schema}>"
        ).json(str(self._journal.folder))
        return entries.filter(F.col("folder").isin(folders)).select("figures.*")

    def buckets(self) -> int:
        """Return the number of buckets, or 1 if the table is not bucketed."""
        bucket_by = self._bucketing()
        return bucket_by[0] if bucket_by else 1

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so a join on the bucket key does not shuffle the table."""
        bucket_by = self._bucketing()
        return df.repartition(*bucket_by) if bucket_by else df

    def unused_folders(self) -> list[str]:
        """List old snapshots and uncommitted writes. They can be deleted while no job is writing to the table."""
        changes = self._journal.changes()
        in_use = [
            change.folder
            for change in (changes if self.is_partitioned() else changes[-2:])
        ]
        names = self._home.child_names() if self._home.exists() else []
        return sorted(
            str(self._home / name)
            for name in names
            if name.startswith(_DATA_PREFIX) and name not in in_use
        )

    def discard_older_snapshots(self) -> None:
        """Delete all snapshots written by this instance except the current one."""
        while len(self._own_folders) > 1:
            self._own_folders.pop(0).remove()

    def _grown_bucketing(self) -> tuple[int, str] | None:
        if not (bucket_by := self._bucketing()):
            return None
        needed = (
            self._home / self._journal.changes()[-1].folder
        ).size() // MAX_BUCKET_BYTES
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return (
            (min(2 * needed, max_buckets), bucket_by[1])
            if bucket_by[0] < min(needed, max_buckets)
            else bucket_by
        )

    def _bucketing(self) -> tuple[int, str] | None:
        changes = self._journal.changes()
        return changes[-1].bucket_by if changes else None

    def _replace(
        self,
        df: DataFrame,
        change: Change,
        figures: Callable[[], dict[str, Any]] = dict,
    ) -> None:
        folder, bucket_clause = self._new_folder(), ""
        writer = df.write.format(self._format).option("path", str(self._home / folder))
        if change.bucket_by:
            num_buckets, bucket_key = change.bucket_by
            bucket_clause = (
                f"CLUSTERED BY ({quoted(bucket_key)}) INTO {num_buckets} BUCKETS"
            )
            # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
            staging_table = f"{quoted(self._entry.database)}.staging_{uuid.uuid4().hex}"
            writer.bucketBy(num_buckets, bucket_key).saveAsTable(staging_table)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save()
        definition = table_definition(df.schema, self._format, bucket_clause)
        self._commit(
            replace(change, folder=folder, definition=definition, figures=figures())
        )
        self._own_folders.append(self._home / folder)
        if len(self._own_folders) > 2:
            self._own_folders.pop(0).remove()

    def _show(self, changes: list[Change]) -> None:
        latest_change = changes[-1]
        if latest_change.folder != self._shown_folder:
            self._entry.declare(
                latest_change.definition, str(self._home / latest_change.folder)
            )
            self._shown_folder = latest_change.folder


class PartitionedTable(StoredTable):
    """A table partitioned by one non-null column that supports overwriting individual partitions.

    Files in other partitions are untouched. Superseded files written by this instance are retained for one more
    commit, for in-flight readers. Files from earlier runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_column: str,
        **table_options: str | None,
    ):
        super().__init__(spark, name, **table_options)
        self.partition_column = partition_column
        self._own_folders: set[str] = set()
        self._retired_folders: set[str] = set()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(
                Change(
                    "load",
                    folder=self._new_folder(),
                    definition=self._definition(schema),
                )
            )
        self._update_catalog()

    def load(self, df: DataFrame) -> None:
        """Overwrite all partitions and the schema, and reset the step history."""
        self._replace(df, Change("load"))

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each partition value, as a string, to its directory."""
        return _current_partitions(self._journal.changes())

    def replace_partitions(
        self, step: str | None, df: DataFrame, values: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, unless ``step`` is set and was already applied.

        Partitions listed in ``values`` that receive no rows are dropped. ``df`` may read from this table.
        """
        if any(
            change.file_format != self._format for change in self._journal.changes()
        ):
            raise ValueError(
                f"The other partitions of {self.name} are not stored as {self._format}."
            )
        if not self._has_applied(step):
            self._replace(
                df, Change("apply", step, partitions=dict.fromkeys(map(str, values)))
            )

    def _definition(self, schema: StructType) -> str:
        return table_definition(
            schema, self._format, f"PARTITIONED BY ({quoted(self.partition_column)})"
        )

    def _replace(self, df: DataFrame, change: Change) -> None:
        column = self.partition_column
        folder = self._new_folder()
        previous_partitions = self.partitions()
        df.write.format(self._format).partitionBy(column).save(str(self._home / folder))
        written_dirs = [
            name
            for name in (self._home / folder).child_names()
            if name.startswith(f"{column}=")
        ]
        partitions = change.partitions | {
            partition_value(name): f"{folder}/{name}" for name in written_dirs
        }
        self._commit(
            replace(
                change,
                folder=folder,
                partitions=partitions,
                definition=self._definition(df.schema),
            )
        )
        for stale_folder in self._retired_folders:
            (self._home / stale_folder).remove()
        self._retired_folders = self._own_folders & {
            previous_partitions.get(value) for value in partitions
        }
        self._own_folders = self._own_folders - self._retired_folders | {
            f"{folder}/{name}" for name in written_dirs
        }

    def _show(self, changes: list[Change]) -> None:
        """Sync the catalog and record the last synced change there, so a restart need not check every partition."""
        *previous_changes, latest_change = changes
        if latest_change.folder == self._shown_folder:
            return
        synced_folder = self._entry.shown_change(latest_change.definition)
        if synced_folder != latest_change.folder:
            if previous_changes and synced_folder == previous_changes[-1].folder:
                registered = _current_partitions(previous_changes)
            else:
                self._entry.declare(latest_change.definition, str(self._home))
                registered = dict.fromkeys(self._entry.partition_values(), "unknown")
            self._redeclare(registered, _current_partitions(changes))
            self._entry.note_shown_change(latest_change.folder)
        self._shown_folder = latest_change.folder

    def _redeclare(self, registered: dict[str, str], target: dict[str, str]) -> None:
        changed = {
            value: str(self._home / folder)
            for value, folder in target.items() - registered.items()
        }
        for value in registered.keys() - target.keys():
            self._entry.drop_partition(self.partition_column, value)
        for value in registered.keys() & changed.keys():
            self._entry.move_partition(self.partition_column, value, changed.pop(value))
        if changed:
            self._entry.add_partitions(self.partition_column, changed)


def _current_partitions(changes: Iterable[Change]) -> dict[str, str]:
    latest_folders = {
        value: folder
        for change in changes
        for value, folder in change.partitions.items()
    }
    return {value: folder for value, folder in latest_folders.items() if folder}


class AppendTable(PartitionedTable):
    """An append-only table that writes one ``load_step`` partition per step."""

    def __init__(self, spark: SparkSession, name: str, **table_options: str | None):
        super().__init__(spark, name, "load_step", **table_options)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        super().create(
            StructType(
                [*schema.fields, StructField(self.partition_column, StringType())]
            )
        )

    def append(self, step: str, df: DataFrame) -> None:
        """Append ``df``, unless the step was already applied."""
        self.replace_partitions(step, df.withColumn(self.partition_column, F.lit(step)))

    def rows(self, step: str | None = None) -> DataFrame:
        """Return the rows appended by ``step``, or by all steps if omitted, without the partition column."""
        df = (
            self.read()
            if step is None
            else self.read().filter(F.col(self.partition_column) == step)
        )
        return df.drop(self.partition_column)
