"""Erase deleted accounts from the member table and from every table it could be rebuilt from."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.analyses.changes import build_version_history, filter_rows_with_id
from rollbook.schema import MEMBER_COLUMNS, MEMBER_KEY
from rollbook.sources.tables import SnapshotTable
from rollbook.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MemberRecords:
    """The member, history and increment tables, plus the erased ids that must be excluded from all three."""

    members: SnapshotTable
    history: SnapshotTable
    increments: SnapshotTable
    erased: SnapshotTable

    def store(self, master: DataFrame, increments: DataFrame) -> None:
        """Load the three tables from a master with unique ids and its increments, excluding erased members."""
        self.erased.create(master.select(MEMBER_KEY).schema)
        self.increments.load(remove_erased_members(increments, self.erased.read()))
        self.history.load(
            build_version_history(
                remove_erased_members(master, self.erased.read()),
                self.increments.read(),
            )
        )
        self.members.load(
            self.history.read()
            .filter(F.col("to_batch").isNull())
            .select(*MEMBER_COLUMNS)
        )

    def receive(self, increments: DataFrame) -> None:
        """Add increment rows whose ``row_id`` is new. Erased members are excluded even if they are redelivered."""
        existing = self.increments.read()
        self.store(
            self._first_master(),
            existing.unionByName(increments.join(existing, "row_id", "left_anti")),
        )

    def withdraw(self, batch_no: int) -> None:
        """Roll back a batch. The tables are rebuilt from post-erasure data, so erased members are not restored."""
        self.store(
            self._first_master(),
            self.increments.read().filter(F.col("batch_no") != batch_no),
        )

    def erase_missing(self, export: DataFrame) -> dict[str, dict[str, int]]:
        """Erase the ids missing from a full export. Returns ``rows_removed`` and ``referrals_cleared`` per table.

        The ids are persisted first, so a rerun completes an interrupted erasure. Older snapshots written by this run
        are deleted. Snapshots from other runs can no longer be restored, and a warning lists them for manual deletion.
        """
        id_dfs = [
            filter_rows_with_id(table.read()).select(MEMBER_KEY)
            for table in (self.members, self.increments)
        ]
        missing_ids = (
            id_dfs[0]
            .union(id_dfs[1])
            .distinct()
            .join(export.select(MEMBER_KEY).distinct(), MEMBER_KEY, "left_anti")
        )
        self.erased.load(self.erased.read().union(missing_ids).distinct())
        tables = {
            "members": self.members,
            "history": self.history,
            "increments": self.increments,
        }
        erase_tasks = [
            partial(_erase, table, self.erased.read()) for table in tables.values()
        ]
        return dict(zip(tables, run_concurrently(self.erased.spark, erase_tasks)))

    def _first_master(self) -> DataFrame:
        return (
            self.history.read()
            .filter(F.col("from_batch").isNull())
            .select(*MEMBER_COLUMNS)
        )


def remove_erased_members(
    df: DataFrame, erased: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Drop the rows of erased members and set ``referred_by`` to 0 where the referrer was erased."""
    flagged = _flag_erased(
        _flag_erased(df, erased, MEMBER_KEY, "is_erased"),
        erased,
        "referred_by",
        "lost_referrer",
    )
    is_erased = F.col("is_erased")
    is_referrer_erased = F.col("lost_referrer")
    if observation:
        referrals_cleared = F.count_if(is_referrer_erased & ~is_erased).alias(
            "referrals_cleared"
        )
        flagged = flagged.observe(
            observation, F.count_if(is_erased).alias("rows_removed"), referrals_cleared
        )
    referrer = F.when(is_referrer_erased, 0).otherwise(F.col("referred_by"))
    return (
        flagged.filter(~is_erased)
        .withColumn("referred_by", referrer)
        .select(df.columns)
    )


def _flag_erased(
    df: DataFrame, erased: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    erased_ids = erased.select(
        F.col(MEMBER_KEY).alias(join_key), F.lit(True).alias(flag_column)
    )
    return df.join(erased_ids, join_key, "left").fillna({flag_column: False})


def _erase(table: SnapshotTable, erased: DataFrame) -> dict[str, int]:
    observation = Observation()
    table.load(remove_erased_members(table.read(), erased, observation))
    table.discard_older_snapshots()
    for folder in table.unused_folders():
        logger.warning(
            "%s is from another run and may hold erased members. Delete it.", folder
        )
    return observation.get
