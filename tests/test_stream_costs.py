"""Streaming jobs rewrite only the partitions each micro-batch affects and do not reshuffle the master table.

All member data is synthetic.
"""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.schema import INCREMENT_SCHEMA
from rollbook.sources.datasets import read_master
from rollbook.sources.folders import stream_folder
from rollbook.sources.range_tables import RangeTable
from tests.awkward_data import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import (
    assert_matches_sql,
    physical_plan,
    write_data_set,
    write_parquet,
)
from tests.test_streams import (
    JOBS,
    StreamingAppRun,
    daily_signups,
    member_report,
    member_table,
    provider_posts,
    referral_matches,
)

IDS_PER_BATCH = 30


def make_member(key: int, **values: object) -> dict:
    joined = NEW_YEAR_EPOCH + key * SECONDS_PER_DAY
    return {
        "member_id": key,
        "name": f"m{key % 7}",
        "email": "m@gmail.example",
        "joined": joined,
        **values,
    }


def run_and_verify_batches(spark, base_dir, job, batches: int) -> None:
    """Stream batches of consecutive IDs, half already in the master, and check the result against the reference SQL."""
    keys = range(batches * IDS_PER_BATCH)
    rows = [
        make_member(
            key,
            row_id=key,
            batch_no=key // IDS_PER_BATCH,
            posts=key,
            referred_by=key - 1,
        )
        for key in keys
    ]
    rows = [row | {"received_at": row["joined"] * 10**6} for row in rows]
    tables = {
        "existing_members": [make_member(key) for key in keys[::2]],
        "member_increments": rows,
        "members": rows,
    }
    data_dir = write_data_set(base_dir / "data", tables)
    for offset in keys[::IDS_PER_BATCH]:
        batch_path = base_dir / "arrivals" / f"{offset}.parquet"
        write_parquet(
            batch_path, INCREMENT_SCHEMA, rows[offset : offset + IDS_PER_BATCH]
        )
    stream = stream_folder(
        spark, str(base_dir / "arrivals"), INCREMENT_SCHEMA, files_per_batch=1
    )
    assert_matches_sql(
        job(stream, read_master(spark, data_dir), StreamingAppRun(spark, base_dir)),
        data_dir,
        JOBS[job][1],
    )


@pytest.mark.parametrize(
    "job", [member_table, provider_posts, referral_matches, member_report]
)
def test_unaffected_partitions_are_not_rewritten(
    spark, configure, tmp_path, monkeypatch, job
):
    configure({"spark.sql.shuffle.partitions": 2})
    original_merge = RangeTable.merge
    partition_history = {}

    def merge_spy(table: RangeTable, *args) -> None:
        original_merge(table, *args)
        partition_history.setdefault(table.name, []).append(
            set(table.partitions().values())
        )

    monkeypatch.setattr(RangeTable, "merge", merge_spy)
    run_and_verify_batches(spark, tmp_path, job, batches=10)
    assert partition_history
    for layouts in partition_history.values():
        num_rewritten = sum(len(before - after) for before, after in pairwise(layouts))
        assert len(layouts) == 10 and num_rewritten < sum(map(len, layouts[:-1])) / 4


@pytest.mark.parametrize("job", [provider_posts, daily_signups])
def test_master_is_not_reshuffled(spark, configure, tmp_path, monkeypatch, job):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    original_save, scans = DataFrameWriter.save, []

    def save_spy(writer: DataFrameWriter, *args) -> None:
        scans.extend(
            re.findall(
                r"FileScan \S+ \S+\.(?:ids|accounts)\[.*", physical_plan(writer._df)
            )
        )
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    run_and_verify_batches(spark, tmp_path, job, batches=2)
    # Spark disables a bucketed scan when a shuffle follows it.
    assert len(scans) >= 2 and all("Bucketed: true" in scan for scan in scans)
