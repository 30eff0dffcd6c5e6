"""Tests for physical plan properties that determine whether a job scales to very large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.analyses import queries
from rollbook.analyses.changes import compact_increments
from rollbook.analyses.networks import compute_signup_velocity
from rollbook.operators.components import build_star_edges
from rollbook.operators.frequency import count_by, with_count_rank
from rollbook.operators.skew import join_summary, apply_by_key_frequency
from rollbook.operators.upsert import apply_patches, upsert
from rollbook.plans.batch_loads import store_master
from rollbook.plans.queries import report_top_rows
from rollbook.sources.datasets import read_increments, read_master
from rollbook.sources.tables import SnapshotTable
from rollbook.workspace import materialize
from tests.support import physical_plan

ROWS, SPLITS = 60_000, 8


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that it plans for thousands of rows as it would for billions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def even(spark):
    """Return a DataFrame with unique IDs and a value column that is nullable, as in any stored table."""
    return spark.range(0, ROWS, 1, SPLITS).select(
        "id", F.when(F.col("id") % 10 != 1, F.xxhash64("id")).alias("value")
    )


@pytest.fixture
def skewed(even):
    """Return a DataFrame in which a third of the rows share one ID."""
    return even.withColumn("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("query", "columns", "pushed_filter"),
    [
        (
            queries.bday_day_mode,
            {"bday_day", "bday_month", "bday_year"},
            "GreaterThan(bday_year,0)",
        ),
        (queries.posts_by_provider, {"email", "posts"}, ""),
        (queries.signup_year_mode, {"joined"}, ""),
        (queries.ipv4_prefix3_frequency, {"ip_address"}, "IsNotNull(ip_address)"),
        (
            queries.referrals_by_name,
            {"member_id", "name", "referred_by"},
            "Not(EqualTo(referred_by,0))",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, small_dir, query, columns, pushed_filter
):
    plan = physical_plan(query(spark, small_dir), "formatted")
    assert (
        set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )
    assert pushed_filter in plan


def test_email_repair_is_evaluated_once_despite_downstream_filters(spark, small_dir):
    plan = physical_plan(queries.edu_gov_by_provider(spark, small_dir))
    assert sum("regexp_replace" in line for line in plan.splitlines()) == 1


def test_top_rows_avoid_global_sort(spark, small_dir):
    plan = physical_plan(report_top_rows(spark, small_dir))
    assert plan.count("TakeOrderedAndProject") == 6
    assert "rangepartitioning" not in plan


def test_join_summary_uses_skew_join_for_hot_key(as_if_large, skewed):
    assert "skew=true" in final_plan(
        join_summary(skewed, count_by(skewed, "id", "rows"), ["id"])
    )


def test_upsert_without_hot_key_uses_single_join(as_if_large, even):
    assert re.findall(r"Join .*, (\w+)", physical_plan(upsert(even, even, "id"))) == [
        "FullOuter"
    ]


def test_upsert_uses_skew_join_for_hot_key_on_either_side(as_if_large, even, skewed):
    for master_df, increment_df in ((even, skewed), (skewed, even)):
        joins = re.findall(
            r"Join(\S*) .*, (\w+)", final_plan(upsert(master_df, increment_df, "id"))
        )
        assert [
            skew_marker for skew_marker, join_type in joins if join_type == "Inner"
        ] == ["(skew=true)"]


def test_hot_keys_add_no_extra_full_scans(as_if_large, configure, even, skewed):
    """Outside the checked plan, each side is also scanned for its keys and hot-key rows, for three scans in total."""
    configure(
        {
            "spark.sql.shuffle.partitions": 200,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )
    master_df = materialize(even)
    increment_df = materialize(skewed)
    input_dirs = [df.inputFiles()[0].split("/")[-2] for df in (master_df, increment_df)]
    plan = final_plan(upsert(master_df, increment_df, "id"))
    assert [plan.count(input_dir) for input_dir in input_dirs] == [1, 1]
    assert "skew=true" in plan
    doubled_df = apply_by_key_frequency(
        increment_df, "id", ordinary=lambda df: df, hot=lambda df: df.union(df)
    )
    assert physical_plan(doubled_df).count(input_dirs[1]) == 1


@pytest.mark.parametrize(
    "work",
    [
        lambda df: upsert(df.dropDuplicates(["id"]), df, "id"),
        lambda df: upsert(df, df.filter("id <> 0"), "id"),
        lambda df: build_star_edges(df.dropna().toDF("group", "node")),
        lambda df: compute_signup_velocity(
            df.selectExpr(
                "value AS member_id", "string(id) AS ip_address", "1500000000 AS joined"
            )
        ),
        lambda df: with_count_rank(df.withColumn("id", F.least("id", F.lit(1))), "id"),
    ],
    ids=[
        "upsert with a partner",
        "upsert without one",
        "star edges",
        "signup velocity",
        "places",
    ],
)
def test_hot_key_rows_stay_distributed_when_other_side_is_broadcastable(
    as_if_large, configure, skewed, work
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "100k"})
    rows_per_task = Counter(
        row.task
        for row in work(skewed).withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) <= ROWS / SPLITS


def test_upsert_into_bucketed_master_shuffles_only_increment(
    spark, as_if_large, database, small_dir
):
    table = SnapshotTable(spark, "members", database=database)
    store_master(table, read_master(spark, small_dir), buckets=4)
    patches_df = table.aligned(compact_increments(read_increments(spark, small_dir)))
    plan = physical_plan(apply_patches(table.read(), patches_df, "member_id"))
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan.split("Bucketed: true")[0]
