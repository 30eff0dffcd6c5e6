"""Referral chain analyses on ``master``, a member table with unique, non-null ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.chains import (
    find_chain_roots,
    aggregate_descendants,
    find_cycle_nodes,
)
from rollbook.operators.frequency import count_by
from rollbook.operators.skew import join_summary


def _build_referral_edges(master: DataFrame) -> DataFrame:
    """Build a ``node`` to ``parent`` edge for each referred member, with their post count as ``value``."""
    referred_members = master.filter(F.col("referred_by") != 0)
    return referred_members.select("member_id", "referred_by", "posts").toDF(
        "node", "parent", "value"
    )


def _build_valid_parent_edges(master: DataFrame) -> DataFrame:
    """Build referral edges, excluding self-referrals and unknown referrers."""
    known_ids = master.select(F.col("member_id").alias("parent"))
    return (
        _build_referral_edges(master)
        .filter(F.col("node") != F.col("parent"))
        .join(known_ids, "parent", "left_semi")
    )


def find_roots(master: DataFrame) -> DataFrame:
    """Find each member's root referrer (``root_id``) and ``depth``. Both are null if the chain ends in a cycle."""
    member_id = F.col("member_id")
    has_parent = F.col("node").isNotNull()
    return master.join(
        find_chain_roots(_build_valid_parent_edges(master)),
        member_id == F.col("node"),
        "left",
    ).select(
        member_id,
        F.when(has_parent, F.col("root")).otherwise(member_id).alias("root_id"),
        F.when(has_parent, F.col("depth")).otherwise(0).cast("int").alias("depth"),
    )


def aggregate_downlines(master: DataFrame) -> DataFrame:
    """Aggregate member and post counts over each referrer's direct and indirect referrals."""
    return aggregate_descendants(_build_valid_parent_edges(master)).select(
        F.col("node").alias("member_id"),
        F.col("children").alias("direct_referrals"),
        F.col("descendants").alias("downline_members"),
        F.col("value").alias("downline_posts"),
        F.col("levels").cast("int"),
    )


def find_cycles(master: DataFrame) -> DataFrame:
    """Find members in referral cycles, including self-referrals, with each cycle's smallest id and length."""
    cycle_nodes = find_cycle_nodes(_build_referral_edges(master)).toDF(
        "member_id", "cycle_id"
    )
    with_lengths = join_summary(
        cycle_nodes, count_by(cycle_nodes, "cycle_id", "cycle_length"), ["cycle_id"]
    )
    return with_lengths.select(
        "member_id", "cycle_id", F.col("cycle_length").cast("int")
    )
