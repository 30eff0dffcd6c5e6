"""Predefined queries that run the graph analyses on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.graph import influence, linked_accounts, referral_chains
from rollbook.sources.datasets import read_export, read_master


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's root referrer and depth in the referral tree."""
    return referral_chains.find_roots(read_master(spark, data_dir))


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members and posts in each referrer's downline, at any depth."""
    return referral_chains.aggregate_downlines(read_master(spark, data_dir))


def referral_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members that are part of a referral cycle."""
    return referral_chains.find_cycles(read_master(spark, data_dir))


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's PageRank on the referral graph with ten iterations."""
    return influence.compute_influence_scores(read_export(spark, data_dir))


def linked_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by shared mailboxes and IP addresses."""
    return linked_accounts.cluster_linked_accounts(read_export(spark, data_dir))
