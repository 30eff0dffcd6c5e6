"""Predefined approximate queries on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.analyses.emails import clean_emails
from rollbook.schema import MEMBER_KEY
from rollbook.sketches import distinct_counts, distributions, key_filter
from rollbook.sources.catalog import new_database
from rollbook.sources.datasets import read_export, read_increments, read_master
from rollbook.sources.tables import SnapshotTable


def approx_distinct_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct e-mail and IP addresses per provider."""
    return distinct_counts.distinct_per_provider(
        clean_emails(read_export(spark, data_dir))
    )


def approx_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks that cover at least 0.1% of the members with an IP address."""
    return distributions.find_heavy_hitter_networks(read_export(spark, data_dir))


def approx_posts_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of posts per provider."""
    return distributions.posts_percentiles(clean_emails(read_export(spark, data_dir)))


def approx_members_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct members from one stored sketch per batch."""
    sketch_table = SnapshotTable(spark, "batch_summaries", database=new_database(spark))
    sketch_table.load(
        distinct_counts.build_batch_sketches(read_increments(spark, data_dir))
    )
    return distinct_counts.estimate_distinct_members(sketch_table.read())


def approx_known_member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored Bloom filter of the master's ids to tell which members in the increments are definitely new."""
    filter_table = SnapshotTable(
        spark, "member_id_filter", database=new_database(spark)
    )
    filter_table.load(
        key_filter.build_key_filter(read_master(spark, data_dir), MEMBER_KEY)
    )
    return key_filter.probe_key_filter(
        filter_table.read(), read_increments(spark, data_dir), MEMBER_KEY
    )
