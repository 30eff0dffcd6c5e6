"""Predefined queries that run the analyses on a dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.analyses import (
    birthdays,
    changes,
    deliveries,
    duplicates,
    emails,
    networks,
    quality,
    referrals,
    signups,
)
from rollbook.operators.compare import compare_tables
from rollbook.operators.frequency import sort_by_amount_desc
from rollbook.operators.upsert import apply_patches, latest_rows, upsert
from rollbook.schema import DELIVERY_ORDER, MEMBER_KEY
from rollbook.sources.catalog import new_database
from rollbook.sources.csv_lines import data_lines, parse_members
from rollbook.sources.datasets import (
    read_export,
    read_increments,
    read_master,
    read_table,
)
from rollbook.sources.folders import read_folder, write_folder
from rollbook.sources.tables import SnapshotTable
from rollbook.workspace import new_folder

logger = logging.getLogger(__name__)


def _read_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return emails.clean_emails(read_export(spark, data_dir))


def bday_day_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month with the most birthdays, including ties."""
    return birthdays.most_common_birth_days(read_export(spark, data_dir))


def bday_month_antimode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the fewest birthdays, including ties."""
    return birthdays.least_common_birth_months(read_export(spark, data_dir))


def age_at_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of member ages at signup for each signup year."""
    return birthdays.ages_at_signup(read_export(spark, data_dir))


def email_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable email address with its corrected form, domain and provider."""
    return _read_cleaned_export(spark, data_dir).select(
        "email", "posts", "corrected_email", "tld", "provider"
    )


def clean_email_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned email addresses to a folder and read them back."""
    output_dir = new_folder(spark, "addresses")
    write_folder(
        _read_cleaned_export(spark, data_dir).select("corrected_email"), output_dir
    )
    return read_folder(spark, output_dir)


def edu_gov_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with educational or government email addresses per provider."""
    return sort_by_amount_desc(
        emails.count_institutional_emails(_read_cleaned_export(spark, data_dir))
    )


def domains_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email domains with more than 10,000 rows."""
    return sort_by_amount_desc(
        emails.find_large_domains(_read_cleaned_export(spark, data_dir))
    )


def posts_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum posts for each of the three major email providers."""
    return sort_by_amount_desc(
        emails.sum_posts_by_major_provider(_read_cleaned_export(spark, data_dir))
    )


def email_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize email cleaning outcomes, write the rejected rows to a folder and log its path."""
    members = read_export(spark, data_dir)
    rejected_dir = new_folder(spark, "dropped-addresses")
    write_folder(emails.get_rejected_emails(members), rejected_dir)
    logger.info("Rows with unusable addresses are in %s", rejected_dir)
    return emails.audit_email_cleaning(members)


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mailboxes shared by multiple accounts."""
    return emails.find_shared_mailboxes(_read_cleaned_export(spark, data_dir))


def domain_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest popular domain for each rare domain that looks like a typo."""
    return emails.find_domain_typos(_read_cleaned_export(spark, data_dir))


def provider_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member and post counts by provider and signup year, with subtotals."""
    return emails.summarize_by_provider_and_year(_read_cleaned_export(spark, data_dir))


def top_posters_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by post count for each provider, including ties."""
    return emails.get_top_posters(_read_cleaned_export(spark, data_dir))


def signup_year_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the most signups, including ties."""
    return signups.get_peak_signup_years(read_export(spark, data_dir))


def signup_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily signup counts with a running total and a seven-day moving average."""
    return signups.compute_daily_growth(read_export(spark, data_dir))


def ipv4_class_c_by_octet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with class C IP addresses per first octet."""
    return sort_by_amount_desc(
        networks.count_class_c_by_first_octet(read_export(spark, data_dir))
    )


def ipv4_prefix3_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per three-octet (/24) network prefix."""
    return sort_by_amount_desc(networks.count_by_network(read_export(spark, data_dir)))


def ipv4_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct IP addresses and distinct members per /8, /16 and /24 network."""
    return networks.build_network_rollup(read_export(spark, data_dir))


def top_provider_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent email provider in each network, including ties."""
    return networks.get_top_providers_by_network(_read_cleaned_export(spark, data_dir))


def signup_bursts_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more signups from one network with gaps of at most ten minutes."""
    return networks.detect_signup_bursts(read_export(spark, data_dir))


def signup_velocity_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each signup, count signups from the same IP address in the preceding 24 hours."""
    return networks.compute_signup_velocity(read_export(spark, data_dir))


def referrals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals per referrer display name."""
    return sort_by_amount_desc(
        referrals.count_referrals_by_name(read_export(spark, data_dir))
    )


def referrer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all referrer ids by the number of distinct members they referred."""
    return referrals.rank_referrers(read_export(spark, data_dir))


def referral_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid referrals and likely self-referrals."""
    return referrals.find_suspicious_referrals(read_master(spark, data_dir))


def referral_provider_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals between the members of each pair of email providers."""
    return referrals.build_provider_matrix(read_master(spark, data_dir))


def member_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows that fail each data quality rule."""
    return quality.count_rule_failures(read_export(spark, data_dir))


def member_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: null, unset and distinct counts, and value range."""
    return quality.profile_columns(read_export(spark, data_dir))


def table_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row-level differences between the export and the master table."""
    return compare_tables(read_export(spark, data_dir), read_master(spark, data_dir))


def member_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, keeping one intact source row per member."""
    return duplicates.deduplicate(read_export(spark, data_dir))


def similar_name_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with the same birth date and fuzzy-matching names."""
    return duplicates.find_similar_names(read_master(spark, data_dir))


def upsert_outer_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each increment row into the master independently, without deduplicating by key."""
    return upsert(
        read_master(spark, data_dir), read_increments(spark, data_dir), MEMBER_KEY
    )


def upsert_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each member's latest increment row into the master, keeping its delivery metadata columns."""
    latest_increments = latest_rows(
        read_increments(spark, data_dir), MEMBER_KEY, DELIVERY_ORDER
    )
    return apply_patches(
        read_master(spark, data_dir), latest_increments, MEMBER_KEY, keep_extra=True
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level change log with the increment row, member, old value and new value."""
    return changes.build_change_log(
        read_master(spark, data_dir), read_increments(spark, data_dir)
    )


def provider_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member and post totals per email provider after each increment batch."""
    return changes.compute_provider_totals_per_batch(
        read_master(spark, data_dir), read_increments(spark, data_dir)
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member version history (SCD Type 2) to a table and read it back."""
    history = SnapshotTable(spark, "member_history", database=new_database(spark))
    history.load(
        changes.build_version_history(
            read_master(spark, data_dir), read_increments(spark, data_dir)
        )
    )
    return history.read()


def export_to_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal increment that syncs the master table with the export."""
    return changes.compute_minimal_increment(
        read_master(spark, data_dir), read_export(spark, data_dir)
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members and new posts per batch and signup-year cohort."""
    return changes.compute_cohort_activity(
        read_master(spark, data_dir), read_increments(spark, data_dir)
    )


def upsert_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the CSV increment that would cause join fan-out in an unvalidated load."""
    members, increment = (
        parse_members(data_lines(read_table(spark, data_dir, name)))
        for name in ("initial_lines", "increment_lines")
    )
    return deliveries.find_duplicate_increment_ids(members, increment)


def increment_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch that have a null id, have only null values or duplicate an earlier row."""
    return deliveries.count_noop_rows_per_batch(read_increments(spark, data_dir))


def stale_counter_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find increment rows that decrease a member's post or profile view count."""
    return deliveries.find_counter_regressions(
        read_master(spark, data_dir), read_increments(spark, data_dir)
    )
