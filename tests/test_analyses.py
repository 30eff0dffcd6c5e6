"""Tests for the analyses on small inputs with hand-computed expected results. All member data is synthetic."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.analyses import (
    birthdays,
    changes,
    emails,
    networks,
    queries,
    referrals,
    signups,
    sql,
)
from rollbook.operators.upsert import apply_patches
from rollbook.sources.datasets import read_export, read_increments, read_master
from tests.awkward_data import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import (
    assert_matches_sql,
    assert_rows,
    edit_distance,
    members,
    collect_rows,
)


def members_with_column(spark, column_name: str, values):
    return members(spark, [{column_name: value} for value in values])


def test_birthday_rankings_keep_ties_and_ignore_unset_dates(spark):
    dates = [
        (23, 3, 1997),
        (23, 3, 1998),
        (24, 3, 1997),
        (24, 5, 1),
        (31, 2, 1990),
        *[(1, 1, 0), (0, 0, 0)] * 3,
    ]
    members_df = members(
        spark,
        [
            {"bday_day": day, "bday_month": month, "bday_year": year}
            for day, month, year in dates
        ],
    )
    assert_rows(birthdays.most_common_birth_days(members_df), [(23, 2), (24, 2)])
    assert_rows(birthdays.least_common_birth_months(members_df), [(2, 1), (5, 1)])


def test_peak_signup_years_keep_ties_and_ignore_invalid_timestamps(spark):
    members_df = members_with_column(
        spark,
        "joined",
        [
            NEW_YEAR_EPOCH - 1,
            NEW_YEAR_EPOCH,
            None,
            None,
            NEW_YEAR_EPOCH * 1_000,
            NEW_YEAR_EPOCH * 1_000,
        ],
    )
    assert_rows(signups.get_peak_signup_years(members_df), [(2019, 1), (2020, 1)])


def test_daily_series_has_no_gaps(spark):
    signup_times = [
        (1, NEW_YEAR_EPOCH),
        (1, NEW_YEAR_EPOCH + 9 * SECONDS_PER_DAY),
        (2, NEW_YEAR_EPOCH + 2 * SECONDS_PER_DAY),
    ]
    growth_df = signups.compute_daily_growth(
        members(
            spark, [{"member_id": key, "joined": time} for key, time in signup_times]
        )
    )
    days = [datetime.date(2020, 1, day) for day in (1, 2, 3)]
    assert_rows(growth_df, zip(days, (1, 0, 1), (1, 1, 2), (1 / 7, 1 / 7, 2 / 7)))


def test_institutional_domains_require_more_than_substring_match(spark):
    domains = [
        "x.example.edu",
        "y.example.edu",
        "x.gov.zz",
        "gov.gmail.example",
        "eduardo.example",
        "X.EXAMPLE.EDU",
    ]
    cleaned_df = emails.clean_emails(
        members_with_column(spark, "email", [f"ann@{domain}" for domain in domains])
    )
    assert_rows(
        emails.count_institutional_emails(cleaned_df),
        [(".edu", 2), (".gov.zz", 1), ("Gmail", 1)],
    )


def test_large_domain_has_strictly_more_than_ten_thousand_rows(spark):
    addresses = (
        ["a@just.example"] * 10_000 + ["a@over.example"] * 10_000 + ["a@b@over.example"]
    )
    cleaned_df = emails.clean_emails(members_with_column(spark, "email", addresses))
    assert_rows(emails.find_large_domains(cleaned_df), [("over.example", 10_001)])


def test_post_totals_do_not_overflow_int32(spark):
    posts = [
        ("gmail", 2**31 - 1),
        ("gmail", 2),
        ("yahoo", -1),
        ("hotmail", None),
        ("other", 9),
    ]
    members_df = members(
        spark,
        [
            {"email": f"ann@{provider}.example", "posts": count}
            for provider, count in posts
        ],
    )
    totals_df = emails.sum_posts_by_major_provider(emails.clean_emails(members_df))
    assert_rows(totals_df, [("Gmail", 2**31 + 1), ("Yahoo", -1), ("Hotmail", None)])


def test_ip_addresses_are_counted_by_octet_prefix(spark):
    members_df = members_with_column(
        spark,
        "ip_address",
        ["192.0.2.1", "192.0.2.9", "192.168.0.1", "224.0.0.1", "unknown", "", None],
    )
    assert_rows(networks.count_class_c_by_first_octet(members_df), [("192.x.x.x", 3)])
    expected_counts = {"192.0.2.x": 2, "192.168.0.x": 1, "224.0.0.x": 1, "unknown.x": 1}
    assert_rows(networks.count_by_network(members_df), expected_counts.items())


def test_referrals_are_grouped_by_name_and_fan_out_on_duplicate_referrers(spark):
    referrers = [
        (0, "zero"),
        (1, "ann"),
        (2, "ann"),
        (3, "bob"),
        (3, "bob"),
        (4, None),
        (5, "no recruits"),
    ]
    rows = [{"member_id": key, "name": name} for key, name in referrers]
    rows += [{"referred_by": key} for key in (1, 1, 2, 3, 4, 0, 999, None)]
    assert_rows(
        referrals.count_referrals_by_name(members(spark, rows)),
        [("ann", 3), ("bob", 2), (None, 1)],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.edu_gov_by_provider,
        queries.posts_by_provider,
        queries.ipv4_class_c_by_octet,
        queries.ipv4_prefix3_frequency,
        queries.referrals_by_name,
    ],
)
def test_ranked_queries_sort_descending(spark, small_dir, query):
    totals = [total for _, total in collect_rows(query(spark, small_dir))]
    assert totals == sorted(totals, reverse=True)


def test_typos_match_nearest_popular_domain_with_ties_broken_by_count(spark):
    rng = random.Random(1)
    counts = Counter({"aab.zz": 500, "abb.zz": 300, "bab.zz": 300, "a🦊b.zz": 40})
    counts.update(
        "".join(rng.choices("abA🦊 ", k=rng.randrange(7))) + ".zz" for _ in range(300)
    )
    counts["x" * 3_000 + ".zz"] = 1
    popular_domains = [
        domain for domain, count in counts.items() if count * 100 >= counts.total()
    ]
    expected = []
    for domain in counts.keys() - popular_domains:
        distance, _, nearest = min(
            (edit_distance(domain, candidate), -counts[candidate], candidate)
            for candidate in popular_domains
        )
        if distance <= 2:
            expected.append((domain, counts[domain], nearest, distance))
    addresses = [*(f"ann@{domain}" for domain in counts.elements()), None, "ann@aab"]
    assert_rows(
        emails.find_domain_typos(
            emails.clean_emails(members_with_column(spark, "email", addresses))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "partitions", [1, 60], ids=["no key is hot", "frequent keys are hot"]
)
@pytest.mark.parametrize(
    "name",
    [
        "ipv4_prefix_rollup",
        "member_deduplicate",
        "shared_email_accounts",
        "signup_bursts_by_network",
        "signup_velocity_by_address",
        "upsert_change_log",
    ],
)
def test_queries_match_sql_with_and_without_hot_keys(
    spark, awkward_dir, configure, name, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir),
        awkward_dir,
        getattr(sql, name.upper()),
    )


@pytest.mark.parametrize("rows_per_stretch", [1, 10**9])
def test_change_log_is_independent_of_chunk_size(
    spark, awkward_dir, configure, rows_per_stretch
):
    configure({"spark.sql.shuffle.partitions": 60})
    master_df = read_master(spark, awkward_dir)
    increments_df = read_increments(spark, awkward_dir)
    change_log_df = changes.build_change_log(
        master_df, increments_df, rows_per_stretch=rows_per_stretch
    )
    assert_matches_sql(change_log_df, awkward_dir, sql.UPSERT_CHANGE_LOG)


@pytest.mark.parametrize("batch_no", [-5, 0, 7])
def test_history_reconstructs_snapshot_as_of_any_batch(spark, awkward_dir, batch_no):
    history_df = changes.build_version_history(
        read_master(spark, awkward_dir), read_increments(spark, awkward_dir)
    )
    snapshot_sql = f"FROM {sql.upserted_master_sql(f'batch_no <= {batch_no}')}"
    assert_matches_sql(
        changes.get_snapshot_as_of(history_df, batch_no), awkward_dir, snapshot_sql
    )


def test_applying_minimal_increment_leaves_no_pending_upserts(spark, awkward_dir):
    master_df = read_master(spark, awkward_dir)
    export_df = read_export(spark, awkward_dir)
    updated_df = apply_patches(
        master_df, changes.compute_minimal_increment(master_df, export_df), "member_id"
    )
    assert_rows(
        changes.compute_minimal_increment(updated_df, export_df)
        .select("change_kind")
        .distinct(),
        [("missing",)],
    )


def test_signup_burst_partitions_stay_bounded_on_large_input(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    key, num_rows = F.col("id"), 600_000
    ip_address = F.concat_ws(".", F.lit(10), key % 40, key % 51, key % 7).alias(
        "ip_address"
    )
    export_df = spark.range(num_rows).select(
        key.alias("member_id"), (F.floor(key / 10) + 1).alias("joined"), ip_address
    )
    bursts = (
        networks.detect_signup_bursts(export_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    signups_per_task = [
        sum(row.signups for row in bursts if row.task == task)
        for task in {row.task for row in bursts}
    ]
    assert [(row.signups in (294, 295), row.addresses) for row in bursts] == [
        (True, 7)
    ] * 40 * 51
    assert sum(signups_per_task) == num_rows
    assert max(signups_per_task) <= 250_000
