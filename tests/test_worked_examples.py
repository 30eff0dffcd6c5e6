"""Test the built-in queries on small inputs with hand-calculated expected results. All member data is synthetic."""

import logging

import pytest

from rollbook.queries import QUERIES
from rollbook.sources.folders import read_folder
from tests.awkward_data import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import SPACED_HEADER, assert_rows, write_data_set

GMAIL, YAHOO = "a@gmail.example", "b@yahoo.example"
INT_MAX = 2**31 - 1


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_data_set(tmp_path, tables))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def make_increment_rows(columns: str, *values: tuple) -> list[dict]:
    """Build increment rows with sequential row IDs. Each tuple starts with batch_no and member_id."""
    return [
        {"row_id": row_id, **row}
        for row_id, row in enumerate(rows(f"batch_no member_id {columns}", *values), 1)
    ]


def test_shared_email_accounts(query):
    variants = [
        (3, GMAIL),
        (3, GMAIL),
        (2, " A@Gmail.example"),
        (5, "a@x@gmail.example"),
        (None, "A@gmail.example"),
    ]
    members = rows(
        "member_id email",
        *variants,
        (6, YAHOO),
        (6, YAHOO.upper()),
        (7, "broken"),
        (8, "broken"),
    )
    assert_rows(query("shared_email_accounts", members=members), [(GMAIL, 3, 2, 3)])


def test_provider_year_totals(query):
    valid_rows = [
        (GMAIL, NEW_YEAR_EPOCH - 1, 1),
        (GMAIL, NEW_YEAR_EPOCH, 2),
        (GMAIL, NEW_YEAR_EPOCH, 2),
        (YAHOO, NEW_YEAR_EPOCH, None),
    ]
    result = query(
        "provider_year_totals",
        members=rows(
            "email joined posts", *valid_rows, (GMAIL, 0, 9), ("x", SECONDS_PER_DAY, 9)
        ),
    )
    by_year = [
        ("Gmail", 2019, 1, 1, 1.0),
        ("Gmail", 2020, 2, 4, 2 / 3),
        ("Yahoo", 2020, 1, 0, 1 / 3),
    ]
    by_provider = [("Gmail", None, 3, 5, 0.75), ("Yahoo", None, 1, 0, 0.25)]
    totals = [(None, 2019, 1, 1, 1.0), (None, 2020, 3, 4, 1.0), (None, None, 4, 5, 1.0)]
    assert_rows(result, by_year + by_provider + totals)


def test_email_repair_audit_and_side_output(spark, query, caplog):
    caplog.set_level(logging.INFO, "rollbook")
    members = rows(
        "email posts",
        (GMAIL, 1),
        (GMAIL, 2),
        ("a@b@c.d", 3),
        ("a.b", 4),
        ("a@b", None),
        (None, 5),
    )
    audit = [
        ("kept", 2, 1, 3),
        ("repaired", 1, 1, 3),
        ("no_at", 1, 1, 4),
        ("no_dot", 1, 1, 0),
        ("missing", 1, 0, 5),
    ]
    assert_rows(query("email_repair_audit", members=members), audit)
    rejected_df = read_folder(spark, caplog.records[-1].args[0])
    assert_rows(
        rejected_df.select("email", "outcome"),
        [("a.b", "no_at"), ("a@b", "no_dot"), (None, "missing")],
    )


def test_ipv4_prefix_rollup(query):
    members = rows(
        "member_id ip_address",
        (1, "10.1.2.3"),
        (2, "10.1.2.3"),
        (1, "10.1.3.3"),
        (None, "10.1.3.4"),
    )
    result = query(
        "ipv4_prefix_rollup",
        members=members + rows("ip_address", ("10.01.2.3",), ("10.1.2.256",)),
    )
    parent_prefixes = [("10.x.x.x", 1, 4, 3, 2), ("10.1.x.x", 2, 4, 3, 2)]
    assert_rows(
        result, [*parent_prefixes, ("10.1.2.x", 3, 2, 1, 2), ("10.1.3.x", 3, 2, 2, 1)]
    )


def test_top_provider_by_network(query):
    gmail_majority = [
        ("10.0.0.1", GMAIL),
        ("10.0.0.2", GMAIL),
        ("10.0.0.3", YAHOO),
        ("10.0.0.4", "broken"),
    ]
    members = rows(
        "ip_address email",
        *gmail_majority,
        ("10.0.1.1", YAHOO),
        ("10.0.1.1", "a@b.c"),
        ("", GMAIL),
    )
    expected = [
        ("10.0.0.x", "Gmail", 2, 3),
        ("10.0.1.x", "Yahoo", 1, 2),
        ("10.0.1.x", "Others", 1, 2),
    ]
    assert_rows(query("top_provider_by_network", members=members), expected)


def test_signup_bursts_by_network(query):
    offsets = [0, 0, 600, 1_200, 1_800, 2_401, 2_402, 2_403, 2_404]
    members = rows(
        "member_id ip_address joined",
        *(
            (n, f"10.0.0.{n % 2}", SECONDS_PER_DAY + offset)
            for n, offset in enumerate(offsets)
        ),
    )
    assert_rows(
        query("signup_bursts_by_network", members=members * 2),
        [("10.0.0.x", SECONDS_PER_DAY, SECONDS_PER_DAY + 1_800, 5, 2)],
    )


def test_signup_velocity_by_address(query):
    signups = [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", SECONDS_PER_DAY + 1),
        (4, "a", SECONDS_PER_DAY + 2),
        (5, "b", SECONDS_PER_DAY),
    ]
    result = query(
        "signup_velocity_by_address",
        members=rows("member_id ip_address joined", *signups * 2),
    )
    expected_metrics = [(0, None), (0, None), (2, SECONDS_PER_DAY), (1, 1), (0, None)]
    assert_rows(
        result, [signup + metrics for signup, metrics in zip(signups, expected_metrics)]
    )


def test_referrer_ranking(query):
    members = rows(
        "member_id referred_by posts",
        (1, 0, 1),
        (2, 1, 0),
        (2, 1, 5),
        (3, 1, 0),
        (4, 2, 1),
        (5, 9, None),
    )
    result = query(
        "referrer_ranking",
        members=members + rows("member_id referred_by", (6, 6), (None, 1)),
    )
    assert_rows(
        result,
        [(1, 2, 1, True, 1, 0.5), (2, 1, 1, True, 2, 1.0), (9, 1, 0, False, 2, 1.0)],
    )


def test_referral_anomalies(query):
    linked_accounts = [
        (1, 0, 100, "a", GMAIL),
        (2, 1, 99, "a", " A@x@gmail.example"),
        (3, 1, 100, "b", YAHOO),
    ]
    master = rows(
        "member_id referred_by joined ip_address email",
        *linked_accounts,
        (4, 4),
        (5, 9),
        (6, 5),
    )
    duplicate_account_anomalies = [
        (2, anomaly, 1) for anomaly in ("joined_earlier", "same_ip", "same_mailbox")
    ]
    result = query("referral_anomalies", existing_members=master)
    assert_rows(
        result, [*duplicate_account_anomalies, (4, "self", 4), (5, "unknown", 9)]
    )


def test_referral_provider_matrix(query):
    referred_members = [
        (2, 1, YAHOO, 2),
        (3, 1, YAHOO, 3),
        (4, 1, None, None),
        (5, 4, GMAIL, 1),
    ]
    master = rows(
        "member_id referred_by email posts",
        (1, 1, GMAIL, 9),
        *referred_members,
        (6, 9, GMAIL, 9),
    )
    expected = [
        ("Gmail", "Yahoo", 2, 5, 2 / 3),
        ("Gmail", "Invalid", 1, 0, 1 / 3),
        ("Invalid", "Gmail", 1, 1, 1.0),
    ]
    assert_rows(query("referral_provider_matrix", existing_members=master), expected)


def test_referral_influence(query):
    members = rows(
        "member_id referred_by", (1, 0), (2, 1), (2, 1), (3, 1), (3, 2), (4, 4), (4, 9)
    )
    member_2_score = 0.15 + 0.85 * 0.075
    expected = [
        (1, 0.15 + 0.85 * (member_2_score + 0.075)),
        (2, member_2_score),
        (3, 0.15),
        (4, 0.15),
    ]
    assert_rows(query("referral_influence", members=members), expected)


def test_member_quality_report(query):
    valid_row = (1, GMAIL, SECONDS_PER_DAY, "10.0.0.1", 0, 1, 1, 1990, 1)
    invalid_row = (2, "a@b", 0, "10.0.0", -1, 1, 13, 1990, 9)
    columns = "member_id email joined ip_address posts bday_day bday_month bday_year referred_by"
    failures = dict.fromkeys(
        [
            "repeated_id",
            "unusable_email",
            "bad_joined",
            "bad_ip",
            "bad_posts",
            "no_birthday",
        ],
        2,
    )
    failures |= {"missing_id": 1, "unknown_referrer": 1}
    result = query(
        "member_quality_report",
        members=rows(columns, valid_row, valid_row, invalid_row, ()),
    )
    assert_rows(result, [(*rule_and_count, 4) for rule_and_count in failures.items()])


def test_member_column_profile(query):
    members = rows(
        "name posts", ("é🦊", 0), ("é🦊", -1), ("", 7), (None, 7), ("É🦊", 7)
    )
    result = query("member_column_profile", members=members).filter(
        "column_name IN ('name', 'posts', 'email')"
    )
    assert_rows(
        result,
        [
            ("name", 1, 1, 3, 2, 0, 2),
            ("posts", 0, 1, 3, 3, -1, 7),
            ("email", 5, 0, 0, 0, None, None),
        ],
    )


def test_member_deduplicate(query):
    versions = [
        (1, 5, 1, "z"),
        (1, 5, 2, "B"),
        (1, 5, 2, "a"),
        (1, 5, 2, "a"),
        (1, None, 9, "z"),
    ]
    members = rows(
        "member_id posts members_profile_views name", *versions, (2,), (None, 9)
    )
    result = query("member_deduplicate", members=members).select(
        "member_id", "posts", "name", "copies", "variants"
    )
    assert_rows(result, [(1, 5, "a", 5, 4), (2, None, None, 1, 1)])


def test_provider_totals_by_batch(query):
    result = query(
        "provider_totals_by_batch",
        existing_members=rows(
            "member_id email posts", (1, GMAIL, 10), (2, GMAIL, None)
        ),
        member_increments=make_increment_rows(
            "email posts",
            (1, 1, YAHOO),
            (2, None, GMAIL, 9),
            (3, 2, "broken"),
            (3, 3, YAHOO, 1),
        ),
    )
    unchanged_totals = [
        (batch, *totals)
        for batch in (1, 2)
        for totals in [("Gmail", 1, 0), ("Yahoo", 1, 10)]
    ]
    assert_rows(result, [*unchanged_totals, (3, "Yahoo", 2, 11)])


def test_upsert_change_log(query):
    result = query(
        "upsert_change_log",
        existing_members=rows("member_id name posts", (1, "ann", 1)),
        member_increments=make_increment_rows(
            "name posts",
            (2, 1, "", 1),
            (1, 1, "ann", 0),
            (1, 2, "bob"),
            (1, None, "eve"),
        ),
    )
    expected = [
        (2, "posts", 1, "1", "0"),
        (1, "posts", 1, "0", "1"),
        (1, "name", 1, "ann", ""),
    ]
    assert_rows(result, [*expected, (3, "name", 2, None, "bob")])


def test_upsert_fanout_check(query):
    def make_lines(*ids: object) -> list[tuple]:
        return [
            ("a.csv", line_no, line)
            for line_no, line in enumerate([SPACED_HEADER, *map("{},x".format, ids)], 1)
        ]

    tables = {
        "initial_lines": make_lines(1, 1, 2, 2),
        "increment_lines": make_lines(1, 1, 1, 2, 3, 3, "", ""),
    }
    assert_rows(query("upsert_fanout_check", **tables), [(1, 2, 3, 6), (3, 0, 2, 2)])


def test_increment_delivery_report(query):
    increments = make_increment_rows(
        "posts", (1, 1, 5), (1, 1, 5), (1, None, 5), (2, 1, 5), (2, 1)
    )
    assert_rows(
        query("increment_delivery_report", member_increments=increments),
        [(1, 3, 1, 0, 1), (2, 2, 0, 1, 1)],
    )


def test_stale_counter_updates_excludes_unknown_and_overflowed_values(query):
    result = query(
        "stale_counter_updates",
        existing_members=rows(
            "member_id posts members_profile_views", (1, 10, 3), (2, 3, INT_MAX)
        ),
        member_increments=make_increment_rows(
            "posts members_profile_views", (1, 1, 4, 4), (1, 2, -1, 7), (2, 2, None, 0)
        ),
    )
    assert_rows(result, [(1, "posts", 1, 10, 4), (3, "members_profile_views", 2, 7, 0)])


def test_signup_cohort_activity_excludes_restored_post_counts(query):
    result = query(
        "signup_cohort_activity",
        existing_members=rows(
            "member_id joined posts", (1, NEW_YEAR_EPOCH, 10), (2, NEW_YEAR_EPOCH, -1)
        ),
        member_increments=make_increment_rows(
            "posts",
            (1, 1, 4),
            (2, 1, 10),
            (3, 1, 12),
            (2, 2, INT_MAX),
            (3, 2, 3),
            (3, 3, 1),
        ),
    )
    assert_rows(result, [(3, 2020, 2, 5), (3, None, 1, 1)])
