"""Referral analyses. A ``referred_by`` of 0 means the member has no referrer.

An argument named ``master`` is a member table with unique, non-null ids; ``members`` may be any export.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.analyses.emails import classify_emails
from rollbook.functions.aggregates import total
from rollbook.functions.dates import is_valid_signup_time
from rollbook.functions.text import null_if_empty
from rollbook.operators.frames import union_all
from rollbook.operators.frequency import count_by, with_count_rank
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize


def count_referrals_by_name(members: DataFrame) -> DataFrame:
    """Count referrals per referrer display name.

    Referrers with the same name are grouped together, unknown referrers are excluded, and a duplicated referrer
    counts once per row. Referrals are aggregated before the join, so a high-volume referrer does not skew it.
    """
    referrer_id = F.col("referred_by")
    referral_counts = count_by(
        members.filter(referrer_id != 0), referrer_id.alias("member_id"), "recruits"
    )
    return (
        join_summary(members, referral_counts, ["member_id"])
        .groupBy(F.col("name").alias("referred_by_name"))
        .agg(F.sum("recruits").alias("no_of_people_referred"))
    )


def rank_referrers(members: DataFrame) -> DataFrame:
    """Rank all referrer ids by distinct members referred, and count how many of those members have posted.

    ``known`` indicates whether the referrer exists in ``members``; ``cumulative_share`` shows referral concentration.
    """
    referrer_id = F.col("referred_by")
    referrals = (
        members.filter((referrer_id != 0) & (referrer_id != F.col("member_id")))
        .groupBy(referrer_id.alias("referrer_id"), "member_id")
        .agg(F.max(F.col("posts") > 0).alias("active"))
    )
    known_ids = members.select(
        F.col("member_id").alias("referrer_id"), F.lit(True).alias("own_row")
    )
    referrers = (
        union_all([referrals, known_ids])
        .groupBy("referrer_id")
        .agg(
            F.count("member_id").alias("referrals"),
            F.count_if("active").alias("active_referrals"),
            (F.count("own_row") > 0).alias("known"),
        )
        .filter(F.col("referrals") > 0)
    )
    return with_count_rank(materialize(referrers), "referrals")


def find_suspicious_referrals(master: DataFrame) -> DataFrame:
    """Find invalid referrals and likely self-referrals through a duplicate account."""
    signup_time = F.col("joined")
    accounts = classify_emails(master).select(
        "member_id",
        "referred_by",
        "mailbox",
        F.when(is_valid_signup_time(signup_time), signup_time).alias("joined"),
        null_if_empty(F.col("ip_address")).alias("ip_address"),
    )
    member = accounts.filter(F.col("referred_by") != 0).alias("member")
    referrer = accounts.alias("referrer")
    is_different_account = F.col("member.member_id") != F.col("member.referred_by")
    checks = {
        "self": ~is_different_account,
        "unknown": F.col("referrer.member_id").isNull(),
        "joined_earlier": F.col("member.joined") < F.col("referrer.joined"),
        "same_ip": is_different_account
        & (F.col("member.ip_address") == F.col("referrer.ip_address")),
        "same_mailbox": is_different_account
        & (F.col("member.mailbox") == F.col("referrer.mailbox")),
    }
    findings = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        member.join(
            referrer, F.col("member.referred_by") == F.col("referrer.member_id"), "left"
        )
        .select("member.member_id", findings.alias("finding"), "member.referred_by")
        .filter(F.col("finding").isNotNull())
    )


def build_provider_matrix(master: DataFrame) -> DataFrame:
    """Aggregate referrals and referred members' posts per provider pair. Unusable emails map to ``Invalid``."""
    accounts = classify_emails(master).fillna({"provider": "Invalid"})
    referrer_id = F.col("referred_by")
    referral_totals = (
        accounts.filter((referrer_id != 0) & (referrer_id != F.col("member_id")))
        .groupBy(
            referrer_id.alias("member_id"), F.col("provider").alias("member_provider")
        )
        .agg(F.count("*").alias("referrals"), F.sum("posts").alias("posts"))
    )
    referrer_provider_total = F.sum("referrals").over(
        Window.partitionBy("referrer_provider")
    )
    return (
        referral_totals.join(
            accounts.select("member_id", F.col("provider").alias("referrer_provider")),
            "member_id",
        )
        .groupBy("referrer_provider", "member_provider")
        .agg(F.sum("referrals").alias("referrals"), total("posts").alias("posts_count"))
        .withColumn("share", F.col("referrals") / referrer_provider_total)
    )
