"""Analyses of email addresses, domains and providers.

Arguments named ``cleaned`` expect the output of :func:`clean_emails`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.aggregates import total
from rollbook.functions.dates import is_valid_signup_time, utc_year
from rollbook.functions.emails import (
    MAJOR_PROVIDERS,
    OTHER_PROVIDER,
    corrected_email,
    domain_provider,
    email_domain,
    normalize_mailbox,
    repair_outcome,
)
from rollbook.operators.frames import with_computed
from rollbook.operators.frequency import count_by, top_with_ties
from rollbook.operators.skew import prefilter_duplicate_keys

# A domain counts as large above this many rows.
LARGE_DOMAIN_ROWS = 10_000


def classify_emails(members: DataFrame) -> DataFrame:
    """Add ``corrected_email``, ``mailbox``, ``tld`` (the full domain) and ``provider``; null for invalid emails."""
    corrected = F.col("corrected_email")
    members = with_computed(members, "corrected_email", corrected_email(F.col("email")))
    members = with_computed(members, "tld", email_domain(corrected))
    return members.withColumns(
        {
            "provider": domain_provider(F.col("tld")),
            "mailbox": normalize_mailbox(corrected),
        }
    )


def clean_emails(members: DataFrame) -> DataFrame:
    """Apply :func:`classify_emails` and keep the rows whose address is valid after correction."""
    return classify_emails(members).filter(F.col("tld").isNotNull())


def count_institutional_emails(
    cleaned: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count rows with an educational or government domain, per provider.

    Domains that only match by substring, such as ``eduardo.example``, map to ``OTHER_PROVIDER`` and are
    excluded.
    """
    domain = F.col("tld")
    is_institutional = (domain.contains("edu") | domain.contains("gov")) & (
        F.col("provider") != OTHER_PROVIDER
    )
    return count_by(
        cleaned.filter(is_institutional), "provider", "edugov_count", weight
    )


def find_large_domains(
    cleaned: DataFrame, weight: str | None = None, *, threshold: int = LARGE_DOMAIN_ROWS
) -> DataFrame:
    """Find domains with more than ``threshold`` rows."""
    return count_by(cleaned, "tld", "tld_count", weight).filter(
        F.col("tld_count") > threshold
    )


def sum_posts_by_major_provider(cleaned: DataFrame) -> DataFrame:
    """Sum posts per major provider. The sum is null if all of a provider's post counts are null."""
    major_provider_rows = cleaned.filter(
        F.col("provider").isin(*MAJOR_PROVIDERS.values())
    )
    return major_provider_rows.groupBy("provider").agg(
        F.sum("posts").alias("posts_count")
    )


def audit_email_cleaning(members: DataFrame) -> DataFrame:
    """Count rows, distinct addresses and posts per email cleaning outcome."""
    return (
        members.groupBy("email")
        .agg(F.count("*").alias("row_count"), F.sum("posts").alias("posts"))
        .groupBy(repair_outcome(F.col("email")).alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("email").alias("distinct_emails"),
            total("posts").alias("posts_count"),
        )
    )


def get_rejected_emails(members: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_emails` drops, with the rejection reason in ``outcome``."""
    email = F.col("email")
    return members.filter(corrected_email(email).isNull()).withColumn(
        "outcome", repair_outcome(email)
    )


def find_shared_mailboxes(cleaned: DataFrame) -> DataFrame:
    """Find mailboxes shared by multiple accounts, with the lowest member id and the number of distinct spellings."""
    accounts = cleaned.filter(F.col("member_id").isNotNull()).select(
        "mailbox", "member_id", "email"
    )
    return (
        prefilter_duplicate_keys(accounts, "mailbox")
        .groupBy("mailbox")
        .agg(
            F.count_distinct("member_id").alias("accounts"),
            F.min("member_id").alias("first_member_id"),
            F.count_distinct("email").alias("spellings"),
        )
        .filter(F.col("accounts") >= 2)
    )


def find_domain_typos(
    cleaned: DataFrame, *, popular_one_in: int = 100, max_distance: int = 2
) -> DataFrame:
    """Suggest a correction for each rare domain within ``max_distance`` edits of a popular domain.

    A popular domain accounts for at least one in ``popular_one_in`` rows. That also caps their number, so they
    are sent to the tasks as one small array. Candidates are ranked by lowest edit distance, then highest row count.
    """
    domain_counts = count_by(cleaned, "tld", "tld_count")
    is_popular = (
        F.col("tld_count") * popular_one_in
        >= domain_counts.agg(F.sum("tld_count")).scalar()
    )
    popular_domains = (
        domain_counts.filter(is_popular)
        .agg(F.collect_list(F.struct("tld", "tld_count")))
        .scalar()
    )

    def score_candidate(candidate: Column) -> Column:
        distance = F.levenshtein(F.col("tld"), candidate["tld"])
        has_similar_length = (
            F.abs(F.length("tld") - F.length(candidate["tld"])) <= max_distance
        )
        return F.when(
            has_similar_length,
            F.struct(
                distance.alias("distance"),
                -candidate["tld_count"],
                candidate["tld"].alias("suggestion"),
            ),
        )

    rare_domains = with_computed(
        domain_counts.filter(~is_popular), "popular", popular_domains
    )
    return (
        with_computed(
            rare_domains,
            "nearest",
            F.array_min(F.transform("popular", score_candidate)),
        )
        .select("tld", "tld_count", "nearest.suggestion", "nearest.distance")
        .filter(F.col("distance") <= max_distance)
    )


def summarize_by_provider_and_year(cleaned: DataFrame) -> DataFrame:
    """Count rows and posts by provider and signup year, with subtotals (null keys) and each row's share of its year."""
    year_total = F.max("row_count").over(Window.partitionBy("signup_year"))
    # Pre-aggregate by provider and year, because the cube expands each input row into four.
    return (
        cleaned.filter(is_valid_signup_time(F.col("joined")))
        .groupBy("provider", utc_year(F.col("joined")).alias("signup_year"))
        .agg(F.count("*").alias("row_count"), F.sum("posts").alias("posts"))
        .cube("provider", "signup_year")
        .agg(F.sum("row_count").alias("row_count"), total("posts").alias("posts_count"))
        .withColumn("share", F.col("row_count") / year_total)
    )


def get_top_posters(cleaned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each provider's ``top_n`` members, including ties, ranked by each member's highest post count."""
    posters = (
        cleaned.filter(F.col("member_id").isNotNull() & (F.col("posts") > 0))
        .groupBy("provider", "member_id")
        .agg(F.max("posts").alias("posts"))
    )
    return top_with_ties(posters, "provider", "posts", top_n)
