"""Heavy hitters and approximate quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.networks import with_network
from rollbook.operators.frequency import count_by
from rollbook.operators.skew import find_frequent_keys

PERCENTILES = (50, 90, 99)


def find_heavy_hitter_networks(
    members: DataFrame, *, inverse_support: int = 1_000
) -> DataFrame:
    """Return the three-octet networks that cover at least ``1 / inverse_support`` of the rows with an IP address.

    The first pass builds a small table of counters, which prunes nearly all other networks. The second pass
    counts the remaining candidates exactly, so the long tail of networks is never shuffled.
    """
    networks = with_network(members)
    is_candidate, total_rows = find_frequent_keys(
        networks, "octet13", inverse_support
    ) or (F.lit(False), 0)
    counts = count_by(networks.filter(is_candidate), "octet13", "occurrence")
    return counts.filter(F.col("occurrence") * inverse_support >= total_rows)


def posts_percentiles(
    cleaned_emails: DataFrame, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of posts per provider, with a relative rank error of at most ``1 / accuracy``.

    Null and negative post counts are excluded.
    """
    estimates = F.percentile_approx(
        "posts", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        cleaned_emails.filter(F.col("posts") >= 0)
        .groupBy("provider")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percentile}": F.get("estimates", index)
                for index, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("estimates")
    )
