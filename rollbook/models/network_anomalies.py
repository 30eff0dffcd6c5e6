"""Unsupervised anomaly ranking of IP networks based on their signups.

Real members of a network vary about as much as the overall population, whereas scripted accounts are similar.
For each feature, the number of repeats of a value within a network is compared with the number expected from
its global frequency. The excess is scored as a Poisson log-likelihood ratio, so all features are on the
same scale and can be summed. A large proxy with ordinary users scores near 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.duplicates import deduplicate
from rollbook.analyses.emails import classify_emails
from rollbook.analyses.networks import with_network
from rollbook.functions.dates import is_valid_signup_time
from rollbook.functions.text import folded
from rollbook.models.features import birthday_number, hash_or_null, log_count
from rollbook.operators.frames import union_all
from rollbook.operators.frequency import with_score_rank
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize, materialize_and_measure

_UNKNOWN = -1


def _signup_features() -> dict[str, Column]:
    """Return the integer-encoded features on which signups are compared; null where unknown."""
    joined = F.col("joined")
    return {
        "timing": F.when(is_valid_signup_time(joined), F.floor(joined / 3_600)),
        "domain": hash_or_null(folded(F.col("tld"))),
        "birthday": birthday_number(),
        "activity": F.floor(log_count(F.col("posts"))),
    }


def score_networks(members: DataFrame, *, prior_signups: int = 10) -> DataFrame:
    """Return each /24 network with ``signups``, per-feature scores, their sum ``anomaly_score`` and its rank ``place``.

    Scores are normalised by signup count and smoothed by adding ``prior_signups`` ordinary signups to every network,
    so that a chance match between two members doesn't outrank a burst of hundreds.
    """
    features = _signup_features()
    # Treat missing values as a category of their own, so they also count as repeats.
    values = F.array(
        *(F.coalesce(value, F.lit(_UNKNOWN)) for value in features.values())
    )
    is_first_feature = F.col("aspect") == 0
    counts, metrics = materialize_and_measure(
        with_network(classify_emails(deduplicate(members)))
        .select("octet13", F.posexplode(values).alias("aspect", "value"))
        .groupBy("octet13", "aspect", "value")
        .agg(F.count("*").alias("alike")),
        signups=F.sum(F.when(is_first_feature, F.col("alike"))),
    )
    network_sizes = (
        counts.filter(is_first_feature)
        .groupBy("octet13")
        .agg(F.sum("alike").alias("signups"))
    )
    global_frequencies = counts.groupBy("aspect", "value").agg(
        (F.sum("alike") / F.lit(metrics["signups"])).alias("share")
    )

    repeats = F.col("alike") - 1
    expected = (F.col("signups") - 1) * F.col("share")
    excess = (
        join_summary(
            join_summary(
                counts.filter(repeats > 0), global_frequencies, ["value", "aspect"]
            ),
            network_sizes,
            ["octet13"],
        )
        .filter(repeats > expected)
        .select(
            "octet13",
            "aspect",
            (repeats * F.log(repeats / expected) - repeats + expected).alias("excess"),
        )
    )
    scores = {
        f"{name}_score": F.sum(
            F.when(F.col("aspect") == index, F.col("excess")).otherwise(0.0)
        )
        / (F.max("signups") + prior_signups)
        for index, name in enumerate(features)
    }
    scored = (
        union_all([network_sizes, excess])
        .groupBy("octet13")
        .agg(
            F.max("signups").alias("signups"),
            *(score.alias(name) for name, score in scores.items()),
            sum(scores.values()).alias("anomaly_score"),
        )
    )
    return with_score_rank(materialize(scored), "anomaly_score")
