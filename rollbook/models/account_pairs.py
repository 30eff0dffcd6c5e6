"""Classify whether two accounts belong to the same person, using moderator reviews as labels.

:mod:`rollbook.models.persons` scores all pairs, so it is limited to exact key matches. Here the candidate pairs are
given, so a logistic regression can also use name edit distance and the time between signups.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import SECONDS_PER_DAY, is_valid_signup_time
from rollbook.models.features import indicator, linear_predictor
from rollbook.models.persons import (
    FIELDS,
    KEYS,
    build_comparison_keys,
    populated_fields_mask,
    with_value_frequencies,
)
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize

_PAIR_KEYS = ["member_id", "other_id"]


def build_pair_features(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``features`` to each (``member_id``, ``other_id``) pair; null if either account is unknown.

    Features are symmetric in the two accounts. Frequencies of shared values are computed over all members.
    """
    joined = F.when(is_valid_signup_time(F.col("joined")), F.col("joined")).alias(
        "joined"
    )
    keys = build_comparison_keys(
        members, F.struct("name", joined, "referred_by").alias("profile")
    )
    paired_ids = pairs.select(
        F.explode(F.array(*_PAIR_KEYS)).alias("member_id"), F.lit(True).alias("named")
    ).distinct()
    # Keep profiles only for accounts that appear in a pair. The rest are needed only for value frequencies.
    keys = materialize(
        keys.join(paired_ids, "member_id", "left").withColumn(
            "profile", F.when(F.col("named"), F.col("profile"))
        )
    )
    accounts = keys.filter("named").select(
        "member_id",
        "profile.*",
        populated_fields_mask(),
        F.array(*KEYS).alias("values"),
    )
    comparisons = pairs.select(*_PAIR_KEYS).distinct()
    for join_key, side in zip(_PAIR_KEYS, ("one", "other")):
        side_accounts = accounts.select(
            F.col("member_id").alias(join_key), F.struct("*").alias(side)
        )
        comparisons = join_summary(comparisons, side_accounts, [join_key])
    left, right = F.col("one"), F.col("other")
    comparisons = materialize(
        comparisons.select(
            *_PAIR_KEYS,
            F.zip_with(
                left["values"], right["values"], lambda a, b: F.when(a == b, a)
            ).alias("equal"),
            left.filled.bitwiseAND(right.filled).alias("comparable"),
            F.array(*_similarity_features(left, right)).alias("closeness"),
        )
    )
    features = F.concat(
        F.array(*_agreement_features(F.col("others"), F.col("comparable"))), "closeness"
    ).alias("features")
    pair_features = comparisons.join(
        _count_accounts_sharing_values(keys, comparisons), _PAIR_KEYS, "left"
    ).select(*_PAIR_KEYS, features)
    return materialize(
        join_summary(
            pairs.drop("features"), pair_features, ["other_id", "member_id"], "left"
        )
    )


def _count_accounts_sharing_values(
    keys: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Count, per pair and key, the ``others`` that share the first account's value; null unless the pair agrees on it."""
    values = comparisons.select(
        *_PAIR_KEYS, F.posexplode("equal").alias("key", "value")
    ).dropna()
    other_counts = (
        F.max(F.when(F.col("key") == key, F.col("others"))) for key in range(len(KEYS))
    )
    shared_values = with_value_frequencies(keys, values).filter(F.col("others") > 0)
    return shared_values.groupBy(*_PAIR_KEYS).agg(
        F.array(*other_counts).alias("others")
    )


def _agreement_features(other_counts: Column, comparable_mask: Column) -> list[Column]:
    """Return an agreement flag and log frequency per key, and a flag per field that is populated in both but disagrees."""
    agreements = [indicator(other_counts[key].isNotNull()) for key in range(len(KEYS))]
    log_frequencies = [
        F.log(F.coalesce(other_counts[key], F.lit(1))) for key in range(len(KEYS))
    ]
    disagreements = [
        indicator(F.bit_get(comparable_mask, F.lit(field)) == 1)
        - agreements[KEYS.index(key_names[0])]
        for field, key_names in enumerate(FIELDS)
    ]
    return [*agreements, *log_frequencies, *disagreements]


def _similarity_features(left: Column, right: Column) -> list[Column]:
    days_apart = F.abs(left.joined - right.joined) / SECONDS_PER_DAY
    return [
        indicator(F.levenshtein(left["name"], right["name"], threshold=1) >= 0),
        *(indicator(days_apart <= limit) for limit in (1, 30, 365)),
        indicator(days_apart.isNull()),
        indicator(
            (left.referred_by == right.member_id)
            | (right.referred_by == left.member_id)
        ),
        indicator((left.referred_by == right.referred_by) & (left.referred_by != 0)),
    ]


def train_and_score(pair_features: DataFrame) -> DataFrame:
    """Replace the ``features`` from :func:`build_pair_features` with a ``match_score`` in [0, 1]; null without features.

    The model is trained on the ``same_person`` labels of pairs that are not ``held_out``. Unlabelled pairs are
    only scored. If there is no training data, scores default to 0.5.
    """
    features = F.col("features")
    training = pair_features.filter(~F.col("held_out")).dropna(
        subset=["features", "same_person"]
    )
    log_odds = F.lit(0.0)
    if not training.isEmpty():
        estimator = LogisticRegression(
            labelCol="same_person",
            family="binomial",
            regParam=0.001,
            maxIter=50,
            tol=1e-4,
        )
        model = estimator.fit(
            training.select("same_person", array_to_vector(features).alias("features"))
        )
        log_odds = linear_predictor(
            model, [features[index] for index in range(model.numFeatures)]
        )
    score = F.when(features.isNotNull(), 1 / (1 + F.exp(-log_odds)))
    return pair_features.withColumn("match_score", score).drop("features")


def held_out_auc(scored: DataFrame) -> float:
    """Return the area under the ROC curve for the labelled held-out pairs."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="match_score", labelCol="same_person"
    )
    return evaluator.evaluate(
        scored.filter("held_out").dropna(subset=["match_score", "same_person"])
    )
