"""Classify accounts as junk or real, using moderator labels.

Junk accounts sign up in bursts from one network, refer each other, favour disposable email domains and leave their
profiles empty. A logistic regression combines a member's own features with aggregates over their peer groups.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.emails import classify_emails
from rollbook.functions.aggregates import total
from rollbook.functions.counters import is_valid_count
from rollbook.functions.dates import is_valid_signup_time
from rollbook.functions.ipv4 import network_label
from rollbook.models.features import (
    hash_or_null,
    indicator,
    is_held_out,
    linear_predictor,
    log_count,
    profile_features,
)
from rollbook.workspace import materialize, materialize_all

_NON_FEATURE_COLUMNS = ("member_id", "held_out", "junk")


def _peer_group_keys() -> dict[str, Column]:
    """Return the keys of the peer groups in which junk accounts tend to cluster."""
    network = network_label(F.col("ip_address"))
    joined = F.col("joined")
    referrer = F.col("referred_by")
    hour = F.when(is_valid_signup_time(joined), F.floor(joined / 3_600))
    return {
        "domain": hash_or_null(F.col("tld")),
        "network": hash_or_null(network),
        "network_hour": hash_or_null(F.concat(network, hour.cast("string"))),
        "referrer": F.when(referrer != 0, referrer),
    }


def build_account_features(master: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``member_id``, ``held_out``, the nullable ``junk`` label and one column per feature for every member.

    Peer group features use the labels of other members only. A member's own label and held-out labels are excluded.
    """
    views = F.col("members_profile_views")
    member_features = profile_features() | {
        "log_views": F.coalesce(
            log_count(F.when(is_valid_count(views), views)), F.lit(0.0)
        ),
        "email_unusable": indicator(F.col("tld").isNull()),
    }
    group_keys = _peer_group_keys()
    train_label = F.when(~F.col("held_out"), F.col("junk"))
    accounts = materialize(
        classify_emails(master.join(labels, "member_id", "left"))
        .withColumns({"held_out": is_held_out(), **member_features, **group_keys})
        .select(*_NON_FEATURE_COLUMNS, *member_features, *group_keys)
    )
    counts = (
        F.count("*").alias("size"),
        total(train_label).alias("junk"),
        total(1 - train_label).alias("real"),
    )
    # Drop singleton groups: they carry no signal and make up most of the groups.
    summaries = materialize_all(
        [
            accounts.groupBy(key).agg(*counts).filter(F.col("size") > 1)
            for key in group_keys
        ]
    )
    enriched, peer_features = accounts, {}
    for key, summary in zip(group_keys, summaries):
        size_col = f"{key}_size"
        junk_col = f"{key}_junk"
        real_col = f"{key}_real"
        # Null join keys would skew into one task. Replace them with a per-member hash, which also matches nothing.
        enriched = enriched.withColumn(key, F.coalesce(key, F.xxhash64("member_id")))
        enriched = enriched.join(
            summary.toDF(key, size_col, junk_col, real_col), key, "left"
        )
        peer_features[f"log_{size_col}"] = F.col(size_col)
        peer_features[f"log_{junk_col}_odds"] = (
            F.col(junk_col) - indicator(train_label == 1) + 1
        ) / (F.col(real_col) - indicator(train_label == 0) + 1)
    log_peer_features = [
        F.coalesce(F.log(value), F.lit(0.0)).alias(name)
        for name, value in peer_features.items()
    ]
    return materialize(
        enriched.select(*_NON_FEATURE_COLUMNS, *member_features, *log_peer_features)
    )


def _get_feature_columns(accounts: DataFrame) -> list[Column]:
    return [
        F.col(name) for name in accounts.columns if name not in _NON_FEATURE_COLUMNS
    ]


def score_accounts(accounts: DataFrame, model_path: str) -> DataFrame:
    """Replace the features from :func:`build_account_features` with a saved model's ``junk_score`` in [0, 1]."""
    log_odds = linear_predictor(
        LogisticRegressionModel.load(model_path), _get_feature_columns(accounts)
    )
    return accounts.select(
        *_NON_FEATURE_COLUMNS, (1 / (1 + F.exp(-log_odds))).alias("junk_score")
    )


def train_and_score(accounts: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled accounts that are not held out, save the model to a new directory, and score with that copy.

    If there is no training data, no model is saved and every score defaults to 0.5.
    """
    training = accounts.filter(~F.col("held_out") & F.col("junk").isNotNull())
    if training.isEmpty():
        return accounts.select(*_NON_FEATURE_COLUMNS, F.lit(0.5).alias("junk_score"))
    examples = training.select(
        "junk",
        array_to_vector(F.array(*_get_feature_columns(accounts))).alias("features"),
    )
    estimator = LogisticRegression(
        labelCol="junk", family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(examples).save(model_path)
    return score_accounts(accounts, model_path)


def held_out_auc(scored: DataFrame) -> float:
    """Return the area under the ROC curve for the labelled held-out accounts."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="junk_score", labelCol="junk"
    )
    return evaluator.evaluate(
        scored.filter(F.col("held_out") & F.col("junk").isNotNull())
    )
