"""Query entry points that run each model on a dataset. Models with a holdout set print their evaluation metrics."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.models import (
    account_pairs,
    forecast,
    junk_accounts,
    network_anomalies,
    persons,
    profile_views,
    segments,
)
from rollbook.sources.datasets import read_export, read_master, read_table
from rollbook.workspace import new_folder

# Start of the export's last four weeks, which are used to backtest the forecast.
FORECAST_START = datetime.date(2023, 12, 4)


def junk_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's probability of being a junk account, using a model that is saved and reloaded."""
    labels = read_table(spark, data_dir, "member_labels")
    accounts = junk_accounts.build_account_features(
        read_master(spark, data_dir), labels
    )
    scored = junk_accounts.train_and_score(accounts, new_folder(spark, "junk-model"))
    print(
        f"Junk accounts: held-out area under the ROC curve {junk_accounts.held_out_auc(scored):.3f}"
    )
    return scored.select("member_id", "held_out", "junk_score")


def profile_views_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's profile views."""
    predictions = profile_views.with_expected_views(read_master(spark, data_dir))
    print(
        f"Profile views: held-out mean absolute log errors {profile_views.compute_holdout_errors(predictions)}"
    )
    return predictions.select("member_id", "held_out", "expected_views")


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to one of five activity segments."""
    master = read_master(spark, data_dir)
    return segments.assign_segments(master, segments.fit_centroids(master))


def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual signups for the export's last four weeks."""
    return forecast.forecast_signups(read_export(spark, data_dir), FORECAST_START)


def network_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IP networks by how much more similar their signups are than expected by chance."""
    return network_anomalies.score_networks(read_export(spark, data_dir))


def same_person_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to persons by matching names, mailboxes, birthdays and IP addresses."""
    return persons.resolve_persons(read_export(spark, data_dir))


def account_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewed pair's probability of being the same person, training on 80% of the reviews."""
    reviews = read_table(spark, data_dir, "pair_reviews").withColumn(
        "held_out", F.col("review_id") % 5 == 0
    )
    scored = account_pairs.train_and_score(
        account_pairs.build_pair_features(read_export(spark, data_dir), reviews)
    )
    print(
        f"Account pairs: held-out area under the ROC curve {account_pairs.held_out_auc(scored):.3f}"
    )
    return scored.select(*reviews.columns, "match_score")
