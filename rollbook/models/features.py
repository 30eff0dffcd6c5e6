"""Shared feature expressions and the train/holdout split for the member models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dates import SECONDS_PER_DAY, has_birthday, is_valid_signup_time


def is_held_out() -> Column:
    """Return whether a member is in the 20% holdout set, which is scored for evaluation but excluded from training."""
    return F.col("member_id") % 5 == 0


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def log_count(count: Column) -> Column:
    """Return ln(1 + count), or null for a null or negative count."""
    return F.when(count >= 0, F.log1p(count))


def birthday_number() -> Column:
    """Encode a member's birthday as a number like 19901231; null if it is unset."""
    number = (
        F.col("bday_year").cast("long") * 10_000
        + F.col("bday_month") * 100
        + F.col("bday_day")
    )
    return F.when(has_birthday(), number)


def hash_or_null(value: Column) -> Column:
    """Return a null-preserving 64-bit hash, which is cheaper to shuffle and sort than a string.

    Rare collisions only add noise to a model. Do not rely on this where results must be exact.
    """
    return F.when(value.isNotNull(), F.xxhash64(value))


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's linear predictor as a column expression, so scoring avoids building a vector per row."""
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        F.lit(model.intercept),
    )


def profile_features() -> dict[str, Column]:
    """Return non-null numeric features derived from a member's own row, excluding profile views."""
    log_posts = log_count(F.col("posts"))
    joined = F.col("joined")
    name = F.coalesce("name", F.lit(""))
    digit_count = F.length(F.regexp_replace(name, "[^0-9]+", ""))
    return {
        "log_posts": F.coalesce(log_posts, F.lit(0.0)),
        "posts_unknown": indicator(log_posts.isNull()),
        "never_posted": indicator(log_posts == 0),
        "has_birthday": indicator(has_birthday()),
        "has_referrer": indicator(F.col("referred_by") != 0),
        "has_signup_time": indicator(is_valid_signup_time(joined)),
        "signup_years": F.when(
            is_valid_signup_time(joined), joined / (365.25 * SECONDS_PER_DAY)
        ).otherwise(0.0),
        "log_name_length": F.log1p(F.length(name)),
        "log_name_digits": F.log1p(digit_count),
        "many_name_digits": indicator(digit_count > 3),
    }
