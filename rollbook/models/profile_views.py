"""Predict each member's profile views, to impute missing values and detect inflated counters."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.counters import SATURATED_COUNTER, is_valid_count
from rollbook.models.features import (
    is_held_out,
    linear_predictor,
    log_count,
    profile_features,
)


def _target() -> Column:
    return log_count(F.col("members_profile_views"))


def with_expected_views(master: DataFrame) -> DataFrame:
    """Add ``held_out`` and ``expected_views``, from a ridge regression of ln(1 + views) on the other columns.

    The normal equation solver needs one pass over the table. Overflowed counters are excluded from training. If there
    is no valid training data, the prediction is 0 views.
    """
    features_by_name = profile_features()
    features = [*features_by_name.values(), F.sqrt(features_by_name["log_posts"])]
    training = master.filter(
        ~is_held_out() & is_valid_count(F.col("members_profile_views"))
    )
    if training.isEmpty():
        prediction = F.lit(0.0)
    else:
        examples = training.select(
            _target().alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        prediction = linear_predictor(
            LinearRegression(solver="normal", regParam=1e-3).fit(examples), features
        )
    clipped_prediction = F.least(
        F.greatest(prediction, F.lit(0.0)), F.lit(math.log1p(SATURATED_COUNTER))
    )
    return master.withColumns(
        {"held_out": is_held_out(), "expected_views": F.expm1(clipped_prediction)}
    )


def compute_holdout_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the held-out mean absolute error of ln(1 + views) for the ``model`` and a ``constant`` baseline.

    The baseline predicts the mean over the members that are not held out.
    """
    training_mean = (
        predictions.filter(~F.col("held_out")).agg(F.avg(_target())).scalar()
    )
    errors = predictions.filter("held_out").select(
        F.abs(_target() - F.log1p("expected_views")).alias("model"),
        F.abs(_target() - training_mean).alias("constant"),
    )
    return (
        errors.agg(*(F.avg(name).alias(name) for name in errors.columns))
        .first()
        .asDict()
    )
