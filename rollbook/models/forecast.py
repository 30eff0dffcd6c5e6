"""Forecast daily signups as the product of the recent level, a weekday factor and a seasonal factor.

Bursts of junk accounts can unpredictably triple a day's count, so every component uses an interquartile mean.
The full history is used, weighted by recency. After the daily aggregation, the work is bounded by the number of days.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.analyses.signups import count_signups_per_day
from rollbook.workspace import materialize

_DAYS_PER_WEEK = 7
_DAYS_PER_PERIOD = 4 * _DAYS_PER_WEEK
# 52 weeks, so that dates one year apart fall on the same weekday.
_DAYS_PER_YEAR = 13 * _DAYS_PER_PERIOD
_EARLIEST_SIGNUP = datetime.date(1970, 1, 1)
# Percentile weights must be integers. This is the weight before any decay.
_WEIGHT_SCALE = 1 << 20


def _weighted_interquartile_mean(values: Column) -> Column:
    """Return the interquartile mean by ``weight``: robust to outliers and, unlike a median, smooth for small counts."""
    quantiles = F.percentile(
        values, [step / 20 for step in range(5, 16)], F.col("weight")
    )
    return F.aggregate(quantiles, F.lit(0.0), lambda acc, value: acc + value) / 11


def forecast_signups(
    members: DataFrame,
    start_date: datetime.date,
    horizon_days: int = _DAYS_PER_PERIOD,
    *,
    half_life_years: float = 3.0
) -> DataFrame:
    """Return ``forecast`` and ``actual`` signups for ``horizon_days`` days from ``start_date``.

    The forecast is fitted on all days before ``start_date``, with weights that halve every ``half_life_years``.
    Signups on or after that date do not affect it.
    """
    offset = F.col("offset")
    signups = F.col("signups")
    history_periods = (start_date - _EARLIEST_SIGNUP).days // _DAYS_PER_PERIOD + 1
    calendar = members.sparkSession.range(
        -history_periods * _DAYS_PER_PERIOD, horizon_days, 1, 1
    ).select(
        F.col("id").alias("offset"),
        F.pmod("id", F.lit(_DAYS_PER_WEEK)).alias("weekday"),
        F.date_add(
            F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
        ).alias("signup_date"),
    )
    series = materialize(
        calendar.join(count_signups_per_day(members), "signup_date", "left").fillna(
            {"signups": 0}
        )
    )
    weight = (
        F.floor(
            _WEIGHT_SCALE * F.pow(F.lit(2), offset / (half_life_years * _DAYS_PER_YEAR))
        )
        + 1
    )
    history = series.filter(offset < 0).withColumn("weight", weight)

    weekday_factors = _compute_weekday_factors(history)
    levels = (
        history.join(weekday_factors, "weekday")
        .groupBy(F.floor(offset / _DAYS_PER_PERIOD).alias("period"))
        .agg(
            _weighted_interquartile_mean(F.try_divide(signups, "factor")).alias(
                "level"
            ),
            F.max("weight").alias("weight"),
        )
    )
    return (
        series.filter(offset >= 0)
        .join(weekday_factors, "weekday")
        .select(
            "signup_date",
            signups.alias("actual"),
            F.coalesce(
                _forecast_next_level(levels).scalar() * F.col("factor"), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute the typical ratio of each ``weekday``'s signups to the weekly mean."""
    week_mean = F.avg("signups").over(
        Window.partitionBy(F.floor(F.col("offset") / _DAYS_PER_WEEK))
    )
    return (
        history.withColumn("ratio", F.try_divide("signups", week_mean))
        .groupBy("weekday")
        .agg(
            F.coalesce(_weighted_interquartile_mean(F.col("ratio")), F.lit(1.0)).alias(
                "factor"
            )
        )
    )


def _forecast_next_level(levels: DataFrame) -> DataFrame:
    """Scale the last period's level by the seasonal change observed at the same point in previous years."""
    period = F.col("period")
    previous_level = F.lag("level").over(Window.orderBy(period))
    # Add-one smoothing keeps the ratio of two nearly empty periods close to 1. An empty previous period has no signal.
    change = F.when(previous_level > 0, (F.col("level") + 1) / (previous_level + 1))
    seasonal_change = F.when(
        period % (_DAYS_PER_YEAR // _DAYS_PER_PERIOD) == 0, F.col("change")
    )
    last_level = F.max(F.when(period == -1, F.col("level")))
    return levels.withColumn("change", change).agg(
        last_level
        * F.coalesce(_weighted_interquartile_mean(seasonal_change), F.lit(1.0))
    )
