"""Analyses of member signups over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import is_valid_signup_time, utc_date, utc_year
from rollbook.operators.frequency import count_by, extreme_rows


def filter_valid_signups(members: DataFrame) -> DataFrame:
    """Return rows with a non-null member id and a valid signup timestamp."""
    return members.filter(
        F.col("member_id").isNotNull() & is_valid_signup_time(F.col("joined"))
    )


def get_peak_signup_years(
    members: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Return the year with the most signups, including ties. Null and out-of-range timestamps are excluded."""
    with_year = members.withColumn("year_joined", utc_year(F.col("joined"))).filter(
        F.col("year_joined").isNotNull()
    )
    return extreme_rows(
        count_by(with_year, "year_joined", "year_joined_count", weight_column), F.max
    )


def count_signups_per_day(members: DataFrame) -> DataFrame:
    """Count ``signups`` per ``signup_date``, omitting empty days. Each id counts once, at its earliest valid time."""
    first_signups = (
        filter_valid_signups(members)
        .groupBy("member_id")
        .agg(F.min("joined").alias("joined"))
    )
    return count_by(
        first_signups, utc_date(F.col("joined")).alias("signup_date"), "signups"
    )


def compute_daily_growth(members: DataFrame) -> DataFrame:
    """Return gap-filled daily signup counts with a running total and a seven-day moving average.

    The unpartitioned windows process one row per day, so their size is bounded by the date range, not member count.
    """
    date_window = Window.orderBy("signup_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("signup_date").over(date_window), 1), "signup_date"
    )
    return (
        count_signups_per_day(members)
        .withColumn("dates", F.sequence("signup_date", fill_end_date))
        .select(F.posexplode("dates").alias("days_later", "signup_date"), "signups")
        .select(
            "signup_date",
            F.when(F.col("days_later") == 0, F.col("signups"))
            .otherwise(0)
            .alias("signups"),
        )
        .withColumns(
            {
                "total_members": F.sum("signups").over(date_window),
                "week_average": F.sum("signups").over(date_window.rowsBetween(-6, 0))
                / 7,
            }
        )
    )
