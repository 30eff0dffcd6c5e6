"""Member birthday and age distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import (
    age_on,
    has_birthday,
    is_valid_signup_time,
    utc_date,
)
from rollbook.operators.frequency import count_by, extreme_rows


def most_common_birth_days(members: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the day of the month with the most birthdays, including ties."""
    return extreme_rows(
        count_by(members.filter(has_birthday()), "bday_day", "count_bday_day", weight),
        F.max,
    )


def least_common_birth_months(
    members: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the month with the fewest birthdays, including ties. Months with no birthdays are excluded."""
    month_counts = count_by(
        members.filter(has_birthday()), "bday_month", "count_bday_month", weight
    )
    return extreme_rows(month_counts, F.min)


def ages_at_signup(members: DataFrame) -> DataFrame:
    """Count rows by signup year and age at signup. The age is null if the birthday is missing or invalid."""
    return (
        members.filter(is_valid_signup_time(F.col("joined")))
        .withColumn("signup_date", utc_date(F.col("joined")))
        .select(
            F.year("signup_date").alias("signup_year"),
            age_on(F.col("signup_date")).alias("age"),
        )
        .groupBy("signup_year", "age")
        .agg(F.count("*").alias("row_count"))
    )
