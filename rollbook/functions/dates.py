"""Signup time and birthday expressions. Dates are in UTC, regardless of the session or system time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EARLIEST_BIRTH_YEAR = 1900

# Epoch seconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def is_valid_signup_time(seconds: Column) -> Column:
    """Check that a signup time is plausible: not unset (0, -1) and not in milliseconds.

    The valid range spans 49,711 days in 137 years, which bounds the row count of daily and yearly aggregates.
    """
    return (seconds > 0) & (seconds < 2**32)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    return F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE), F.date_from_unix_date(epoch_day)
    )


def utc_year(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC calendar year, or null outside the years 1 to 9999."""
    return F.year(utc_date(seconds))


def signup_year(seconds: Column) -> Column:
    """Return the signup year, or null if the value fails :func:`is_valid_signup_time`."""
    return F.when(is_valid_signup_time(seconds), utc_year(seconds))


def has_birthday() -> Column:
    """Check that each of the three birthday fields is in range. They need not form a valid calendar date."""
    return (
        F.col("bday_day").between(1, 31)
        & F.col("bday_month").between(1, 12)
        & (F.col("bday_year") > 0)
    )


def age_on(as_of_date: Column) -> Column:
    """Return a member's age in whole years, or null unless the birthday is a valid date from 1900 to ``as_of_date``."""
    day = F.col("bday_day")
    month = F.col("bday_month")
    year = F.col("bday_year")
    # Adding days to the first of the month avoids errors on invalid dates: 31 February rolls over into March.
    birth_date = F.when(
        has_birthday() & year.between(EARLIEST_BIRTH_YEAR, F.year(as_of_date)),
        F.date_add(F.make_date(year, month, F.lit(1)), day - 1),
    )
    is_before_birthday = (
        F.month(as_of_date) * 100 + F.dayofmonth(as_of_date) < month * 100 + day
    )
    age = F.year(as_of_date) - year - is_before_birthday.cast("int")
    return F.when((F.month(birth_date) == month) & (birth_date <= as_of_date), age)
