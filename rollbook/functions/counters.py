"""Column expressions for post and profile view counters."""

from pyspark.sql import Column

# A counter with this value has overflowed.
SATURATED_COUNTER = 2**31 - 1


def is_valid_count(counter: Column) -> Column:
    """Check that a counter is not negative (the sentinel for "unknown") and has not overflowed."""
    return (counter >= 0) & (counter < SATURATED_COUNTER)
