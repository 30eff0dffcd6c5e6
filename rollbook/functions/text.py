"""Column expressions for normalizing free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    trimmed = F.trim(text)
    # translate() is slow, so skip it in the common case where there are no uppercase letters.
    return F.when(
        trimmed.rlike("[A-Z]"), F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    ).otherwise(trimmed)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
