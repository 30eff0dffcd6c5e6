"""CSV field parsing, casting and type inference.

Lines are split with column expressions so that the raw text remains available for quarantine, the
field count is known, and files with different headers can be read in the same scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

# Type widening order: each type can represent every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Matches a field and its trailing comma: group 1 if quoted, otherwise group 2.
# Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)",|([^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields. Quoted fields may contain commas and doubled quotes; backslashes are literal."""
    # A line cannot contain a newline, so it is safe to use as a temporary delimiter.
    newline_delimited = F.regexp_replace(
        F.concat(line, F.lit(",")), _FIELD_PATTERN, "$1$2\n"
    )
    unescaped = F.regexp_replace(newline_delimited, r'"(")|\n\z', "$1")
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to a string or integer type, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def narrowest_type(field: Column) -> Column:
    """Return the index in :data:`INFERRED_TYPES` of the narrowest type that fits a non-empty field."""
    return (
        F.when(cast_field(field, IntegerType()).isNotNull(), 0)
        .when(cast_field(field, LongType()).isNotNull(), 1)
        .when(field.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def inferred_type_name(max_type_index: Column) -> Column:
    """Map a column's maximum :func:`narrowest_type` to a type name, defaulting to string if it has no values."""
    return F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), max_type_index), F.lit("string")
    )
