"""Data quality checks and column profiling for member exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.functions.aggregates import total
from rollbook.functions.dates import has_birthday, is_valid_signup_time
from rollbook.functions.emails import corrected_email
from rollbook.functions.ipv4 import is_ipv4
from rollbook.operators.frames import union_all


def _build_validation_rules() -> dict[str, Column]:
    """Map each failure name to the predicate that a valid row must satisfy. A null result counts as a failure."""
    return {
        "missing_id": F.col("member_id").isNotNull(),
        "unusable_email": corrected_email(F.col("email")).isNotNull(),
        "bad_joined": is_valid_signup_time(F.col("joined")),
        "bad_ip": is_ipv4(F.col("ip_address")),
        "bad_posts": F.col("posts") >= 0,
        "no_birthday": has_birthday(),
    }


def count_rule_failures(members: DataFrame) -> DataFrame:
    """Count failing rows per validation rule. The analyses would drop, miscount or fail to join these rows."""
    rules = _build_validation_rules()
    row_failures = members.agg(
        F.count("*").alias("total_rows"),
        *(
            (F.count("*") - F.count_if(predicate)).alias(name)
            for name, predicate in rules.items()
        ),
    )
    # Count each id as a member and as a referrer to check uniqueness and referential integrity without a join.
    id_count = F.count("held")
    reference_count = F.count("named")
    id_occurrences = [
        members.select(F.col("member_id").alias("id"), F.lit(True).alias("held")),
        members.filter(F.col("referred_by") != 0).select(
            F.col("referred_by").alias("id"), F.lit(True).alias("named")
        ),
    ]
    id_failures = (
        union_all(id_occurrences)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.when(id_count > 1, id_count).alias("repeated_id"),
            F.when(id_count == 0, reference_count).alias("unknown_referrer"),
        )
    )
    rule_names = [*rules, "repeated_id", "unknown_referrer"]
    return (
        union_all([row_failures, id_failures])
        .agg(*(total(name).alias(name) for name in ["total_rows", *rule_names]))
        .unpivot("total_rows", rule_names, "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "total_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, unset count (0 or empty), exact distinct count, top frequency and range.

    Columns must be strings or integers; for strings, the range is the minimum and maximum length. All columns
    share a single scan and value-count aggregation.
    """
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("long")
    stack_args = []
    for position, field in enumerate(df.schema):
        value = F.col(field.name)
        text, number = (
            (value, null_number)
            if isinstance(field.dataType, StringType)
            else (null_text, value)
        )
        stack_args += [F.lit(position), text, number.cast("long")]
    num_columns = len(df.columns)
    value_counts = (
        df.select(
            F.stack(F.lit(num_columns), *stack_args).alias("position", "text", "number")
        )
        .groupBy("position", "text", "number")
        .agg(F.count("*").alias("rows"))
        .select(
            "position", F.coalesce("number", F.length("text")).alias("size"), "rows"
        )
    )
    column_positions = df.sparkSession.range(0, num_columns, 1, 1).select(
        F.col("id").cast("int").alias("position")
    )
    size, row_count = F.col("size"), F.col("rows")
    return (
        union_all([value_counts, column_positions])
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            total(F.when(size.isNull(), row_count)).alias("null_rows"),
            total(F.when(size == 0, row_count)).alias("unset_rows"),
            F.count(size).alias("distinct_values"),
            F.max(F.when(size.isNotNull(), row_count).otherwise(0)).alias("top_count"),
            F.min(size).alias("lowest"),
            F.max(size).alias("highest"),
        )
        .drop("position")
    )
