"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import null_if_empty

# 2**14 registers: a sketch takes at most 16 KB, and its standard error is 0.8%.
_LOG2_REGISTERS = 14


def _sketch(values: Column | str) -> Column:
    return F.hll_sketch_agg(values, _LOG2_REGISTERS)


def distinct_per_provider(cleaned_emails: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct e-mail and IP counts per provider, from cleaned e-mails."""
    return cleaned_emails.groupBy("provider").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_sketch("corrected_email")).alias("distinct_emails"),
        F.hll_sketch_estimate(_sketch(null_if_empty(F.col("ip_address")))).alias(
            "distinct_ips"
        ),
    )


def build_batch_sketches(increments: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a ``sketch`` of the member ids per batch, to be stored and merged later."""
    return increments.groupBy("batch_no").agg(
        F.count("*").alias("row_count"), _sketch("member_id").alias("sketch")
    )


def estimate_distinct_members(
    sketches: DataFrame, min_batch: int | None = None, max_batch: int | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct members using only the output of :func:`build_batch_sketches`.

    ``min_batch`` and ``max_batch`` set an inclusive batch range. The window runs over only one row per batch.
    """
    if min_batch is not None:
        sketches = sketches.filter(F.col("batch_no") >= min_batch)
    if max_batch is not None:
        sketches = sketches.filter(F.col("batch_no") <= max_batch)
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("batch_no"))
    return sketches.select(
        "batch_no",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("batch_members"),
        F.hll_sketch_estimate(cumulative_sketch).alias("members_so_far"),
    )
