"""Frequency counts, minimum and maximum rows with ties, and ranking."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize


def count_by(
    df: DataFrame, key: Column | str, output_col: str, weight: str | None = None
) -> DataFrame:
    """Count rows per key into ``output_col``. If ``weight`` is given, sum that column instead."""
    count_expr = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(key).agg(count_expr.alias(output_col))


def _amount_desc_order(amounts: DataFrame) -> list[Column]:
    label_col, amount_col = amounts.columns
    return [F.desc_nulls_last(amount_col), F.asc_nulls_last(label_col)]


def sort_by_amount_desc(amounts: DataFrame) -> DataFrame:
    """Sort (label, amount) rows by descending amount. The label breaks ties, so the order is deterministic."""
    return amounts.orderBy(*_amount_desc_order(amounts))


def top_n_rows(amounts: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of :func:`sort_by_amount_desc`, numbered in ``place``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*_amount_desc_order(amounts)))
    return sort_by_amount_desc(amounts).limit(limit).withColumn("place", row_number)


def extreme_rows(amounts: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    """Return all (label, amount) rows whose amount equals the result of ``agg_func``, ``F.max`` or ``F.min``.

    If ``amounts`` is an aggregate, its shuffle is reused by both the scalar subquery and the outer query.
    """
    _, amount_col = amounts.columns
    return amounts.filter(
        F.col(amount_col) == amounts.agg(agg_func(amount_col)).scalar()
    )


def with_count_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Rank all rows by a count column without sorting them in a single task.

    Adds ``place``, 1 plus the number of rows with a greater count, and ``cumulative_share``, the fraction of
    the total contributed by rows with at least this count. Only the distinct counts are sorted and broadcast.
    This is cheap: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    desc_window = Window.orderBy(F.desc(count_col))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_sum = F.sum(F.col(count_col) * F.col("tied"))
    ranks = count_by(df, count_col, "tied").select(
        count_col,
        (F.sum("tied").over(desc_window) - F.col("tied") + 1).alias("place"),
        F.try_divide(
            weighted_sum.over(desc_window), weighted_sum.over(full_window)
        ).alias("cumulative_share"),
    )
    return df.join(F.broadcast(ranks), count_col).select(
        *df.columns, "place", "cumulative_share"
    )


def with_score_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``place`` as in :func:`with_count_rank`, for a high-cardinality score column.

    Distinct scores are range-partitioned and ranked per partition. Only the partition sizes go through a single task.
    """
    by_range = count_by(df, score_col, "tied").repartitionByRange(F.desc(score_col))
    scores = materialize(by_range.withColumn("range", F.spark_partition_id()))
    range_offset = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = count_by(scores, "range", "size", weight="tied").select(
        "range", range_offset.alias("above")
    )
    local_offset = F.sum("tied").over(
        Window.partitionBy("range").orderBy(F.desc(score_col))
    ) - F.col("tied")
    ranks = scores.join(offsets, "range").select(
        score_col, (F.col("above") + local_offset + 1).alias("place")
    )
    return join_summary(df, ranks, [score_col]).select(*df.columns, "place")


def top_with_ties(
    df: DataFrame, group_col: str, amount_col: str, max_rank: int
) -> DataFrame:
    """Return each group's rows whose rank by descending amount, added as ``place``, is at most ``max_rank``.

    Ranks are computed from each group's top distinct amounts, with the limit applied per task before the shuffle.
    This keeps large groups and large ties out of a single task. Rows with a null group or amount are dropped.
    """
    df = df.filter(F.col(group_col).isNotNull() & F.col(amount_col).isNotNull())
    desc_window = Window.partitionBy(group_col).orderBy(F.desc(amount_col))
    ranks = (
        df.groupBy(group_col, amount_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("position", F.row_number().over(desc_window))
        .filter(F.col("position") <= max_rank)
        .select(
            group_col,
            amount_col,
            (F.sum("tied").over(desc_window) - F.col("tied") + 1).alias("place"),
        )
        .filter(F.col("place") <= max_rank)
    )
    ranked = join_summary(df, ranks, [group_col, amount_col])
    return ranked.select(*df.columns, F.col("place").cast("int"))
