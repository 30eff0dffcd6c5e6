"""Member deduplication and fuzzy duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import has_birthday
from rollbook.functions.text import folded
from rollbook.operators.similarity import pairs_within_one_edit
from rollbook.operators.skew import apply_by_key_frequency
from rollbook.schema import (
    BIRTHDAY_COLUMNS,
    COUNTER_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_KEY,
    MEMBER_VALUES,
)

# Counters only increase, so the row with the highest counters is the latest. The remaining columns break ties.
_DEDUP_ORDER_COLUMNS = (
    *COUNTER_COLUMNS,
    *(name for name in MEMBER_VALUES if name not in COUNTER_COLUMNS),
)


def deduplicate(members: DataFrame) -> DataFrame:
    """Keep one whole row per id, adding the id's row count (``copies``) and distinct row count (``variants``).

    The row with the highest counters is kept, regardless of input order.
    """
    accounts = members.filter(F.col(MEMBER_KEY).isNotNull()).select(*MEMBER_COLUMNS)
    return apply_by_key_frequency(
        accounts,
        MEMBER_KEY,
        ordinary=_deduplicate_by_window,
        hot=_deduplicate_by_aggregation,
    )


def _deduplicate_by_window(accounts: DataFrame) -> DataFrame:
    member_window = Window.partitionBy(MEMBER_KEY).orderBy(*_DEDUP_ORDER_COLUMNS)
    counts = {"copies": F.row_number(), "variants": F.dense_rank()}
    return (
        accounts.withColumns(
            {
                name: count.over(member_window).cast("long")
                for name, count in counts.items()
            }
        )
        .withColumn("is_best", F.lead(MEMBER_KEY).over(member_window).isNull())
        .filter("is_best")
        .drop("is_best")
    )


def _deduplicate_by_aggregation(accounts: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("best")
    return (
        accounts.groupBy(*MEMBER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy(MEMBER_KEY)
        .agg(
            latest_record,
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(MEMBER_KEY, "best.*", "copies", "variants")
    )


def find_similar_names(master: DataFrame) -> DataFrame:
    """Find pairs of accounts with the same birthday and names within an edit distance of one.

    ``master`` must have unique ids. Leading and trailing spaces and ASCII case are ignored.
    """
    candidates = master.filter(has_birthday() & (F.trim("name") != "")).select(
        MEMBER_KEY, *BIRTHDAY_COLUMNS, folded(F.col("name")).alias("name")
    )
    pairs = pairs_within_one_edit(candidates, MEMBER_KEY, "name", BIRTHDAY_COLUMNS)
    return pairs.toDF(MEMBER_KEY, "other_id", "distance")
