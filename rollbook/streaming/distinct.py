"""Skew-resistant stream deduplication that handles arbitrarily late duplicates.

``dropDuplicates`` alone shuffles every copy of a record to the same task, which causes skew when one record
dominates the stream. Both functions here reduce the number of duplicates first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct record in the micro-batch where it first appears. Requires ``update`` output mode.

    Partial aggregation combines duplicates before the shuffle. The aggregation emits the records in the current
    micro-batch, and a record is new if its first-seen and last-seen batch timestamps are equal. No stateful
    operator may follow.
    """
    return (
        stream_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def partially_deduplicate(
    stream_df: DataFrame, columns: Sequence[str], salt_by: str, n_salts: int = 256
) -> DataFrame:
    """Keep at most ``n_salts`` copies of each distinct record.

    Use this before a ``dropDuplicates`` that is followed by other stateful operators. The salt is derived from
    ``salt_by``, a column that differs between duplicates, and one copy is kept per salt value.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).alias("lane")
    return stream_df.select(*columns, salt).dropDuplicates().drop("lane")
