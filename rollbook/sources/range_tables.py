"""Range-partitioned tables, where the cost of an update scales with the partitions it affects."""

import bisect
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.schema import MEMBER_KEY
from rollbook.sources.tables import PartitionedTable

RANGE_COLUMN = "key_range"

_LOWEST_KEY = -(2**63)


class RangeTable(PartitionedTable):
    """A table range-partitioned on a non-null integer ``key``. Updates read and rewrite only the affected ranges.

    Every key whose hash is a multiple of ``keys_per_range`` starts a range, so ranges split automatically as the
    table grows. The partition column holds the lower bound of each row's range.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str = MEMBER_KEY,
        keys_per_range: int = 1_000_000,
        **table_options: str | None,
    ):
        super().__init__(spark, name, RANGE_COLUMN, **table_options)
        self.key = key
        self._keys_per_range = keys_per_range

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        super().create(
            StructType([*schema.fields, StructField(RANGE_COLUMN, LongType())])
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema, and reset the history of applied steps."""
        _, bounds = self._locate(df, [_LOWEST_KEY])
        super().load(self._in_ranges(df, bounds).hint("rebalance", RANGE_COLUMN))

    def rows(self) -> DataFrame:
        """Return all rows without the partition column."""
        return self.read().drop(RANGE_COLUMN)

    def rows_near(self, intervals: Iterable[tuple[int, int]]) -> DataFrame:
        """Return the rows of all ranges that overlap any of the given closed key intervals."""
        bounds = self._starts()
        overlaps = (
            bounds[bisect.bisect(bounds, low) - 1 : bisect.bisect(bounds, high)]
            for low, high in intervals
        )
        return self._rows_of(set().union(*overlaps))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``. Avoids a shuffle if ``keys_df`` is small and materialized."""
        matched_ranges, _ = self._locate(keys_df, self._starts())
        return self._rows_of(matched_ranges).join(
            keys_df.select(self.key), self.key, "left_semi"
        )

    def merge(
        self,
        step: str,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``source_df``, replacing rows with matching keys with ``merge_fn(matched_rows, source_df)``.

        Idempotent per step. ``source_df`` is read several times, so it should be materialized.
        """
        if self._has_applied(step):
            return
        affected_ranges, bounds = self._locate(source_df, self._starts())
        target_df = self._rows_of(affected_ranges)
        keys_df = source_df.select(self.key)
        unchanged_df = self._in_ranges(
            target_df.join(keys_df, self.key, "left_anti"), bounds
        )
        changed_df = self._in_ranges(
            merge_fn(target_df.join(keys_df, self.key, "left_semi"), source_df), bounds
        )
        merged_df = unchanged_df.unionByName(changed_df.hint("rebalance", RANGE_COLUMN))
        self.replace_partitions(
            step, merged_df.select(*target_df.columns, RANGE_COLUMN), affected_ranges
        )

    def _starts(self) -> list[int]:
        return sorted({_LOWEST_KEY, *map(int, self.partitions())})

    def _rows_of(self, ranges: Iterable[int]) -> DataFrame:
        return (
            self.read()
            .filter(F.col(RANGE_COLUMN).isin(sorted(ranges)))
            .drop(RANGE_COLUMN)
        )

    def _locate(
        self, df: DataFrame, bounds: Sequence[int]
    ) -> tuple[list[int], list[int]]:
        """Return the existing ranges that cover the keys in ``df``, and all lower bounds after inserting those keys."""
        new_bound = F.when(
            F.xxhash64(self.key) % self._keys_per_range == 0, F.col(self.key)
        )
        ranges, new_bounds = (
            self._in_ranges(df, bounds)
            .agg(*map(F.collect_set, (RANGE_COLUMN, new_bound)))
            .first()
        )
        return ranges, sorted({*bounds, *new_bounds})

    def _in_ranges(self, df: DataFrame, bounds: Sequence[int]) -> DataFrame:
        """Add the partition column using a binary search over the sorted lower bounds."""
        bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast(
            "array<bigint>"
        )

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + step) <= F.col(self.key), index + step
            ).otherwise(index)

        step_sizes = F.lit(
            [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
        )
        return df.withColumn(
            RANGE_COLUMN,
            F.get(bounds_array, F.aggregate(step_sizes, F.lit(0), advance_index)),
        )
