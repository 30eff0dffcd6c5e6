"""A member table with unique ids, partitioned by signup year. Upserts rewrite only the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.changes import compact_increments
from rollbook.functions.aggregates import total
from rollbook.functions.dates import signup_year
from rollbook.operators.frames import union_all
from rollbook.operators.frequency import count_by
from rollbook.operators.upsert import apply_patches
from rollbook.schema import MEMBER_COLUMNS, MEMBER_KEY
from rollbook.sources.tables import PartitionedTable
from rollbook.workspace import materialize, materialize_and_measure

YEAR_COLUMN = "signup_year"


def _signup_year(joined: Column) -> Column:
    """Return the partition year, one of at most 138 values. Missing or implausible signup times map to year 0."""
    return F.coalesce(signup_year(joined), F.lit(0))


def store_by_year(table: PartitionedTable, master: DataFrame) -> None:
    """Create or replace the table, partitioned by signup year."""
    table.load(master.withColumn(YEAR_COLUMN, _signup_year(F.col("joined"))))


def upsert_by_year(
    table: PartitionedTable, increments: DataFrame, step: str
) -> DataFrame:
    """Upsert increments, rewriting only the partitions in which a member is added, removed or updated.

    Returns each year's ``rows_before``, ``rows_after``, ``posts_after`` and whether it was rewritten (``touched``).
    """
    existing, before = table.read(), F.col("before")
    counts_before = materialize(count_by(existing, YEAR_COLUMN, "rows_before"))
    patched = apply_patches(
        existing.select(*MEMBER_COLUMNS),
        compact_increments(increments),
        MEMBER_KEY,
        only_patched=True,
        before="before",
    )
    changed, years = materialize_and_measure(
        patched.filter(~before.eqNullSafe(F.struct(*MEMBER_COLUMNS))).select(
            *MEMBER_COLUMNS,
            _signup_year(F.col("joined")).alias(YEAR_COLUMN),
            F.when(before.isNotNull(), _signup_year(before["joined"])).alias(
                "old_year"
            ),
        ),
        entered=F.collect_set(YEAR_COLUMN),
        left=F.collect_set("old_year"),
    )
    affected_years = sorted({*years["entered"], *years["left"]})
    is_affected = F.col(YEAR_COLUMN).isin(affected_years)
    unchanged = existing.filter(is_affected).join(changed, MEMBER_KEY, "left_anti")
    table.replace_partitions(
        step, unchanged.unionByName(changed.drop("old_year")), affected_years
    )
    return (
        union_all([counts_before, table.read()])
        .groupBy(YEAR_COLUMN)
        .agg(
            total("rows_before").alias("rows_before"),
            F.count(MEMBER_KEY).alias("rows_after"),
            total("posts").alias("posts_after"),
        )
        .withColumn("touched", is_affected)
    )
