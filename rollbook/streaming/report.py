"""Incremental maintenance of the member report over an append-only export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.operators.frames import union_all
from rollbook.operators.skew import join_summary
from rollbook.plans.report import analyse_aggregates, union_results, aggregate_by_topic
from rollbook.schema import MEMBER_KEY
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import SnapshotTable
from rollbook.streaming.runner import StreamRun, add_to_totals
from rollbook.workspace import staged


def maintain_report(
    members: DataFrame,
    aggregates: SnapshotTable,
    referrers: RangeTable,
    report: SnapshotTable,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally update the nine results in ``report`` from a stream of appended member rows.

    Each micro-batch is added to the stored aggregates, and the results are derived from those, so no row is analysed
    twice. Any member may appear as a referrer later, so ``referrers`` stores name and referral counts for every id.
    Only the ids in the micro-batch are looked up, and only newly matched referrals are added to the aggregates.
    """
    report.create(StructType.fromDDL("section string, label string, amount bigint"))
    referrers.create(_referrer_counts(members).schema)

    def write_batch(batch_df: DataFrame, step: str) -> None:
        with staged(referrers.spark, _referrer_counts(batch_df)) as new_df:
            old_df = referrers.lookup(new_df)
            deltas = [
                _count_referrals_by_name(new_df, recruits=old_df.unionByName(new_df)),
                _count_referrals_by_name(old_df, recruits=new_df),
            ]
            # Update the aggregates first, because they depend on the referrer counts from before the merge.
            add_to_totals(
                aggregates,
                step,
                union_all([*deltas, aggregate_by_topic(batch_df)]),
                ["rows", "posts", "referred"],
            )
            referrers.merge(
                step,
                new_df,
                lambda target, source: _sum_referrer_counts(target.unionByName(source)),
            )
        referral_counts = (
            aggregates.read()
            .filter(F.col("referred").isNotNull())
            .select("name", "referred")
        )
        report.apply(
            step, union_results(analyse_aggregates(aggregates.read(), referral_counts))
        )

    return run.start(members, write_batch)


def _referrer_counts(members: DataFrame) -> DataFrame:
    """Count ``rows`` per id and name, and referrals per id as ``recruits`` in the row with a null name."""
    referrer_id, one = F.col("referred_by"), F.lit(1)
    member_names = members.filter(F.col(MEMBER_KEY).isNotNull()).select(
        MEMBER_KEY, "name", one.alias("rows")
    )
    referrals = members.filter(referrer_id != 0).select(
        referrer_id.alias(MEMBER_KEY), one.alias("recruits")
    )
    return _sum_referrer_counts(union_all([member_names, referrals]))


def _sum_referrer_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(MEMBER_KEY, "name").agg(
        *(F.sum(column).alias(column) for column in ("rows", "recruits"))
    )


def _count_referrals_by_name(name_counts: DataFrame, recruits: DataFrame) -> DataFrame:
    """Join name counts to referral counts on member id and return each ``name`` with the product of the two."""
    referrals_per_id = (
        recruits.dropna(subset="recruits")
        .groupBy(MEMBER_KEY)
        .agg(F.sum("recruits").alias("recruits"))
    )
    joined_df = join_summary(
        name_counts.dropna(subset="rows").drop("recruits"),
        referrals_per_id,
        [MEMBER_KEY],
    )
    return joined_df.select(
        "name", (F.col("rows") * F.col("recruits")).alias("referred")
    )
