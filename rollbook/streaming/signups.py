"""Streaming jobs that monitor signups in member increments.

A signup may arrive weeks late and must still be counted, so none of these jobs uses a watermark.
The ids in ``master`` are written once to the bucketed ``known_ids`` table to avoid shuffling them per micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.analyses.networks import with_network
from rollbook.analyses.signups import filter_valid_signups
from rollbook.functions.dates import SECONDS_PER_DAY, utc_date
from rollbook.operators.skew import join_summary
from rollbook.plans.batch_loads import store_master
from rollbook.schema import MEMBER_KEY
from rollbook.sources.range_tables import RangeTable
from rollbook.sources.tables import SnapshotTable
from rollbook.streaming.distinct import deduplicate_stream, partially_deduplicate
from rollbook.streaming.runner import StreamRun, add_to_totals
from rollbook.workspace import staged


def _filter_new_members(df: DataFrame, known_ids: SnapshotTable) -> DataFrame:
    return known_ids.aligned(df).join(known_ids.read(), MEMBER_KEY, "left_anti")


def maintain_daily_signups(
    increments: DataFrame,
    master: DataFrame,
    known_ids: SnapshotTable,
    totals: SnapshotTable,
    run: StreamRun,
    *,
    late_after: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Maintain daily counts of total and late signups for members who are not in ``master``.

    A signup is a distinct pair of member id and signup time. It is late if none of its rows was received within
    ``late_after`` seconds. Its first occurrence increments the late count and its first on-time occurrence
    decrements it, so the result does not depend on arrival order.
    """
    store_master(known_ids, master.select(MEMBER_KEY))
    totals.create(
        StructType.fromDDL("signup_date date, signups bigint, late_signups bigint")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    deadline = epoch + F.make_dt_interval(secs=F.col("joined") + late_after)
    event_types = F.when(
        F.col("received_at") <= deadline, F.lit(["signup", "punctual"])
    ).otherwise(F.lit(["signup"]))
    events = filter_valid_signups(increments).withColumn("fact", F.explode(event_types))

    def write_batch(batch_df: DataFrame, step: str) -> None:
        signup_count, on_time_count = (
            F.count_if(F.col("fact") == event_type)
            for event_type in ("signup", "punctual")
        )
        deltas = (
            _filter_new_members(batch_df, known_ids)
            .groupBy(utc_date(F.col("joined")).alias("signup_date"))
            .agg(
                signup_count.alias("signups"),
                (signup_count - on_time_count).alias("late_signups"),
            )
        )
        add_to_totals(totals, step, deltas, ["signups", "late_signups"])

    return run.start_stateful(
        deduplicate_stream(events, [MEMBER_KEY, "joined", "fact"]),
        write_batch,
        into=totals,
    )


def maintain_network_alerts(
    increments: DataFrame,
    master: DataFrame,
    known_ids: SnapshotTable,
    alerts: SnapshotTable,
    run: StreamRun,
    *,
    window_seconds: int = 3_600,
    slide_seconds: int = 600,
    min_signups: int = 5,
) -> StreamingQuery:
    """Maintain an alert for each network and sliding window with at least ``min_signups`` new members.

    Counts are kept in the state store. Only new or updated alerts are upserted into the table.
    """
    store_master(known_ids, master.select(MEMBER_KEY))
    alerts.create(
        StructType.fromDDL("octet13 string, window_start bigint, signups bigint")
    )
    alert_keys = ["octet13", "window_start"]
    signups = partially_deduplicate(
        with_network(filter_valid_signups(increments)),
        [MEMBER_KEY, "octet13", "joined"],
        "row_id",
    )
    window = F.window(
        F.timestamp_seconds("joined"),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    alert_updates = (
        _filter_new_members(signups, known_ids)
        .select(
            MEMBER_KEY, "octet13", F.unix_seconds(window["start"]).alias("window_start")
        )
        .dropDuplicates()
        .groupBy(*alert_keys)
        .agg(F.count("*").alias("signups"))
        .filter(F.col("signups") >= min_signups)
    )

    def write_batch(batch_df: DataFrame, step: str) -> None:
        # Counts never decrease, so the maximum is the latest value.
        merged_df = (
            alerts.read()
            .unionByName(batch_df)
            .groupBy(*alert_keys)
            .agg(F.max("signups").alias("signups"))
        )
        alerts.apply(step, merged_df)

    return run.start_stateful(alert_updates, write_batch, into=alerts)


def match_referrals(
    increments: DataFrame,
    signup_table: RangeTable,
    match_table: RangeTable,
    run: StreamRun,
    *,
    max_gap: int = 7 * SECONDS_PER_DAY,
) -> StreamingQuery:
    """Record a match for each member whose referrer joined at most ``max_gap`` seconds before them.

    Either row may arrive first, so distinct signups are stored in ``signup_table`` and new signups are joined to
    them both as referred members and as referrers. A stream-stream join would keep all referrals of a hot referrer
    key in one task's state, whereas a batch join can split them. ``signup_table`` must be keyed on ``joined``,
    because only the time ranges near a micro-batch's signups are read.
    """
    if signup_table.key != "joined":
        raise ValueError(f"{signup_table.name} must be kept in ranges of joined.")
    new_signups = deduplicate_stream(
        filter_valid_signups(increments), [MEMBER_KEY, "joined", "referred_by"]
    )
    signup_table.create(new_signups.schema)
    match_table.create(
        StructType.fromDDL("member_id bigint, referrer_id bigint, gap_seconds bigint")
    )

    def write_batch(batch_df: DataFrame, step: str) -> None:
        if step in signup_table.steps():
            return
        with staged(signup_table.spark, batch_df) as new_df:
            bin_ids = new_df.agg(
                F.collect_set(F.floor(F.col("joined") / max_gap))
            ).first()[0]
            existing_df = signup_table.rows_near(
                ((bin_id - 1) * max_gap, (bin_id + 2) * max_gap) for bin_id in bin_ids
            )
            new_member_matches = _join_referrals_within_gap(
                new_df, existing_df.union(new_df), max_gap
            )
            with staged(
                signup_table.spark,
                new_member_matches.union(
                    _join_referrals_within_gap(existing_df, new_df, max_gap)
                ),
            ) as matches:
                match_table.merge(
                    step,
                    matches,
                    lambda target, source: target.unionByName(source).distinct(),
                )
            signup_table.merge(
                step, new_df, lambda target, source: target.unionByName(source)
            )

    return run.start_stateful(new_signups, write_batch, into=signup_table)


def _join_referrals_within_gap(
    members: DataFrame, referrers: DataFrame, max_gap: int
) -> DataFrame:
    """Join members to referrers who signed up at most ``max_gap`` seconds before them.

    The join key includes a time bin of ``max_gap`` seconds, so rows far apart in time are never compared.
    """
    bin_id = F.floor(F.col("joined") / max_gap)
    referrer_id = F.col("referred_by")
    binned_members = members.filter(
        (referrer_id != 0) & (referrer_id != F.col(MEMBER_KEY))
    ).select(
        MEMBER_KEY, "joined", referrer_id.alias("referrer_id"), bin_id.alias("period")
    )
    binned_referrers = referrers.select(
        F.col(MEMBER_KEY).alias("referrer_id"),
        F.col("joined").alias("referrer_joined"),
        F.explode(F.array(bin_id, bin_id + 1)).alias("period"),
    )
    return (
        join_summary(
            binned_members, binned_referrers.distinct(), ["referrer_id", "period"]
        )
        .select(
            MEMBER_KEY,
            "referrer_id",
            (F.col("joined") - F.col("referrer_joined")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds").between(0, max_gap))
    )
