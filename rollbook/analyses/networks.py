"""Analyses of signup IP addresses and networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.analyses.signups import filter_valid_signups
from rollbook.functions.aggregates import total
from rollbook.functions.dates import SECONDS_PER_DAY
from rollbook.functions.ipv4 import is_class_c, is_ipv4, leading_octets, network_label
from rollbook.operators.frames import repartition_by_row_count, union_all
from rollbook.operators.frequency import count_by
from rollbook.operators.skew import (
    join_summary,
    apply_by_key_frequency,
    prepare_skew_join,
    prefilter_duplicate_keys,
)


def with_network(members: DataFrame) -> DataFrame:
    """Keep rows with an IP address and add its three-octet network as ``octet13``. Addresses are not validated."""
    address = F.col("ip_address")
    return members.filter(address != "").withColumn("octet13", network_label(address))


def count_class_c_by_first_octet(
    members: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count rows with a class C address by first octet, without normalizing the octet."""
    address = F.col("ip_address")
    label = network_label(address, octets=1).alias("ipclassc")
    return count_by(members.filter(is_class_c(address)), label, "count_octet1", weight)


def count_by_network(members: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per three-octet network."""
    return count_by(with_network(members), "octet13", "occurrence", weight)


def build_network_rollup(members: DataFrame) -> DataFrame:
    """Count rows, distinct addresses and distinct members for every /8, /16 and /24 network.

    Only well-formed addresses are included. Nearly every member has one row, so the distinct member count is
    computed as the network's rows with an id minus the extra rows of the few duplicated ids.
    """
    address = F.col("ip_address")
    levels = [
        F.struct(network_label(address, n).alias("network"), F.lit(n).alias("octets"))
        for n in (1, 2, 3)
    ]
    networks = F.inline(F.array(*levels))
    counts = (
        members.filter(is_ipv4(address))
        .groupBy("ip_address")
        .agg(F.count("*").alias("rows"), F.count("member_id").alias("rows_with_id"))
        .groupBy(leading_octets(address, 3).alias("ip_address"))
        .agg(
            F.count("*").alias("addresses"),
            *(F.sum(name).alias(name) for name in ("rows", "rows_with_id")),
        )
        .select(networks, "addresses", "rows", "rows_with_id")
    )
    accounts = members.filter(F.col("member_id").isNotNull()).select(
        "member_id", "ip_address"
    )
    duplicate_counts = (
        prefilter_duplicate_keys(accounts, "member_id")
        .filter(is_ipv4(address))
        .select(networks, "member_id")
        .groupBy("network", "octets", "member_id")
        .agg((F.count("*") - 1).alias("surplus"))
    )
    return (
        union_all([counts, duplicate_counts])
        .groupBy("network", "octets")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("addresses").alias("addresses"),
            (F.sum("rows_with_id") - total("surplus")).alias("member_count"),
        )
    )


def get_top_providers_by_network(cleaned: DataFrame) -> DataFrame:
    """Return each network's most frequent email provider, including ties. The window runs on per-provider counts."""
    network_window = Window.partitionBy("octet13")
    return (
        with_network(cleaned)
        .groupBy("octet13", "provider")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "network_rows": F.sum("row_count").over(network_window),
                "most": F.max("row_count").over(network_window),
            }
        )
        .filter(F.col("row_count") == F.col("most"))
        .drop("most")
    )


def detect_signup_bursts(
    members: DataFrame,
    *,
    max_gap: int = 600,
    min_signups: int = 5,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Find bursts of at least ``min_signups`` signups from one network, with gaps of at most ``max_gap`` seconds.

    Each task sorts about ``rows_per_task`` rows. Hot networks are pre-aggregated into ``max_gap``-second buckets,
    within which a burst cannot be split. Their window size is then bounded by the time range, not the row count.
    """
    total_rows = members.count()

    def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
        return repartition_by_row_count(rows, rows_per_task, total_rows, *keys)

    def count_addresses_per_burst(rows: DataFrame) -> DataFrame:
        bursts = rows.groupBy("octet13", "first_joined", "last_joined", "signups")
        return bursts.agg(F.count_distinct("ip_address").alias("addresses"))

    def detect_by_row(rows: DataFrame) -> DataFrame:
        spans = repartition_by_keys(rows, "octet13").withColumns(
            {"earliest": F.col("joined"), "latest": F.col("joined")}
        )
        network_window = Window.partitionBy("octet13").orderBy("earliest", "member_id")
        same_time, same_id = (
            F.lag(name).over(network_window) == F.col(name)
            for name in ("earliest", "member_id")
        )
        spans = spans.withColumn("signups", F.when(same_time & same_id, 0).otherwise(1))
        return count_addresses_per_burst(
            _filter_burst_spans(spans, max_gap, min_signups)
        )

    def detect_by_time_bucket(rows: DataFrame) -> DataFrame:
        time_bucket = F.floor(F.col("joined") / max_gap).alias("slot")
        signup_keys = ("octet13", "member_id", "joined")
        spans = (
            repartition_by_keys(rows.select(*signup_keys), *signup_keys)
            .distinct()
            .groupBy("octet13", time_bucket)
            .agg(
                F.min("joined").alias("earliest"),
                F.max("joined").alias("latest"),
                F.count("*").alias("signups"),
            )
        )
        burst_spans = _filter_burst_spans(
            repartition_by_keys(spans, "octet13"), max_gap, min_signups
        )
        addresses = repartition_by_keys(
            rows.select("octet13", time_bucket, "ip_address"), "slot", "ip_address"
        ).distinct()
        return count_addresses_per_burst(
            join_summary(
                prepare_skew_join(addresses, "octet13"),
                burst_spans,
                ["octet13", "slot"],
            )
        )

    signups = with_network(filter_valid_signups(members)).select(
        "octet13", "member_id", "joined", "ip_address"
    )
    return apply_by_key_frequency(
        signups, "octet13", ordinary=detect_by_row, hot=detect_by_time_bucket
    )


def _filter_burst_spans(spans: DataFrame, max_gap: int, min_signups: int) -> DataFrame:
    """Sessionize each network's spans (``earliest``, ``latest``, ``signups``) and keep those that belong to a burst.

    Each remaining span gets the ``first_joined``, ``last_joined`` and ``signups`` of its whole burst.
    """
    network_window = Window.partitionBy("octet13").orderBy("earliest")
    session_window = Window.partitionBy("octet13", "run")
    session_aggs = {
        "first_joined": F.min("earliest"),
        "last_joined": F.max("latest"),
        "signups": F.sum("signups"),
    }
    return (
        spans.withColumn(
            "after_a_pause",
            F.col("earliest") - F.lag("latest").over(network_window) > max_gap,
        )
        .withColumn("run", F.count_if("after_a_pause").over(network_window))
        .withColumns(
            {name: value.over(session_window) for name, value in session_aggs.items()}
        )
        .filter(F.col("signups") >= min_signups)
        .drop("earliest", "latest", "run", "after_a_pause")
    )


def compute_signup_velocity(members: DataFrame) -> DataFrame:
    """For each signup, compute its IP address's signup count in the prior 24 hours and time since the previous one."""
    rows = (
        filter_valid_signups(members)
        .filter(F.col("ip_address") != "")
        .select("member_id", "ip_address", "joined")
    )
    return apply_by_key_frequency(
        rows,
        "ip_address",
        ordinary=_compute_velocity_by_address,
        hot=_compute_velocity_by_day,
    )


def _compute_velocity_by_address(rows: DataFrame) -> DataFrame:
    """Compute the 24-hour count by subtracting two cumulative counts, as Spark recomputes sliding frames per row."""
    address_window = Window.partitionBy("ip_address").orderBy("joined")
    preceding_window = address_window.rangeBetween(Window.unboundedPreceding, -1)
    before_lookback_window = address_window.rangeBetween(
        Window.unboundedPreceding, -SECONDS_PER_DAY - 1
    )
    return (
        rows.repartition("ip_address")
        .distinct()
        .select(
            *rows.columns,
            (
                F.count("*").over(preceding_window)
                - F.count("*").over(before_lookback_window)
            ).alias("earlier_signups"),
            (F.col("joined") - F.max("joined").over(preceding_window)).alias(
                "seconds_since_previous"
            ),
        )
    )


def _compute_velocity_by_day(rows: DataFrame) -> DataFrame:
    signups = rows.distinct()
    counts_per_second = signups.groupBy("ip_address", "joined").agg(
        F.count("*").alias("signups")
    )
    return join_summary(
        prepare_skew_join(signups, "ip_address"),
        _compute_lookback_metrics(counts_per_second),
        ["ip_address", "joined"],
    )


def _compute_lookback_metrics(counts_per_second: DataFrame) -> DataFrame:
    """Compute ``earlier_signups`` and ``seconds_since_previous`` for each second in which an address has signups.

    The window is partitioned by address and day, so a hot address such as a proxy can use one task per day.
    The 24-hour lookback covers today before the current second plus yesterday from the same time of day onward.
    Each row is therefore replicated into the next day, and two running sums replace a sliding frame.
    """
    counts_per_second = counts_per_second.withColumn(
        "day", F.floor(F.col("joined") / SECONDS_PER_DAY)
    )
    last_signup_before_day = (
        counts_per_second.groupBy("ip_address", "day")
        .agg(F.max("joined").alias("joined"))
        .withColumn(
            "day", F.lead("day").over(Window.partitionBy("ip_address").orderBy("day"))
        )
        .filter(F.col("day").isNotNull())
    )
    replicated_counts = counts_per_second.withColumn(
        "days_ago", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "day": F.col("day") + F.col("days_ago"),
            "time_of_day": F.col("joined") % SECONDS_PER_DAY,
        }
    )

    is_today = F.col("days_ago").eqNullSafe(0)
    is_yesterday = F.col("days_ago").eqNullSafe(1)
    signups_today = F.when(is_today, F.col("signups")).otherwise(0)
    signups_yesterday = F.when(is_yesterday, F.col("signups")).otherwise(0)
    day_window = Window.partitionBy("ip_address", "day").orderBy(
        F.asc_nulls_first("time_of_day"), "days_ago"
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_signups = (
        F.sum(signups_yesterday).over(full_day_window)
        + F.sum(signups_today - signups_yesterday).over(cumulative_window)
        - signups_today
    )
    previous_signup_time = F.max(F.when(~is_yesterday, F.col("joined"))).over(
        preceding_window
    )
    return (
        union_all([replicated_counts, last_signup_before_day])
        .withColumns(
            {
                "earlier_signups": earlier_signups,
                "seconds_since_previous": F.col("joined") - previous_signup_time,
            }
        )
        .filter(is_today)
        .select("ip_address", "joined", "earlier_signups", "seconds_since_previous")
    )
