"""The member report: nine analyses, six of which are saved as tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.analyses import birthdays, emails, networks, referrals, signups
from rollbook.functions.dates import SECONDS_PER_DAY, utc_date
from rollbook.functions.ipv4 import leading_octets
from rollbook.operators.frames import union_all
from rollbook.operators.frequency import sort_by_amount_desc, top_n_rows
from rollbook.schema import BIRTHDAY_COLUMNS
from rollbook.sources.csv_files import parsing, read_lines
from rollbook.sources.tables import SnapshotTable
from rollbook.workspace import materialize, run_concurrently

# Maps each section name to its (label, amount) rows.
Results = dict[str, DataFrame]


@dataclass(frozen=True)
class Section:
    """A report section. A section without a table is a short list of values tied for first, printed in full."""

    name: str
    title: str
    table: str | None = None
    printed_rows: int | None = None


# Listed in print order. Report consumers depend on these table names and row limits.
SECTIONS = (
    Section("bday_day_mode", "Day of the month with the most birthdays"),
    Section("bday_month_antimode", "Month with the fewest birthdays"),
    Section(
        "edu_gov_by_provider",
        "Educational and government addresses",
        "edugovcount_df",
        500,
    ),
    Section("domains_over_threshold", "Large e-mail domains", "morethan10ktld", 20),
    Section("posts_by_provider", "Posts per big e-mail provider", "providergrp_df", 20),
    Section("signup_year_mode", "Year with the most signups"),
    Section(
        "ipv4_class_c_by_octet", "Class C addresses per first octet", "classcip_df", 50
    ),
    Section(
        "ipv4_prefix3_frequency",
        "Members per three-octet network",
        "ip_occurby3octets",
        500,
    ),
    Section(
        "referrals_by_name", "People referred per referrer's name", "max_referral", 500
    ),
)
TABLE_SECTIONS = tuple(section for section in SECTIONS if section.table)

# The grouping sets (topics) that the analyses aggregate by, and the columns required by the referral analysis.
DOMAIN_TOPIC = ("tld", "provider")
COUNTED_TOPICS = (BIRTHDAY_COLUMNS, ("joined",), DOMAIN_TOPIC, ("ip_address",))
REFERRAL_COLUMNS = ("member_id", "name", "referred_by")


def _build_results(
    members: DataFrame,
    weight_column: str | None,
    domain_aggregates: DataFrame,
    referral_counts: DataFrame,
) -> Results:
    domains = domain_aggregates.filter(F.col("tld").isNotNull())
    return {
        "bday_day_mode": birthdays.most_common_birth_days(members, weight_column),
        "bday_month_antimode": birthdays.least_common_birth_months(
            members, weight_column
        ),
        "edu_gov_by_provider": emails.count_institutional_emails(domains, "rows"),
        "domains_over_threshold": emails.find_large_domains(domains, "rows"),
        "posts_by_provider": emails.sum_posts_by_major_provider(domains),
        "signup_year_mode": signups.get_peak_signup_years(members, weight_column),
        "ipv4_class_c_by_octet": networks.count_class_c_by_first_octet(
            members, weight_column
        ),
        "ipv4_prefix3_frequency": networks.count_by_network(members, weight_column),
        "referrals_by_name": referral_counts,
    }


def analyse(members: DataFrame) -> Results:
    """Compute the nine results. Each scans only the columns it needs, which suits a columnar source.

    E-mail addresses are cleaned once, for a domain aggregate shared by three of the results.
    """
    return _build_results(
        members,
        None,
        materialize(aggregate_by_topic(members, [DOMAIN_TOPIC])),
        referrals.count_referrals_by_name(members),
    )


def analyse_in_one_pass(members: DataFrame) -> Results:
    """Stage the required columns and compute the nine results. Suits sources that are costly to rescan, like CSV."""
    staged = materialize(_select_report_columns(members))
    return analyse_aggregates(
        staged.withColumn("rows", F.lit(1)), referrals.count_referrals_by_name(staged)
    )


def _select_report_columns(members: DataFrame) -> DataFrame:
    """Select the report's input columns, truncating signup times to the day and IP addresses to three octets."""
    truncated_columns = {
        "joined": F.unix_date(utc_date(F.col("joined"))).cast("long") * SECONDS_PER_DAY,
        "ip_address": leading_octets(F.col("ip_address"), 3),
    }
    required_columns = [*chain(*COUNTED_TOPICS), *REFERRAL_COLUMNS, "posts"]
    return (
        emails.classify_emails(members)
        .withColumns(truncated_columns)
        .select(required_columns)
    )


def aggregate_by_topic(
    members: DataFrame, topics: Sequence[Sequence[str]] = COUNTED_TOPICS
) -> DataFrame:
    """Aggregate ``rows`` and ``posts`` by each topic (grouping set) in one pass. Results are additive across inputs.

    In each topic's rows, the other topics' columns are null.
    """
    grouped = _select_report_columns(members).groupingSets(
        [list(topic) for topic in topics], *chain(*topics)
    )
    return grouped.agg(F.count("*").alias("rows"), F.sum("posts").alias("posts"))


def analyse_aggregates(aggregates: DataFrame, referral_counts: DataFrame) -> Results:
    """Compute the nine results from all topic aggregates and referrals per name. Each skips other topics' nulls."""
    return _build_results(aggregates, "rows", aggregates, referral_counts)


def _label_section(name: str, result: DataFrame, *extra_columns: str) -> DataFrame:
    label_column, amount_column = result.columns[:2]
    return result.select(
        F.lit(name).alias("section"),
        *extra_columns,
        F.col(label_column).cast("string").alias("label"),
        F.col(amount_column).alias("amount"),
    )


def union_results(results: Results) -> DataFrame:
    """Union all results into ``section``, ``label`` and ``amount`` rows, without row limits."""
    return union_all(_label_section(name, result) for name, result in results.items())


def top_rows(results: Results) -> DataFrame:
    """Return the printed rows of the six tables, each with its rank within the section as ``place``."""
    return union_all(
        _label_section(
            section.name,
            top_n_rows(results[section.name], section.printed_rows),
            "place",
        )
        for section in TABLE_SECTIONS
    )


def publish(
    spark: SparkSession, results: Results, database: str, file_format: str | None = None
) -> Results:
    """Overwrite the six result tables concurrently and return all results, with those six read from the catalog.

    Each table serves its old contents until the new write completes. Safe to rerun after a failure.
    """
    tables = {
        section.name: SnapshotTable(
            spark, section.table, database=database, file_format=file_format
        )
        for section in TABLE_SECTIONS
    }
    run_concurrently(
        spark, [partial(table.load, results[name]) for name, table in tables.items()]
    )
    return results | {name: table.read() for name, table in tables.items()}


def table_totals(results: Results) -> DataFrame:
    """Return the ``row_count`` and ``total`` amount of each of the six tables, including empty ones."""
    table_names = [section.table for section in TABLE_SECTIONS]
    result_rows = union_all(
        _label_section(section.table, results[section.name])
        for section in TABLE_SECTIONS
    )
    placeholder_rows = result_rows.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(table_names)).alias("section")
    )
    return (
        union_all(
            [
                result_rows.withColumn("is_row", F.lit(True)),
                placeholder_rows.withColumn("amount", F.lit(0)),
            ]
        )
        .groupBy(F.col("section").alias("table_name"))
        .agg(F.count("is_row").alias("row_count"), F.sum("amount").alias("total"))
    )


def render(spark: SparkSession, results: Results) -> str:
    """Render the report as text. Only the displayed rows are collected to the driver."""
    render_tasks = [
        partial(_render_section, section, results[section.name]) for section in SECTIONS
    ]
    return "\n\n".join(run_concurrently(spark, render_tasks))


def _render_section(section: Section, result: DataFrame) -> str:
    if section.printed_rows is None:
        # Safe to collect: days, months and years have low cardinality.
        tied_labels = sorted(label for label, _ in result.collect())
        return f"{section.title}: {', '.join(map(str, tied_labels)) or 'none'}"
    rows = sort_by_amount_desc(result).take(section.printed_rows)
    cells = [
        result.columns,
        *(["null" if value is None else str(value) for value in row] for row in rows),
    ]
    width = max(len(amount) for _, amount in cells)
    return "\n".join(
        [
            f"{section.title}:",
            *(f"  {amount:>{width}}  {label}" for label, amount in cells),
        ]
    )


def run_report(
    spark: SparkSession,
    folder: str,
    database: str,
    *,
    by_header: bool = False,
    file_format: str | None = None,
    show: Callable[[str], None] = print,
) -> DataFrame:
    """Run the main job: read a folder of member CSV files once, save the six tables and print the report.

    Returns all results, combined by :func:`union_results`.
    """
    with parsing(read_lines(spark, folder), by_header=by_header) as members:
        results = analyse_in_one_pass(members)
    print_only_sections = [section.name for section in SECTIONS if not section.table]
    staging_tasks = [
        partial(materialize, results[name]) for name in print_only_sections
    ]
    results, *staged = run_concurrently(
        spark, [partial(publish, spark, results, database, file_format), *staging_tasks]
    )
    results.update(zip(print_only_sections, staged))
    show(render(spark, results))
    return union_results(results)
