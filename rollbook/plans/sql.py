"""What the batch jobs return, stated independently in DuckDB's SQL. The tests compare the two."""

from rollbook.analyses import sql as analyses
from rollbook.analyses.sql import (
    SIGNUP_DATE,
    TIMED,
    render_value_columns,
    upserted_master_sql,
)
from rollbook.schema import MEMBER_SCHEMA
from rollbook.sources.sql import COLUMNS, LEGACY_ROWS, TYPE_OF_CELLS, parsed_lines_sql

_TIE_LISTS = {
    "bday_day_mode": analyses.BDAY_DAY_MODE,
    "bday_month_antimode": analyses.BDAY_MONTH_ANTIMODE,
    "signup_year_mode": analyses.SIGNUP_YEAR_MODE,
}
# Section, its statement, its table and its number of printed rows.
_TABLES = (
    ("edu_gov_by_provider", analyses.EDU_GOV_BY_PROVIDER, "edugovcount_df", 500),
    ("domains_over_threshold", analyses.DOMAINS_OVER_THRESHOLD, "morethan10ktld", 20),
    ("posts_by_provider", analyses.POSTS_BY_PROVIDER, "providergrp_df", 20),
    ("ipv4_class_c_by_octet", analyses.IPV4_CLASS_C_BY_OCTET, "classcip_df", 50),
    (
        "ipv4_prefix3_frequency",
        analyses.IPV4_PREFIX3_FREQUENCY,
        "ip_occurby3octets",
        500,
    ),
    ("referrals_by_name", analyses.REFERRALS_BY_NAME, "max_referral", 500),
)

REPORT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{section}' AS section, label::VARCHAR AS label, amount FROM ({statement}) AS result (label, amount)"
    for section, statement, *_ in [*_TIE_LISTS.items(), *_TABLES]
)

MEMBER_REPORT = f"WITH members AS (SELECT {COLUMNS} FROM {parsed_lines_sql('export_lines')}) {REPORT_ROWS}"

REPORT_AFTER_INCREMENTS = f"WITH members AS {upserted_master_sql()} {REPORT_ROWS}"

PUBLISH_RESULTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
        FROM ({statement}) AS result (label, amount)"""
    for _, statement, table, _ in _TABLES
)

REPORT_TOP_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{section}' AS section,
               row_number() OVER (ORDER BY amount DESC NULLS LAST, label NULLS LAST)::INT AS place, label, amount
        FROM ({statement}) AS result (label, amount) QUALIFY place <= {limit}"""
    for section, statement, _, limit in _TABLES
)

INITIAL_LOAD = f"SELECT {COLUMNS} FROM {parsed_lines_sql('initial_lines')}"

INCREMENTAL_LOAD = f"""
SELECT member_id, {render_value_columns("coalesce(sent.{0}, stored.{0}) AS {0}")}
FROM ({INITIAL_LOAD}) AS stored FULL JOIN {parsed_lines_sql("increment_lines")} AS sent USING (member_id)"""

LOAD_AND_COUNT = f"""
SELECT 'initial' AS stage, count(*) AS row_count FROM ({INITIAL_LOAD})
UNION ALL
SELECT 'incremented', count(*) FROM ({INCREMENTAL_LOAD})"""

VALIDATED_INCREMENT_LOAD = f"""
SELECT file_name, line_no, member_id,
       CASE WHEN wrong_count THEN 'field_count'
            WHEN bad_number THEN 'bad_number'
            WHEN member_id IS NULL THEN 'missing_id'
            WHEN row_number() OVER latest_first > 1 THEN 'superseded'
            WHEN member_id IN (SELECT member_id FROM ({INITIAL_LOAD})) THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM {parsed_lines_sql("increment_lines")}
WINDOW latest_first AS (PARTITION BY member_id, wrong_count, bad_number ORDER BY file_name DESC, line_no DESC)"""

RESUMABLE_INCREMENT_LOAD = f"""
WITH history AS ({analyses.MEMBER_HISTORY}), batches AS (
    SELECT batch_no, count(*) AS rows_read, count(*) - count(member_id) AS rows_without_id
    FROM member_increments GROUP BY batch_no
)
SELECT batch_no, rows_read, rows_without_id,
       count(*) FILTER (from_batch = batch_no AND version_no = 1) AS members_added,
       count(*) FILTER (from_batch = batch_no AND version_no > 1) AS members_changed,
       count(member_id) AS table_rows, coalesce(sum(posts), 0)::BIGINT AS table_posts
FROM batches LEFT JOIN history ON coalesce(from_batch <= batch_no, true) AND coalesce(batch_no < to_batch, true)
GROUP BY batch_no, rows_read, rows_without_id"""

INCREMENT_ROLLBACK = f"SELECT * FROM {upserted_master_sql('batch_no < (SELECT max(batch_no) FROM member_increments)')}"

_YEAR = f"CASE WHEN {TIMED} THEN year({SIGNUP_DATE}) ELSE 0 END::INT AS signup_year"

PARTITIONED_UPSERT = f"""
WITH at_start AS (SELECT *, {_YEAR} FROM existing_members),
     at_end AS (SELECT *, {_YEAR} FROM {upserted_master_sql()}),
     differing AS ((FROM at_start EXCEPT FROM at_end) UNION ALL (FROM at_end EXCEPT FROM at_start))
SELECT signup_year, count(*) FILTER (NOT is_final) AS rows_before, count(*) FILTER (is_final) AS rows_after,
       coalesce(sum(posts) FILTER (is_final), 0)::BIGINT AS posts_after,
       signup_year IN (SELECT signup_year FROM differing) AS touched
FROM (SELECT *, false AS is_final FROM at_start UNION ALL SELECT *, true FROM at_end) GROUP BY signup_year"""

_LAST_IN_FILES = "last({0} ORDER BY file_name, line_no) FILTER ({0} IS NOT NULL) AS {0}"

SCHEMA_DRIFT_LOAD = f"""
SELECT member_id, {render_value_columns(_LAST_IN_FILES)}, {_LAST_IN_FILES.format("signature")}
FROM {LEGACY_ROWS} WHERE member_id IS NOT NULL GROUP BY member_id"""

MEMBER_ERASURE = f"""
WITH history AS ({analyses.MEMBER_HISTORY}),
     erased AS (SELECT member_id FROM history EXCEPT SELECT member_id FROM members)
SELECT * REPLACE (CASE WHEN referred_by IN (FROM erased) THEN 0 ELSE referred_by END AS referred_by)
FROM history WHERE member_id NOT IN (FROM erased)"""


def _column_reconciliation_sql(position: int, name: str, sql_type: str) -> str:
    amount = f"length({name})" if sql_type == "string" else name
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, count(cell) AS filled, {TYPE_OF_CELLS} AS inferred_type,
               count(cell) FILTER ({name} IS NULL) AS lost_values, coalesce(sum({amount}), 0)::DECIMAL(38, 0) AS total
        FROM (SELECT {name}, nullif(fields[{position}], '') AS cell FROM parsed)"""


AVRO_TABLE_MIGRATION = (
    f"WITH parsed AS {parsed_lines_sql('initial_lines')}"
    + " UNION ALL ".join(
        _column_reconciliation_sql(
            position, column.name, column.dataType.simpleString()
        )
        for position, column in enumerate(MEMBER_SCHEMA, start=1)
    )
)
