"""Independent DuckDB reference queries that the tests compare against the final output of the streaming jobs."""

from rollbook.analyses.sql import (
    OCTET13,
    SIGNUP_DATE,
    TIMED,
    cleaned_emails_sql,
    upserted_master_sql,
)
from rollbook.plans.sql import REPORT_ROWS
from rollbook.sources.sql import COLUMNS, CSV_READ_TYPED

_NEW_MEMBER_ROWS = f"""(
    FROM member_increments ANTI JOIN existing_members USING (member_id)
    WHERE member_id IS NOT NULL AND {TIMED})"""

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (NOT malformed) AS loaded_rows, count(*) FILTER (malformed) AS quarantined_rows,
       coalesce(sum(posts) FILTER (NOT malformed), 0)::BIGINT AS loaded_posts
FROM ({CSV_READ_TYPED}) GROUP BY file_name"""

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT {COLUMNS} FROM member_increments"

STREAM_INCREMENT_UPSERT = f"SELECT * FROM {upserted_master_sql()}"

STREAM_POSTS_BY_PROVIDER = f"""
SELECT provider, count(*) AS member_count, coalesce(sum(posts), 0)::BIGINT AS posts_count
FROM {cleaned_emails_sql(upserted_master_sql())} WHERE provider IN ('Gmail', 'Yahoo', 'Hotmail') GROUP BY provider"""

STREAM_MEMBER_REPORT = REPORT_ROWS

STREAM_DAILY_SIGNUPS = f"""
SELECT {SIGNUP_DATE} AS signup_date, count(*) AS signups, count(*) FILTER (is_late) AS late_signups
FROM (
    SELECT joined, epoch_us(min(received_at)) > (joined + 86400) * 1000000 AS is_late
    FROM {_NEW_MEMBER_ROWS} GROUP BY member_id, joined
)
GROUP BY signup_date"""

STREAM_NETWORK_SIGNUP_ALERTS = f"""
SELECT octet13, window_start, count(DISTINCT member_id) AS signups
FROM (
    SELECT member_id, {OCTET13} AS octet13, (joined // 600 - unnest(range(6))) * 600 AS window_start
    FROM {_NEW_MEMBER_ROWS} WHERE ip_address <> ''
)
GROUP BY octet13, window_start HAVING signups >= 5"""

STREAM_REFERRAL_MATCH = f"""
WITH signups AS (FROM member_increments WHERE member_id IS NOT NULL AND {TIMED})
SELECT DISTINCT recruit.member_id, referrer.member_id AS referrer_id,
       recruit.joined - referrer.joined AS gap_seconds
FROM signups AS recruit JOIN signups AS referrer ON recruit.referred_by = referrer.member_id
WHERE recruit.referred_by NOT IN (0, recruit.member_id) AND gap_seconds BETWEEN 0 AND 604800"""
