"""What the analyses return, stated independently in DuckDB's SQL. The tests compare the two."""

from rollbook.schema import MEMBER_SCHEMA, MEMBER_VALUES
from rollbook.sources.sql import COLUMNS, normalize_text_sql, parsed_lines_sql

TIMED = "joined > 0 AND joined < 4294967296"
SIGNUP_DATE = "make_timestamp(joined * 1000000)::DATE"
OCTET13 = "array_to_string(string_split(ip_address, '.')[1:3], '.') || '.x'"
MAILBOX = normalize_text_sql("corrected_email")

_BIRTHDAY = (
    "bday_day BETWEEN 1 AND 31 AND bday_month BETWEEN 1 AND 12 AND bday_year > 0"
)
_IPV4 = """len(string_split(ip_address, '.')) = 4 AND len(list_filter(
    string_split(ip_address, '.'), lambda part: try_cast(part AS UTINYINT)::VARCHAR = part)) = 4"""


def render_value_columns(template: str, separator: str = ", ") -> str:
    """The template once for each member column but the id, which stands in it as ``{0}``."""
    return separator.join(template.format(name) for name in MEMBER_VALUES)


def classified_emails_sql(table: str) -> str:
    """A subquery that adds ``corrected_email``, ``tld`` and ``provider``, null for an unusable address."""
    return f"""(
        SELECT * EXCLUDE (parts, kept), string_split(corrected_email, '@')[2] AS tld,
               CASE WHEN tld LIKE '%gmail%' THEN 'Gmail'
                    WHEN tld LIKE '%yahoo%' THEN 'Yahoo'
                    WHEN tld LIKE '%hotmail%' THEN 'Hotmail'
                    WHEN tld LIKE '%.edu' THEN '.edu'
                    WHEN tld LIKE '%.edu.%' THEN substr(tld, strpos(tld, '.edu.'))
                    WHEN tld LIKE '%.gov' THEN '.gov'
                    WHEN tld LIKE '%.gov.%' THEN substr(tld, strpos(tld, '.gov.'))
                    WHEN tld IS NOT NULL THEN 'Others'
               END AS provider
        FROM (
            SELECT *, string_split(email, '@') AS parts, parts[1:-3] || parts[-1:] AS kept,
                   CASE WHEN len(parts) = 2 AND parts[2] LIKE '%.%' THEN email
                        WHEN len(parts) > 2 AND array_to_string(kept[2:], '') <> ''
                            THEN array_to_string(kept, '@')
                   END AS corrected_email
            FROM {table}))"""


def cleaned_emails_sql(table: str) -> str:
    """The rows of :func:`classified` with a usable address."""
    return f"(SELECT * FROM {classified_emails_sql(table)} WHERE corrected_email IS NOT NULL)"


def upserted_master_sql(condition: str = "true") -> str:
    """A subquery with the master after the increment rows that meet a condition were applied in order."""
    last_sent = render_value_columns(
        "last({0} ORDER BY batch_no, row_id) FILTER ({0} IS NOT NULL) AS {0}"
    )
    return f"""(
        SELECT member_id, {render_value_columns("coalesce(sent.{0}, stored.{0}) AS {0}")}
        FROM existing_members AS stored FULL JOIN (
            SELECT member_id, {last_sent}
            FROM member_increments WHERE member_id IS NOT NULL AND {condition} GROUP BY member_id
        ) AS sent USING (member_id))"""


_CLEANED = cleaned_emails_sql("members")

BDAY_DAY_MODE = f"""
SELECT bday_day, count(*) AS count_bday_day FROM members WHERE {_BIRTHDAY}
GROUP BY bday_day QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1"""

BDAY_MONTH_ANTIMODE = f"""
SELECT bday_month, count(*) AS count_bday_month FROM members WHERE {_BIRTHDAY}
GROUP BY bday_month QUALIFY rank() OVER (ORDER BY count(*)) = 1"""

AGE_AT_SIGNUP = f"""
WITH dated AS (
    SELECT {SIGNUP_DATE} AS signup, bday_year, try(make_date(bday_year, bday_month, bday_day)) AS birth
    FROM members WHERE {TIMED}
)
SELECT year(signup)::INT AS signup_year,
       CASE WHEN bday_year >= 1900 AND birth <= signup
           THEN year(signup) - year(birth) - (strftime(signup, '%m%d') < strftime(birth, '%m%d'))::INT
       END::INT AS age,
       count(*) AS row_count
FROM dated GROUP BY ALL"""

EMAIL_CLEAN = f"SELECT email, posts, corrected_email, tld, provider FROM {_CLEANED}"

CLEAN_EMAIL_EXPORT = f"SELECT corrected_email FROM {_CLEANED}"

EDU_GOV_BY_PROVIDER = f"""
SELECT provider, count(*) AS edugov_count FROM {_CLEANED}
WHERE regexp_matches(tld, 'edu|gov') AND provider <> 'Others' GROUP BY provider"""

DOMAINS_OVER_THRESHOLD = f"SELECT tld, count(*) AS tld_count FROM {_CLEANED} GROUP BY tld HAVING count(*) > 10000"

POSTS_BY_PROVIDER = f"""
SELECT provider, sum(posts)::BIGINT AS posts_count FROM {_CLEANED}
WHERE provider IN ('Gmail', 'Yahoo', 'Hotmail') GROUP BY provider"""

EMAIL_REPAIR_AUDIT = f"""
SELECT CASE WHEN coalesce(email, '') = '' THEN 'missing'
            WHEN ats = 0 THEN 'no_at'
            WHEN ats = 1 AND corrected_email IS NULL THEN 'no_dot'
            WHEN ats = 1 THEN 'kept'
            WHEN corrected_email IS NULL THEN 'no_domain'
            WHEN ats = 2 THEN 'repaired'
            ELSE 'still_broken'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT email) AS distinct_emails,
       coalesce(sum(posts), 0)::BIGINT AS posts_count
FROM (SELECT *, len(string_split(email, '@')) - 1 AS ats FROM {classified_emails_sql("members")}) GROUP BY outcome"""

SHARED_EMAIL_ACCOUNTS = f"""
SELECT {MAILBOX} AS mailbox, count(DISTINCT member_id) AS accounts, min(member_id) AS first_member_id,
       count(DISTINCT email) AS spellings
FROM {_CLEANED} WHERE member_id IS NOT NULL GROUP BY mailbox HAVING accounts >= 2"""

# DuckDB's levenshtein() counts bytes, so each character is first replaced by its number in the popular domain.
_ONE_BYTE_EACH = """array_to_string([
    chr(1 + coalesce(list_position(list_distinct(string_split(popular.tld, '')), letter), 0))
    FOR letter IN string_split({0}, '') IF letter <> ''], '')"""

DOMAIN_TYPO_SUGGESTIONS = f"""
WITH domains AS (
    SELECT tld, count(*) AS tld_count, count(*) * 100 >= sum(count(*)) OVER () AS is_popular
    FROM {_CLEANED} GROUP BY tld
)
SELECT rare.tld, rare.tld_count, popular.tld AS suggestion,
       levenshtein({_ONE_BYTE_EACH.format("rare.tld")}, {_ONE_BYTE_EACH.format("popular.tld")})::INT AS distance
FROM domains AS rare JOIN domains AS popular ON rare.is_popular < popular.is_popular
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY rare.tld ORDER BY distance, popular.tld_count DESC, popular.tld) = 1"""

PROVIDER_YEAR_TOTALS = f"""
WITH totals AS (
    SELECT provider, signup_year, count(*) AS row_count, coalesce(sum(posts), 0)::BIGINT AS posts_count
    FROM (SELECT *, year({SIGNUP_DATE})::INT AS signup_year FROM {_CLEANED} WHERE {TIMED})
    GROUP BY CUBE (provider, signup_year) HAVING count(*) > 0
)
SELECT part.*, part.row_count / whole.row_count AS share
FROM totals AS part JOIN totals AS whole
    ON whole.provider IS NULL AND whole.signup_year IS NOT DISTINCT FROM part.signup_year"""

TOP_POSTERS_BY_PROVIDER = f"""
SELECT provider, member_id, max(posts) AS posts,
       rank() OVER (PARTITION BY provider ORDER BY max(posts) DESC)::INT AS place
FROM {_CLEANED} WHERE member_id IS NOT NULL AND posts > 0 GROUP BY provider, member_id QUALIFY place <= 10"""

SIGNUP_YEAR_MODE = f"""
SELECT year({SIGNUP_DATE})::INT AS year_joined, count(*) AS year_joined_count
FROM members WHERE joined >= epoch(DATE '0001-01-01') AND joined < epoch(DATE '10000-01-01')
GROUP BY year_joined QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1"""

SIGNUP_GROWTH_DAILY = f"""
WITH firsts AS (
    SELECT member_id, min({SIGNUP_DATE}) AS signup_date
    FROM members WHERE member_id IS NOT NULL AND {TIMED} GROUP BY member_id
), calendar AS (
    SELECT unnest(generate_series(min(signup_date), max(signup_date), INTERVAL 1 DAY))::DATE AS signup_date
    FROM firsts
)
SELECT signup_date, count(member_id) AS signups,
       (sum(count(member_id)) OVER (ORDER BY signup_date))::BIGINT AS total_members,
       sum(count(member_id)) OVER (ORDER BY signup_date ROWS 6 PRECEDING) / 7 AS week_average
FROM calendar LEFT JOIN firsts USING (signup_date) GROUP BY signup_date"""

IPV4_CLASS_C_BY_OCTET = """
SELECT octet || '.x.x.x' AS ipclassc, count(*) AS count_octet1
FROM (SELECT split_part(ip_address, '.', 1) AS octet FROM members)
WHERE try_cast(regexp_extract(octet, '^[[:space:]]*[+]?([0-9]+)[[:space:]]*$', 1) AS INT) BETWEEN 192 AND 223
GROUP BY octet"""

IPV4_PREFIX3_FREQUENCY = f"""
SELECT {OCTET13} AS octet13, count(*) AS occurrence FROM members WHERE ip_address <> '' GROUP BY ALL"""

IPV4_PREFIX_ROLLUP = f"""
SELECT array_to_string(string_split(ip_address, '.')[1:octets], '.') || repeat('.x', 4 - octets) AS network,
       octets, count(*) AS row_count, count(DISTINCT ip_address) AS addresses,
       count(DISTINCT member_id) AS member_count
FROM (SELECT *, unnest([1, 2, 3]) AS octets FROM members WHERE {_IPV4}) GROUP BY ALL"""

TOP_PROVIDER_BY_NETWORK = f"""
SELECT octet13, provider, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY octet13))::BIGINT AS network_rows
FROM (SELECT {OCTET13} AS octet13, provider FROM {_CLEANED} WHERE ip_address <> '')
GROUP BY octet13, provider QUALIFY rank() OVER (PARTITION BY octet13 ORDER BY count(*) DESC) = 1"""

SIGNUP_BURSTS_BY_NETWORK = f"""
WITH signups AS (
    SELECT {OCTET13} AS octet13, member_id, joined, ip_address
    FROM members WHERE member_id IS NOT NULL AND ip_address <> '' AND {TIMED}
), gaps AS (
    SELECT *, joined - lag(joined) OVER (PARTITION BY octet13 ORDER BY joined) AS gap FROM signups
), runs AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY octet13 ORDER BY joined) AS run FROM gaps
)
SELECT octet13, min(joined) AS first_joined, max(joined) AS last_joined,
       count(DISTINCT (member_id, joined)) AS signups, count(DISTINCT ip_address) AS addresses
FROM runs GROUP BY octet13, run HAVING signups >= 5"""

SIGNUP_VELOCITY_BY_ADDRESS = f"""
SELECT *, count(*) OVER (by_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS earlier_signups,
       joined - max(joined) OVER (by_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seconds_since_previous
FROM (
    SELECT DISTINCT member_id, ip_address, joined
    FROM members WHERE member_id IS NOT NULL AND ip_address <> '' AND {TIMED}
)
WINDOW by_time AS (PARTITION BY ip_address ORDER BY joined)"""

REFERRALS_BY_NAME = """
SELECT referrer.name AS referred_by_name, count(*) AS no_of_people_referred
FROM members AS recruit JOIN members AS referrer ON recruit.referred_by = referrer.member_id
WHERE recruit.referred_by <> 0 GROUP BY referrer.name"""

REFERRER_RANKING = """
WITH referrers AS (
    SELECT referred_by AS referrer_id, count(DISTINCT member_id) AS referrals,
           count(DISTINCT member_id) FILTER (posts > 0) AS active_referrals
    FROM members WHERE referred_by NOT IN (0, member_id) GROUP BY referred_by
)
SELECT *, EXISTS (FROM members WHERE member_id = referrer_id) AS known,
       rank() OVER (ORDER BY referrals DESC) AS place,
       sum(referrals) OVER (ORDER BY referrals DESC) / sum(referrals) OVER () AS cumulative_share
FROM referrers"""

REFERRAL_ANOMALIES = f"""
WITH accounts AS (
    SELECT *, {MAILBOX} AS mailbox, {TIMED} AS timed FROM {classified_emails_sql("existing_members")}
), checked AS (
    SELECT own.member_id, own.referred_by, unnest(
        CASE WHEN own.referred_by = own.member_id THEN ['self']
             WHEN other.member_id IS NULL THEN ['unknown']
             ELSE [CASE WHEN own.timed AND other.timed AND own.joined < other.joined THEN 'joined_earlier' END,
                   CASE WHEN own.ip_address <> '' AND own.ip_address = other.ip_address THEN 'same_ip' END,
                   CASE WHEN own.mailbox = other.mailbox THEN 'same_mailbox' END]
        END) AS finding
    FROM accounts AS own LEFT JOIN accounts AS other ON own.referred_by = other.member_id
    WHERE own.referred_by <> 0
)
SELECT member_id, finding, referred_by FROM checked WHERE finding IS NOT NULL"""

REFERRAL_PROVIDER_MATRIX = f"""
WITH accounts AS (
    SELECT * REPLACE (coalesce(provider, 'Invalid') AS provider) FROM {classified_emails_sql("existing_members")}
)
SELECT referrer.provider AS referrer_provider, recruit.provider AS member_provider, count(*) AS referrals,
       coalesce(sum(recruit.posts), 0)::BIGINT AS posts_count,
       count(*) / sum(count(*)) OVER (PARTITION BY referrer.provider) AS share
FROM accounts AS recruit JOIN accounts AS referrer ON recruit.referred_by = referrer.member_id
WHERE recruit.referred_by NOT IN (0, recruit.member_id) GROUP BY referrer.provider, recruit.provider"""

MEMBER_QUALITY_REPORT = f"""
WITH checked AS (
    SELECT *, count(member_id) OVER (PARTITION BY member_id) AS copies,
           EXISTS (FROM members WHERE members.member_id = own.referred_by) AS known
    FROM {classified_emails_sql("members")} AS own
), failures AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (member_id IS NULL) AS missing_id,
           count(*) FILTER (copies > 1) AS repeated_id,
           count(*) FILTER (corrected_email IS NULL) AS unusable_email,
           count(*) FILTER (({TIMED}) IS NOT TRUE) AS bad_joined,
           count(*) FILTER (({_IPV4}) IS NOT TRUE) AS bad_ip,
           count(*) FILTER (posts IS NULL OR posts < 0) AS bad_posts,
           count(*) FILTER (({_BIRTHDAY}) IS NOT TRUE) AS no_birthday,
           count(*) FILTER (referred_by <> 0 AND NOT known) AS unknown_referrer
    FROM checked
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT failures ON COLUMNS (* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)"""


def _column_profile_sql(name: str, is_text: bool) -> str:
    size = f"length({name})" if is_text else name
    return f"""
        SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
               count(*) FILTER ({size} = 0) AS unset_rows, count(DISTINCT {name}) AS distinct_values,
               coalesce(max(copies), 0) AS top_count, min({size})::BIGINT AS lowest, max({size})::BIGINT AS highest
        FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies FROM members)"""


MEMBER_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(column.name, column.dataType.simpleString() == "string")
    for column in MEMBER_SCHEMA
)

TABLE_COMPARE = """
WITH actual AS (SELECT members AS whole_row, count(*) AS copies FROM members GROUP BY ALL),
     expected AS (SELECT existing_members AS whole_row, count(*) AS copies FROM existing_members GROUP BY ALL)
SELECT CASE WHEN expected.copies IS NULL THEN 'only_actual'
            WHEN actual.copies IS NULL THEN 'only_expected'
            WHEN actual.copies = expected.copies THEN 'equal'
            ELSE 'count_differs'
       END AS verdict,
       count(*) AS distinct_rows, coalesce(sum(actual.copies), 0)::BIGINT AS actual_rows,
       coalesce(sum(expected.copies), 0)::BIGINT AS expected_rows
FROM actual FULL JOIN expected ON actual.whole_row IS NOT DISTINCT FROM expected.whole_row GROUP BY verdict"""

MEMBER_DEDUPLICATE = f"""
SELECT {COLUMNS}, (sum(count(*)) OVER same_id)::BIGINT AS copies, count(*) OVER same_id AS variants
FROM members WHERE member_id IS NOT NULL GROUP BY {COLUMNS}
WINDOW same_id AS (PARTITION BY member_id)
QUALIFY row_number() OVER (
    same_id ORDER BY posts DESC NULLS LAST, members_profile_views DESC NULLS LAST,
                     {render_value_columns("{0} DESC NULLS LAST")}) = 1"""

SIMILAR_NAME_ACCOUNTS = f"""
WITH named AS (
    SELECT member_id, (bday_day, bday_month, bday_year) AS birthday, {normalize_text_sql("name")} AS name
    FROM existing_members WHERE {_BIRTHDAY} AND trim(name, ' ') <> ''
)
SELECT a.member_id, b.member_id AS other_id, (a.name <> b.name)::INT AS distance
FROM named AS a JOIN named AS b ON a.birthday = b.birthday AND a.member_id < b.member_id
WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
    a.name[:i - 1] = b.name[:i - 1]
        AND (a.name[i + 1:] IN (b.name[i + 1:], b.name[i:]) OR a.name[i:] = b.name[i + 1:])
    FOR i IN range(1, length(a.name) + 2)])"""

_PATCHED = render_value_columns("coalesce(sent.{0}, stored.{0}) AS {0}")

UPSERT_OUTER_COALESCE = f"""
SELECT member_id, {_PATCHED}
FROM existing_members AS stored FULL JOIN member_increments AS sent USING (member_id)"""

UPSERT_LATEST_ROW = f"""
SELECT member_id, {_PATCHED}, row_id, batch_no, received_at
FROM existing_members AS stored FULL JOIN (
    FROM member_increments WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY batch_no DESC, row_id DESC) = 1
) AS sent USING (member_id)"""

# The master's rows, with null for batch_no and row_id, followed by the increment rows that apply.
_EVENTS = "(FROM existing_members UNION ALL BY NAME FROM member_increments WHERE member_id IS NOT NULL)"
_IN_ORDER = "ORDER BY batch_no NULLS FIRST, row_id"

_SENT_CELLS = render_value_columns(
    "SELECT member_id, batch_no, row_id, '{0}' AS column_name, {0}::VARCHAR AS new_value FROM events",
    " UNION ALL ",
)

UPSERT_CHANGE_LOG = f"""
WITH events AS {_EVENTS}
SELECT row_id, column_name, member_id,
       lag(new_value) OVER (PARTITION BY member_id, column_name {_IN_ORDER}) AS old_value, new_value
FROM ({_SENT_CELLS}) WHERE new_value IS NOT NULL
QUALIFY row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

MEMBER_HISTORY = f"""
WITH states AS (
    SELECT member_id, batch_no, {render_value_columns("last_value({0} IGNORE NULLS) OVER so_far AS {0}")}
    FROM {_EVENTS} WINDOW so_far AS (PARTITION BY member_id {_IN_ORDER})
    QUALIFY row_number() OVER (PARTITION BY member_id, batch_no ORDER BY row_id DESC) = 1
), versions AS (
    FROM states WINDOW by_batch AS (PARTITION BY member_id ORDER BY batch_no NULLS FIRST)
    QUALIFY row_number() OVER by_batch = 1 OR {render_value_columns("{0} IS DISTINCT FROM lag({0}) OVER by_batch", " OR ")}
)
SELECT {COLUMNS}, row_number() OVER in_order::INT AS version_no, batch_no AS from_batch,
       lead(batch_no) OVER in_order AS to_batch
FROM versions WINDOW in_order AS (PARTITION BY member_id ORDER BY batch_no NULLS FIRST)"""

PROVIDER_TOTALS_BY_BATCH = f"""
WITH history AS ({MEMBER_HISTORY})
SELECT batch_no, provider, count(*) AS member_count, coalesce(sum(posts), 0)::BIGINT AS posts_count
FROM {cleaned_emails_sql("history")} JOIN (SELECT DISTINCT batch_no FROM member_increments)
    ON coalesce(from_batch <= batch_no, true) AND coalesce(batch_no < to_batch, true)
GROUP BY batch_no, provider"""

EXPORT_TO_INCREMENT = f"""
SELECT member_id, {render_value_columns("nullif(sent.{0}, stored.{0}) AS {0}")},
       CASE WHEN stored.member_id IS NULL THEN 'insert'
            WHEN sent.member_id IS NULL THEN 'missing'
            ELSE 'update'
       END AS change_kind
FROM existing_members AS stored FULL JOIN ({MEMBER_DEDUPLICATE}) AS sent USING (member_id)
WHERE change_kind <> 'update' OR {render_value_columns("nullif(sent.{0}, stored.{0}) IS NOT NULL", " OR ")}"""

SIGNUP_COHORT_ACTIVITY = f"""
SELECT from_batch AS batch_no, CASE WHEN {TIMED} THEN year({SIGNUP_DATE})::INT END AS signup_year,
       count(*) AS active_members, sum(gained)::BIGINT AS posts_gained
FROM (
    SELECT *, posts::BIGINT - coalesce(max(posts) OVER earlier, 0) AS gained
    FROM ({MEMBER_HISTORY}) WHERE posts BETWEEN 0 AND 2147483646
    WINDOW earlier AS (PARTITION BY member_id ORDER BY version_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE from_batch IS NOT NULL AND gained > 0 GROUP BY ALL"""

UPSERT_FANOUT_CHECK = f"""
SELECT member_id, count(DISTINCT stored.line_no || ' ' || stored.file_name) AS table_rows,
       count(DISTINCT sent.line_no || ' ' || sent.file_name) AS increment_rows, count(*) AS result_rows
FROM {parsed_lines_sql("increment_lines")} AS sent LEFT JOIN {parsed_lines_sql("initial_lines")} AS stored USING (member_id)
WHERE member_id IS NOT NULL GROUP BY member_id HAVING increment_rows > 1"""

INCREMENT_DELIVERY_REPORT = f"""
SELECT batch_no, count(*) AS row_count, count(*) - count(member_id) AS rows_without_id,
       count(*) FILTER ({render_value_columns("{0} IS NULL", " AND ")}) AS rows_without_values,
       count(*) FILTER (delivery > 1) AS repeated_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {COLUMNS} {_IN_ORDER}) AS delivery FROM member_increments)
GROUP BY batch_no"""

STALE_COUNTER_UPDATES = f"""
FROM (
    SELECT * REPLACE (try_cast(old_value AS INT) AS old_value, try_cast(new_value AS INT) AS new_value)
    FROM ({UPSERT_CHANGE_LOG}) WHERE column_name IN ('posts', 'members_profile_views')
)
WHERE 0 <= new_value AND new_value < old_value AND old_value < 2147483647"""
