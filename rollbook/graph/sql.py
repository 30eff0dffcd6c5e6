"""What the graph analyses return, stated independently in DuckDB's SQL. The tests compare the two."""

from rollbook.analyses.sql import MAILBOX, classified_emails_sql

_TREES = """
parents AS (
    SELECT child.member_id, parent.member_id AS parent_id, child.posts
    FROM existing_members AS child LEFT JOIN existing_members AS parent
        ON nullif(nullif(child.referred_by, 0), child.member_id) = parent.member_id
), rooted AS (
    SELECT member_id, member_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.member_id, root_id, depth + 1 FROM rooted JOIN parents ON parent_id = rooted.member_id
)"""

REFERRAL_ROOTS = f"""
WITH RECURSIVE {_TREES}
SELECT member_id, root_id, depth FROM existing_members LEFT JOIN rooted USING (member_id)"""

REFERRAL_DOWNLINE = f"""
WITH RECURSIVE {_TREES}, reaches AS (
    SELECT parent_id AS member_id, posts, 1 AS steps FROM parents JOIN rooted USING (member_id) WHERE depth > 0
    UNION ALL
    SELECT parent_id, reaches.posts, steps + 1
    FROM reaches JOIN parents USING (member_id) WHERE parent_id IS NOT NULL
)
SELECT member_id, count(*) FILTER (steps = 1) AS direct_referrals, count(*) AS downline_members,
       coalesce(sum(posts), 0)::BIGINT AS downline_posts, max(steps) AS levels
FROM reaches GROUP BY member_id"""

REFERRAL_CYCLES = """
WITH RECURSIVE reaches AS (
    SELECT member_id, referred_by AS reached FROM existing_members WHERE referred_by <> 0
    UNION
    SELECT reaches.member_id, step.referred_by
    FROM reaches JOIN existing_members AS step ON step.member_id = reached WHERE step.referred_by <> 0
)
SELECT member_id, min(reached) AS cycle_id, count(*)::INT AS cycle_length
FROM reaches GROUP BY member_id HAVING bool_or(reached = member_id)"""

_ITERATIONS = ", ".join(f"""scores_{done + 1} AS (
        SELECT nodes.member_id, 0.15 + 0.85 * coalesce(sum(score / outgoing), 0) AS score
        FROM nodes LEFT JOIN links ON referred_by = nodes.member_id
        LEFT JOIN scores_{done} AS old ON old.member_id = links.member_id
        GROUP BY nodes.member_id)""" for done in range(10))

REFERRAL_INFLUENCE = f"""
WITH nodes AS (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL), links AS (
    SELECT member_id, referred_by, count(*) OVER (PARTITION BY member_id) AS outgoing
    FROM members WHERE referred_by NOT IN (0, member_id) AND referred_by IN (FROM nodes)
    GROUP BY member_id, referred_by
), scores_0 AS (SELECT member_id, 1::DOUBLE AS score FROM nodes), {_ITERATIONS}
SELECT member_id, score FROM scores_10"""

LINKED_ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE accounts AS (FROM {classified_emails_sql("members")} WHERE member_id IS NOT NULL), held AS (
    SELECT member_id, 'mailbox' AS kind, {MAILBOX} AS value FROM accounts
    UNION
    SELECT member_id, 'address', nullif(ip_address, '') FROM accounts
), linking AS (
    FROM held QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other FROM linking AS a JOIN linking AS b USING (kind, value)
), reaches AS (
    SELECT member_id, member_id AS origin FROM accounts
    UNION
    SELECT other, origin FROM reaches JOIN links ON one = member_id WHERE origin < other
)
SELECT member_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reaches GROUP BY member_id"""
