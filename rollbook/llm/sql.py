"""DuckDB reference SQL for the corpus queries that can be expressed in it. Tests use it to verify query results."""

URL_VERDICTS_SQL = r"""
WITH urls AS (
    SELECT row_number() OVER () AS row_no,
           page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       CASE WHEN rule_verdict IS NOT NULL THEN rule_verdict
            WHEN regexp_matches(host,
                '(^|[.@])(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org)'
                || '\.?(:\d*)?$')
                THEN 'block'
            ELSE 'allow' END AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""
