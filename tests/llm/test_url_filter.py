import duckdb
import pytest
from pyspark.sql import functions as F

from rollbook.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from rollbook.llm.queries import URL_RULES, url_verdicts
from rollbook.llm.sql import URL_VERDICTS_SQL
from rollbook.llm.url_filter import classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_dataframe, physical_plan

RULES = [
    *URL_RULES,
    ("NET", "/", "allow"),
    ("a.test", "/x", "allow"),
    ("test", "/xyz", "block"),
    ("open.test", None, "allow"),
    (None, "/", "block"),
    ("", "", "block"),
    ("com", "/", None),
]
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/b" * 20_000
EXPECTED_VERDICTS = {
    "https://WWW.Example.NET/en/1?x#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://É.internet/#://x.net/": ("É.internet", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://a.test/xyz": ("a.test", "/xyz", "a.test/x", "allow"),
    "http://open.test": ("open.test", "", "open.test", "allow"),
    "http://m.spam.org": ("m.spam.org", "", None, "block"),
    "http://spam.org:8080/": ("spam.org:8080", "/", None, "block"),
    "http://spam.org./": ("spam.org.", "/", None, "block"),
    "http://a.test:1@spam.org.:": ("a.test:1@spam.org.:", "", None, "block"),
    "http://spam.org@a.test": ("spam.org@a.test", "", None, "allow"),
    "http://m.spam.org/fr/\n": ("m.spam.org", "/fr/\n", "org/fr/", "allow"),
    f"x://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/", "block"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, pages, rules, blocked_hosts, max_bytes=MAX_CASCADE_BYTES):
    return classify_urls(
        with_conflicting_columns(
            make_dataframe(spark, "page_id bigint, url string", pages)
        ),
        make_dataframe(spark, "host string, path string, verdict string", rules),
        make_dataframe(spark, "host string", blocked_hosts),
        max_bytes,
    )


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0])
def test_uses_longest_matching_rule_and_falls_back_to_host_blocklist(spark, max_bytes):
    pages = [(page_id, url) for url in EXPECTED_VERDICTS for page_id in (1, 1, None)]
    result = run_url_filter(spark, pages, RULES, [("Spam.org",), (None,)], max_bytes)
    assert ("Join" in physical_plan(result)) == (max_bytes == 0)
    assert_rows(result, [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages])


def test_empty_tables(spark):
    assert run_url_filter(spark, [], RULES, []).isEmpty()
    assert_rows(
        run_url_filter(spark, [(1, "a://b/c")], [], []), [(1, "b", "/c", None, "allow")]
    )


def test_bloom_cascade_is_compact_and_eliminates_false_positives(spark):
    all_keys_df = spark.range(60_000).select(
        "id", F.concat(F.lit("site-"), "id", F.lit(".example")).alias("key")
    )
    cascade = build_cascade(
        all_keys_df.filter("id % 12 = 0"), all_keys_df.union(all_keys_df)
    )
    assert len(cascade.levels) > 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5_000
    assert_rows(
        all_keys_df.filter(cascade.holds(F.col("key"))).select("id"),
        [(n,) for n in range(0, 60_000, 12)],
    )


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.1/pages.parquet").create_view("pages")
        assert_rows(
            url_verdicts(spark, f"{data_root}/sf0.1"),
            connection.sql(URL_VERDICTS_SQL).fetchall(),
        )
