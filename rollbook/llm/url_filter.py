"""Filter URLs against allowlists and blocklists of any size without joining the pages to the lists.

Each URL is expanded into candidate lookup keys: a host suffix followed by a path prefix. The keys of all pages form
the universe of a Bloom filter cascade, which then gives exact membership tests without shuffling the pages.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and path and is allowed.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. An empty or null rule path matches all paths; any other must start with a
    slash. The longest match wins, with ties broken by the longer host and then by block over allow. Rules without a
    host or verdict are ignored. If no rule matches, ``rule`` is null and the page is blocked only if its host or a
    parent domain is a ``host`` in ``blocked_hosts``. That lookup ignores any username, port or trailing dot.

    If a list's cascade would exceed ``max_bytes``, the lookup falls back to a join with the same result.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lowercase(host).alias("host"), path.alias("path"))
    rules = _entries(rules.filter(F.col("verdict").isin(ALLOW, BLOCK)))
    block_rules = rules.filter(F.col("verdict") == BLOCK)

    candidates = _candidate_keys(rules, F.col("host"))
    classified = _with_matched_keys(
        urls, "fitting", candidates, rules, _explode_keys(urls, candidates), max_bytes
    )
    classified = classified.withColumn("rule", _longest_key(F.col("fitting")))
    classified = _with_matched_keys(
        classified,
        "blocking",
        F.array_compact(F.array("rule")),
        block_rules,
        rules,
        max_bytes,
    )
    is_blocked = F.size("blocking") > 0
    if blocked_hosts is not None:
        blocklist = _entries(
            blocked_hosts.select(
                "host", F.lit("").alias("path"), F.lit(BLOCK).alias("verdict")
            )
        )
        candidates = _candidate_keys(blocklist, _extract_domain(F.col("host")))
        classified = _with_matched_keys(
            classified,
            "listings",
            candidates,
            blocklist,
            _explode_keys(urls, candidates),
            max_bytes,
        )
        is_blocked |= F.col("rule").isNull() & (F.size("listings") > 0)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _lowercase(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_domain(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::\d*+)?\z", "")


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _entries(rules: DataFrame) -> DataFrame:
    """Return each rule's lookup ``key``, ``verdict`` and shape: its host label count (``labels``) and ``path_length``."""
    host = _lowercase(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    shape = (
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return materialize(
        rules.filter(F.col("host") != "").select(
            F.concat(host, path).alias("key"), "verdict", *shape
        )
    )


def _candidate_keys(entries: DataFrame, host: Column) -> Column:
    """Build a URL's lookup keys, one for each applicable shape (host label count and path length) in ``entries``.

    There are few enough shapes to collect to the driver: n distinct shapes require entries of about sqrt(n) bytes.
    """
    shapes = entries.select("labels", "path_length").distinct()
    shapes_json = shapes.agg(F.to_json(F.collect_list(F.struct("*")))).first()[0]
    path = F.col("path")
    applicable_shapes = F.filter(
        F.from_json(F.lit(shapes_json), "array<struct<labels int, path_length int>>"),
        lambda shape: (shape.path_length <= F.length(path))
        & (shape.labels <= _count_host_labels(host)),
    )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape.labels
        )
        return F.concat(host_suffix, F.left(path, shape.path_length))

    return F.transform(applicable_shapes, build_key)


def _explode_keys(df: DataFrame, keys: Column) -> DataFrame:
    return df.select(F.explode(keys).alias("key"))


def _with_matched_keys(
    df: DataFrame,
    output_col: str,
    keys: Column,
    entries: DataFrame,
    universe: DataFrame,
    max_bytes: int,
) -> DataFrame:
    """Add ``output_col`` with the subset of each row's ``keys`` that appear in ``entries``."""
    if cascade := build_cascade(entries, universe, max_bytes):
        return df.withColumn(output_col, cascade.members(keys))
    df = df.withColumn("keys", keys)
    lookup_keys = df.select("keys").distinct().withColumn("key", F.explode("keys"))
    matches = (
        lookup_keys.join(entries, "key", "left_semi")
        .groupBy("keys")
        .agg(F.collect_list("key").alias(output_col))
    )
    return (
        join_summary(df, matches, ["keys"], "left")
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .drop("keys")
    )


def _longest_key(keys: Column) -> Column:
    def with_sort_key(key: Column) -> Column:
        return F.struct(
            F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
        )

    return F.array_max(F.transform(keys, with_sort_key)).key
