"""Entity resolution: determine which accounts belong to the same person.

All account pairs are scored without being enumerated. Each agreement level is equality on some key, so the number of
pairs with an agreement pattern can be derived from group sizes. Within a group, accounts with the same populated
fields have identical match evidence, so a single link decision covers all of them.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.analyses.duplicates import deduplicate
from rollbook.analyses.emails import classify_emails
from rollbook.functions.ipv4 import is_ipv4, leading_octets
from rollbook.functions.text import folded, null_if_empty
from rollbook.models.features import birthday_number, hash_or_null
from rollbook.models.match_weights import (
    MatchWeights,
    compute_exact_pattern_counts,
    fit_match_weights,
)
from rollbook.operators.components import connected_components
from rollbook.operators.frames import repartition_by_row_count, union_all, with_computed
from rollbook.operators.sieve import BloomFilter
from rollbook.operators.skew import find_frequent_keys, join_summary
from rollbook.workspace import materialize, materialize_and_measure

# Agreement levels of a field: missing in either account, different, equal on its first key, its first two, and so on.
MISSING, DIFFERENT = 0, 1
FIELDS = (
    ("name_word", "name_stem", "name"),
    ("mailbox_name", "mailbox"),
    ("birthday",),
    ("network", "ip_address"),
)
KEYS = tuple(itertools.chain(*FIELDS))
# A pattern holds the number of matching keys per field. Sets of fields are encoded as bitmasks.
_AGREEMENT_PATTERNS = tuple(
    itertools.product(*(range(len(keys) + 1) for keys in FIELDS))
)
_NUM_FIELD_SETS = 1 << len(FIELDS)
# For each pattern, the most specific matching key of each field that agrees.
_PATTERN_KEYS = tuple(
    {field: FIELDS[field][depth - 1] for field, depth in enumerate(pattern) if depth}
    for pattern in _AGREEMENT_PATTERNS
)
# Low-cardinality patterns with large groups, since a vocabulary, the calendar or the address space bounds their keys.
_COARSE_PATTERNS = [
    _PATTERN_KEYS.index(matched_keys)
    for matched_keys in ({}, {0: "name_word"}, {2: "birthday"}, {3: "network"})
]
_MEMBERSHIPS_PER_TASK = 500_000


def build_comparison_keys(members: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per id with its hashed comparison keys (null where missing) and any ``extra_columns``.

    ``x_Anna82`` and ``anna82z`` share a ``name_stem``, the longest run of letters plus trailing digits. Both share the
    ``name_word``, the letters only, with ``anna7``. ``mailbox_name`` is the email local part without dots or a +tag.
    """
    accounts = with_computed(
        classify_emails(deduplicate(members)),
        "name",
        null_if_empty(folded(F.col("name"))),
    )

    def build_sort_key(stem: Column, position: Column) -> Column:
        word = F.rtrim(stem, F.lit("0123456789"))
        return F.struct(
            F.length(word), -position, word.alias("word"), stem.alias("stem")
        )

    longest = F.array_max(
        F.transform(
            F.regexp_extract_all("name", F.lit(r"\p{L}+\d*"), 0), build_sort_key
        )
    )
    valid_ip = F.when(is_ipv4(F.col("ip_address")), F.col("ip_address"))
    keys = {
        "name_word": F.coalesce("longest.word", "name"),
        "name_stem": F.coalesce("longest.stem", "name"),
        "name": F.col("name"),
        "mailbox_name": F.replace(
            F.regexp_extract("mailbox", r"\A[^@+]*", 0), F.lit(".")
        ),
        "mailbox": F.col("mailbox"),
        "birthday": birthday_number(),
        "network": leading_octets(valid_ip, 3),
        "ip_address": valid_ip,
    }
    hashed_keys = (hash_or_null(value).alias(key) for key, value in keys.items())
    return with_computed(accounts, "longest", longest).select(
        "member_id", *hashed_keys, *extra_columns
    )


def populated_fields_mask() -> Column:
    """Return ``filled``, a bitmask of the non-null fields in a row from :func:`build_comparison_keys`."""
    bits = (
        F.col(key_names[0]).isNotNull().cast("int") * (1 << bit)
        for bit, key_names in enumerate(FIELDS)
    )
    return sum(bits).alias("filled")


def with_value_frequencies(keys: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``others``, the number of accounts with each ``value`` of a ``key`` (an index into ``KEYS``), minus one.

    Counts cover all accounts, but a Bloom filter drops nearly all unrequested values before the shuffle.
    """
    value_hash = F.xxhash64("key", "value")
    account_values = keys.select(
        F.posexplode(F.array(*KEYS)).alias("key", "value")
    ).dropna()
    bloom_filter = BloomFilter(
        materialize(values.select(value_hash.alias("tag")).distinct()), "tag"
    )
    grouped = bloom_filter.sift(
        account_values.withColumn("tag", value_hash), "tag"
    ).groupBy("value", "key")
    return join_summary(
        values, grouped.agg((F.count("*") - 1).alias("others")), ["value", "key"]
    )


def build_group_memberships(keys: DataFrame) -> DataFrame:
    """Return one row per account and ``pattern``, with the ``group`` of accounts that agree on at least that pattern.

    Multi-field patterns are omitted where the group is known to be a singleton. For multi-field patterns, ``parts``
    holds the corresponding single-field group keys.
    """
    simple_memberships = (
        _pattern_memberships(keys, pattern)
        for pattern, matched_keys in enumerate(_PATTERN_KEYS)
        if len(matched_keys) < 2
    )
    return union_all([*simple_memberships, _multi_field_memberships(keys)])


def _group_key(pattern: int) -> Column:
    return F.xxhash64(F.lit(pattern), *_PATTERN_KEYS[pattern].values())


def _pattern_memberships(keys: DataFrame, pattern: int) -> DataFrame:
    for key in _PATTERN_KEYS[pattern].values():
        keys = keys.filter(F.col(key).isNotNull())
    return keys.select(
        "member_id",
        populated_fields_mask(),
        F.lit(pattern).alias("pattern"),
        _group_key(pattern).alias("group"),
    )


def _multi_field_memberships(keys: DataFrame) -> DataFrame:
    """Build group memberships for multi-field patterns, pruning patterns that an account cannot share.

    Agreement on several fields requires the first keys of every field pair to agree. That is rare, so those six patterns are counted first.
    """
    field_pairs = list(itertools.combinations(range(len(FIELDS)), 2))
    blocking_patterns = [
        _PATTERN_KEYS.index({field: FIELDS[field][0] for field in field_pair})
        for field_pair in field_pairs
    ]
    shared_groups = _find_shared_groups(
        union_all(_pattern_memberships(keys, pattern) for pattern in blocking_patterns),
        "group",
    )
    bloom_filter = BloomFilter(materialize(shared_groups.select("group")), "group")
    shared_mask = F.lit(0)
    for bit, pattern in enumerate(blocking_patterns):
        has_first_key, has_second_key = (
            F.col(key).isNotNull() for key in _PATTERN_KEYS[pattern].values()
        )
        keys = bloom_filter.mark(
            keys,
            F.when(has_first_key & has_second_key, _group_key(pattern)),
            f"shared_{bit}",
        )
        shared_mask += F.col(f"shared_{bit}").cast("int") * (1 << bit)

    required_masks = [
        sum(
            1 << field_pairs.index(field_pair)
            for field_pair in itertools.combinations(matched_keys, 2)
        )
        for matched_keys in _PATTERN_KEYS
    ]
    patterns_by_mask = [
        [
            pattern
            for pattern, required in enumerate(required_masks)
            if required and required & mask == required
        ]
        for mask in range(1 << len(field_pairs))
    ]
    candidate_patterns = F.from_json(F.lit(str(patterns_by_mask)), "array<array<int>>")[
        F.col("shared")
    ]
    single_field_keys = F.array(
        *(
            _group_key(_PATTERN_KEYS.index({field: key}))
            for field, key_names in enumerate(FIELDS)
            for key in key_names
        )
    )
    parts = []
    for field in range(len(FIELDS)):
        key_index_by_pattern = _array_literal(
            [
                KEYS.index(matched_keys[field]) if field in matched_keys else -1
                for matched_keys in _PATTERN_KEYS
            ],
            "int",
        )
        parts.append(F.get("singles", key_index_by_pattern[F.col("pattern")]))
    return (
        with_computed(keys, "shared", shared_mask)
        .filter(F.col("shared") > 0)
        .select(
            "member_id",
            populated_fields_mask(),
            "shared",
            single_field_keys.alias("singles"),
        )
        .withColumn("pattern", F.explode(candidate_patterns))
        .withColumns({"group": F.xxhash64("pattern", *parts), "parts": F.array(*parts)})
        .drop("shared", "singles")
    )


def _find_shared_groups(memberships: DataFrame, *group_columns: str) -> DataFrame:
    """Return groups of more than one account, with their ``size`` and ``kinds`` (counts per populated-fields mask).

    Large groups are pre-aggregated before the shuffle. Nearly all others are singletons, so their rows are
    shuffled once without pre-aggregation and counted afterwards.
    """
    is_coarse = F.col("pattern").isin(_COARSE_PATTERNS)
    fine_memberships = memberships.filter(~is_coarse)
    is_hot_key, row_count = find_frequent_keys(fine_memberships, "group", 1_000) or (
        F.lit(False),
        fine_memberships.count(),
    )
    small_group_rows = repartition_by_row_count(
        fine_memberships.filter(~is_hot_key).select(*group_columns, "filled"),
        _MEMBERSHIPS_PER_TASK,
        row_count,
        "group",
    )
    counts = F.array(
        *(
            F.sum((F.col("filled") == mask).cast("int"))
            for mask in range(_NUM_FIELD_SETS)
        )
    )
    groups = union_all(
        subset.groupBy(*group_columns).agg(
            counts.alias("kinds"), F.count("*").alias("size")
        )
        for subset in (small_group_rows, memberships.filter(is_coarse | is_hot_key))
    )
    kinds = F.transform(
        "kinds",
        lambda count, mask: F.struct(mask.alias("filled"), count.alias("accounts")),
    )
    return groups.filter(F.col("size") > 1).withColumn(
        "kinds", F.filter(kinds, lambda kind: kind.accounts > 0)
    )


def _array_literal(values: list[float], element_type: str) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def pair_account_kinds(memberships: DataFrame) -> DataFrame:
    """Return all ordered pairs (``one``, ``other``) of account kinds per group from :func:`build_group_memberships`.

    A kind holds a ``filled`` bitmask and its number of ``accounts``; a group has at most 16. ``commonness`` is the sum,
    over the group's matching values, of the log of the number of other accounts with that value.
    """
    groups = materialize(_find_shared_groups(memberships, "pattern", "group", "parts"))
    simple_groups = groups.filter(F.col("parts").isNull()).withColumn(
        "commonness", F.log(F.col("size") - 1)
    )
    parts = groups.select(
        "pattern", "group", "kinds", F.posexplode("parts").alias("field", "part")
    )
    log_frequencies = (
        F.max(F.when(F.col("field") == field, F.col("commonness")).otherwise(0))
        for field in range(len(FIELDS))
    )
    multi_field_groups = materialize(
        parts.join(
            simple_groups.select(F.col("group").alias("part"), "commonness").hint(
                "merge"
            ),
            "part",
        )
        .groupBy("pattern", "group", "kinds")
        .agg(sum(log_frequencies).alias("commonness"))
    )
    kind_pairs = union_all([simple_groups, multi_field_groups]).withColumn(
        "one", F.explode("kinds")
    )
    kind_pairs = kind_pairs.select(
        "pattern", "group", "commonness", "one", F.explode("kinds").alias("other")
    )
    return kind_pairs.withColumn(
        "comparable", F.col("one.filled").bitwiseAND(F.col("other.filled"))
    )


def count_patterns(kind_pairs: DataFrame, size: int) -> np.ndarray:
    """Count the pairs among ``size`` accounts that have each exact combination of agreement levels."""
    is_same_kind = (F.col("one") == F.col("other")).cast("int")
    ordered_pair_count = F.sum(
        F.col("one.accounts").cast("decimal(19, 0)")
        * (F.col("other.accounts") - is_same_kind)
    )
    cumulative_counts = np.zeros([len(keys) + 2 for keys in FIELDS], dtype=object)
    for pattern, comparable_mask, count in (
        kind_pairs.groupBy("pattern", "comparable").agg(ordered_pair_count).collect()
    ):
        levels = [
            [DIFFERENT + depth] if depth else range(1 + (comparable_mask >> field & 1))
            for field, depth in enumerate(_AGREEMENT_PATTERNS[pattern])
        ]
        cumulative_counts[np.ix_(*levels)] += int(count) // 2
    cumulative_counts.flat[0] = math.comb(size, 2)
    return compute_exact_pattern_counts(cumulative_counts)


def _match_odds(
    weights: MatchWeights,
    non_null_counts: list[int],
    pattern: tuple[int, ...],
    comparable_mask: int,
) -> float:
    """Return the odds that two accounts are the same person, assuming no other account shares their matching values.

    A field that is populated in both but disagrees is evidence against a match. A field missing in either is ignored.
    """
    odds = weights.prior / (1 - weights.prior)
    for field, (depth, m_probs, u_probs) in enumerate(
        zip(pattern, weights.matching, weights.chance)
    ):
        if depth:
            odds *= m_probs[DIFFERENT + depth] * max(non_null_counts[field] - 1, 1)
        elif comparable_mask >> field & 1:
            odds *= m_probs[DIFFERENT] / u_probs[DIFFERENT]
    return odds


def _build_match_edges(
    memberships: DataFrame,
    kind_pairs: DataFrame,
    mixture: list[MatchWeights],
    non_null_counts: list[int],
    min_probability: float,
) -> DataFrame:
    """Build an edge from each account to the smallest id of every kind in its group that meets the match threshold.

    Rare values are stronger evidence than common ones, so a proxy IP or a placeholder mailbox carries little weight.
    """
    cases = itertools.product(_AGREEMENT_PATTERNS, range(_NUM_FIELD_SETS))
    log_odds_lookup = [
        math.log(
            sum(_match_odds(weights, non_null_counts, *case) for weights in mixture)
        )
        for case in cases
    ]
    log_odds = _array_literal(log_odds_lookup, "double")[
        F.col("pattern") * _NUM_FIELD_SETS + F.col("comparable")
    ] - F.col("commonness")
    matches = kind_pairs.filter(
        (F.col("pattern") > 0)
        & (log_odds >= math.log(min_probability / (1 - min_probability)))
    )
    matches = materialize(
        matches.select(
            "pattern", "group", "one.filled", F.col("other.filled").alias("target")
        )
    )
    memberships = memberships.filter(
        F.col("pattern").isin(matches.agg(F.collect_set("pattern")).first()[0])
    )
    candidates = materialize(
        BloomFilter(matches, "group").sift(
            memberships.select("member_id", "group", "filled"), "group"
        )
    )
    representatives = candidates.groupBy("group", F.col("filled").alias("target")).agg(
        F.min("member_id").alias("first")
    )
    targets = matches.join(representatives, ["group", "target"])
    edges = candidates.join(targets, ["group", "filled"]).filter(
        F.col("member_id") != F.col("first")
    )
    return (
        edges.select(F.least("member_id", "first"), F.greatest("member_id", "first"))
        .toDF("a", "b")
        .distinct()
    )


def resolve_persons(members: DataFrame, *, min_probability: float = 0.9) -> DataFrame:
    """Return each id with ``person_id``, the smallest id of the same person, and that person's number of ``accounts``.

    Two accounts are linked if their match probability is at least ``min_probability``; links are transitive.
    Two match classes are fitted, so that the many pairs within bursts of scripted accounts don't dominate the weights
    for ordinary duplicate accounts.
    """
    non_null_counts = F.array(*(F.count(key_names[0]) for key_names in FIELDS))
    keys, metrics = materialize_and_measure(
        build_comparison_keys(members), size=F.count("*"), filled=non_null_counts
    )
    memberships = build_group_memberships(keys)
    kind_pairs = pair_account_kinds(memberships)
    mixture = fit_match_weights(
        count_patterns(kind_pairs, metrics["size"]),
        metrics["size"],
        kinds=2,
        missing_level=MISSING,
    )
    components = connected_components(
        _build_match_edges(
            memberships, kind_pairs, mixture, metrics["filled"], min_probability
        )
    )
    return keys.join(components, F.col("member_id") == F.col("node"), "left").select(
        "member_id",
        F.coalesce("component", "member_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("accounts"),
    )
