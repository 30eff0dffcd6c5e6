import random

import numpy as np
import pytest
import xxhash

from rollbook.llm.hamming_trie import find_hamming_edges
from rollbook.llm.queries import simhash_groups
from rollbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    make_documents,
    collect_preserved_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    components,
    make_dataframe,
    collect_rows,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_components(
    values: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    return components(
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= max_distance
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = hamming_components({value for _, value in fingerprints}, 3)

    def get_min_doc_id(group: frozenset[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(groups.get(value, {value})))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_task_keys"), [(0, 999), (3, 999), (3, 40), (4, 60), (6, 999)]
)
def test_trie_join_components_match_brute_force(
    spark, configure, max_distance, max_task_keys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_values = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(300))]
    values = {
        *base_values,
        *(
            flip_random_bits(value, max_distance + rng.randint(0, 1))
            for value in base_values
        ),
    }
    dense_cluster = [
        flip_random_bits(base_values[2], max_distance + 2) for _ in range(300)
    ]
    values |= {
        *dense_cluster,
        *(flip_random_bits(value, max_distance) for value in dense_cluster),
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(to_signed_int64(value),) for value in values] * 2
    )
    edges = collect_rows(
        find_hamming_edges(fingerprints_df, max_distance, max_task_keys)
    )
    assert components(
        (a % (1 << 64), b % (1 << 64)) for a, b in edges
    ) == hamming_components(values, max_distance)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    edges = collect_rows(find_hamming_edges(spark.range(4096).toDF("fingerprint"), 3))
    assert len(edges) < 4 * 4096 and len(components(edges)[0]) == 4096


def test_groups_match_brute_force(spark):
    rows = edge_case_rows() + [
        (100 + n, generate_text(3, 1_000 + 6 * n)) for n in range(30)
    ]
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert len({value for _, value, group_id in expected if group_id == 100}) > 3
    assert_rows(near_duplicate_groups(make_documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 3_000) for seed in range(4))
    expected = [(1, None), (4, a), (7, b), (7, c), (None, d)]
    duplicates = [
        (2, ""),
        (3, " "),
        (5, a.replace(" ", "\n")),
        (6, f"{a} more"),
        (None, a),
        (7, b),
        (None, d),
    ]
    assert_same_rows(
        collect_preserved_documents(
            drop_near_duplicates(make_documents(spark, duplicates + expected))
        ),
        expected,
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(read_parquet_rows(medium_dir))
    ]
    assert_rows(simhash_groups(spark, medium_dir), expected)
