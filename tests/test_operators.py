"""Tests for counting, ranking, comparison and search operators against simple reference results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rollbook.operators.compare import compare_tables
from rollbook.operators.frequency import (
    count_by,
    extreme_rows,
    sort_by_amount_desc,
    top_n_rows,
    top_with_ties,
    with_score_rank,
    with_count_rank,
)
from rollbook.operators.similarity import pairs_within_one_edit
from rollbook.operators.skew import apply_by_key_frequency, prefilter_duplicate_keys
from tests.support import assert_rows, edit_distance, make_dataframe, collect_rows

AMOUNTS_SCHEMA = "label string, amount bigint"


def test_count_by_counts_rows_or_sums_weights(spark):
    df = make_dataframe(spark, AMOUNTS_SCHEMA, [("a", 2), ("a", 3), (None, 4)])
    assert_rows(count_by(df, "label", "n"), [("a", 2), (None, 1)])
    assert_rows(count_by(df, "label", "n", weight="amount"), [("a", 5), (None, 4)])


def test_extreme_rows_keeps_all_ties(spark):
    df = make_dataframe(
        spark, AMOUNTS_SCHEMA, [("a", 3), ("b", 1), ("c", 3), ("d", 1), ("e", 2)]
    )
    assert_rows(extreme_rows(df, F.max), [("a", 3), ("c", 3)])
    assert_rows(extreme_rows(df, F.min), [("b", 1), ("d", 1)])
    assert_rows(extreme_rows(make_dataframe(spark, AMOUNTS_SCHEMA, []), F.max), [])


def test_sort_breaks_ties_by_label_with_nulls_last(spark):
    sorted_rows = [("z", 9), ("B", 2), ("a", 2), (None, 2), ("c", -1), ("d", None)]
    df = make_dataframe(spark, AMOUNTS_SCHEMA, reversed(sorted_rows))
    assert collect_rows(sort_by_amount_desc(df)) == sorted_rows
    assert collect_rows(top_n_rows(df, 2)) == [("z", 9, 1), ("B", 2, 2)]


def test_with_count_rank_adds_rank_and_cumulative_share(spark):
    amounts = random.Random(1).choices(range(1, 12), k=60)
    rows = [(str(i), amount) for i, amount in enumerate(amounts)]
    expected = [
        (
            label,
            amount,
            1 + sum(a > amount for a in amounts),
            sum(a for a in amounts if a >= amount) / sum(amounts),
        )
        for label, amount in rows
    ]
    assert_rows(
        with_count_rank(make_dataframe(spark, AMOUNTS_SCHEMA, rows), "amount"), expected
    )


def test_top_with_ties_keeps_ties_at_cutoff_rank(spark):
    rng = random.Random(2)
    rows = (
        [(rng.choice("aab"), rng.randrange(15)) for _ in range(80)]
        + [("tied", 1)] * 9
        + [("alone", 0)]
    )
    ranked_rows = [
        (group, amount, 1 + sum(g == group and a > amount for g, a in rows))
        for group, amount in rows
    ]
    top_df = top_with_ties(
        make_dataframe(spark, AMOUNTS_SCHEMA, rows), "label", "amount", 5
    )
    assert_rows(top_df, [row for row in ranked_rows if row[2] <= 5])


def test_compare_tables_uses_multiset_semantics(spark):
    actual_df = make_dataframe(
        spark, AMOUNTS_SCHEMA, [(None, None), ("a", 1), ("a", 1), ("", 2)]
    )
    expected_df = make_dataframe(
        spark,
        "amount bigint, label string",
        [(None, None), (1, "a"), (2, None), (2, None)],
    )
    assert_rows(
        compare_tables(actual_df, expected_df),
        [
            ("equal", 1, 1, 1),
            ("count_differs", 1, 2, 1),
            ("only_actual", 1, 1, 0),
            ("only_expected", 1, 0, 2),
        ],
    )


@pytest.mark.parametrize(
    "other",
    ["label string, amount int", "label string", f"{AMOUNTS_SCHEMA}, extra int"],
)
def test_compare_tables_rejects_schema_mismatch(spark, other):
    with pytest.raises(ValueError, match="columns differ"):
        compare_tables(
            make_dataframe(spark, AMOUNTS_SCHEMA, []), make_dataframe(spark, other, [])
        )


@pytest.mark.parametrize("rows_per_tile", [2, 1_000])
def test_finds_all_pairs_within_edit_distance_one(spark, rows_per_tile):
    rng = random.Random(3)
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("ab🦊", repeat=length)
    ]
    long_text = "".join(rng.choices("ab", k=150))
    texts += (
        ["ab"] * 9
        + ["abb"] * 5
        + [
            long_text,
            long_text + "a",
            long_text[1:],
            long_text[:70] + "c" + long_text[71:],
        ]
    )
    rows = [
        (key, int(rng.random() < 0.2), text)
        for key, text in enumerate(rng.sample(texts, len(texts)))
    ]
    expected = [
        (left_id, right_id, distance)
        for (left_id, left_group, left_text), (
            right_id,
            right_group,
            right_text,
        ) in itertools.combinations(rows, 2)
        if left_group == right_group
        and (distance := edit_distance(left_text, right_text)) <= 1
    ]
    df = make_dataframe(spark, "id bigint, kind int, word string", rows)
    assert_rows(
        pairs_within_one_edit(df, "id", "word", ["kind"], rows_per_tile=rows_per_tile),
        expected,
    )


def test_key_with_one_third_of_rows_is_treated_as_hot(spark):
    rows = [("hot" if i % 3 == 0 else f"key {i // 6}", i) for i in range(900)] + [
        (None, -1)
    ]
    routed_df = apply_by_key_frequency(
        make_dataframe(spark, AMOUNTS_SCHEMA, rows),
        "label",
        ordinary=lambda df: df.withColumn("is_hot", F.lit(False)),
        hot=lambda df: df.withColumn("is_hot", F.lit(True)),
    )
    assert_rows(routed_df.drop("is_hot"), rows)
    hot_keys, other_keys = (
        {row.label for row in routed_df.collect() if row.is_hot == flag}
        for flag in (True, False)
    )
    assert "hot" in hot_keys
    assert len(hot_keys) < 10
    assert hot_keys.isdisjoint(other_keys)


def test_prefilter_keeps_all_duplicate_key_rows_and_drops_most_unique_keys(spark):
    duplicate_rows = [("hot", i) for i in range(200)] + [("pair", 1), ("pair", 1)]
    unique_rows = [(f"lone {i}", i) for i in range(400)]
    candidates_df = prefilter_duplicate_keys(
        make_dataframe(spark, AMOUNTS_SCHEMA, duplicate_rows + unique_rows), "label"
    )
    assert_rows(
        candidates_df.filter(~F.col("label").startswith("lone")), duplicate_rows
    )
    assert candidates_df.count() < len(duplicate_rows) + 20


def test_with_score_rank_distinguishes_nearly_equal_scores(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    scores = [0.0] * 50 + [1 + i % 70 * 1e-9 for i in range(100)]
    ranked_df = with_score_rank(
        make_dataframe(spark, "id bigint, score double", enumerate(scores)), "score"
    )
    assert_rows(
        ranked_df,
        [
            (key, score, 1 + sum(other > score for other in scores))
            for key, score in enumerate(scores)
        ],
    )
