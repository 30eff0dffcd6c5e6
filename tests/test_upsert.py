import random

import pytest
from pyspark.errors import NumberFormatException

from rollbook.operators.unordered_upsert import (
    merge_positioned,
    extract_patch_values,
    positioned_patches,
)
from rollbook.operators.upsert import apply_patches, latest_rows, latest_values, upsert
from rollbook.workspace import materialize
from tests.support import assert_rows, make_dataframe

SCHEMA = "id bigint, label string, amount int"
ORDERED_SCHEMA = f"{SCHEMA}, batch int, row int"


@pytest.fixture(params=[1, 20], ids=["keys are ordinary", "keys are hot"])
def either_kind_of_key(request, configure):
    configure({"spark.sql.shuffle.partitions": request.param})


@pytest.mark.usefixtures("either_kind_of_key")
@pytest.mark.parametrize("merge", [upsert, apply_patches])
class TestBothUpserts:
    def test_updates_existing_keys_and_inserts_new_keys(self, spark, merge):
        master = make_dataframe(spark, SCHEMA, [(1, "kept", 1), (2, "old", 2)])
        increment = make_dataframe(spark, SCHEMA, [(2, "new", 20), (3, "added", 3)])
        assert_rows(
            merge(master, increment, "id"),
            [(1, "kept", 1), (2, "new", 20), (3, "added", 3)],
        )

    def test_zero_and_empty_string_overwrite_but_null_does_not(self, spark, merge):
        master = make_dataframe(spark, SCHEMA, [(1, "old", 5), (2, "old", 5)])
        increment = make_dataframe(spark, SCHEMA, [(1, None, 0), (2, "", None)])
        assert_rows(merge(master, increment, "id"), [(1, "old", 0), (2, "", 5)])

    def test_null_keys_never_match(self, spark, merge):
        master = make_dataframe(spark, SCHEMA, [(None, "old", 1)])
        increment = make_dataframe(spark, SCHEMA, [(None, "new", None)])
        assert_rows(
            merge(master, increment, "id"), [(None, "old", 1), (None, "new", None)]
        )

    def test_normalizes_column_names_and_casts_to_master_schema(self, spark, merge):
        master = make_dataframe(spark, SCHEMA, [(1, "old", 1)])
        increment = make_dataframe(
            spark,
            "` AMOUNT` string, `note` string, `id ` string",
            [("7", "extra", "1")],
        )
        merged = merge(master, increment, "id")
        assert merged.dtypes == master.dtypes
        assert_rows(merged, [(1, "old", 7)])
        assert_rows(
            merge(master, increment, "id", keep_extra=True), [(1, "old", 7, "extra")]
        )

    def test_supports_arbitrary_column_names(self, spark, merge):
        schema = "`user.name` string, old int, new int, `the id` string"
        master = make_dataframe(spark, schema, [("a", 1, 2, "k")])
        increment = make_dataframe(spark, schema, [("b", None, 3, "k")])
        merged = merge(master, increment, "the id")
        assert merged.columns == master.columns
        assert_rows(merged, [("b", 1, 3, "k")])

    def test_malformed_number_raises(self, spark, merge):
        increment = make_dataframe(spark, "id string, amount string", [("1", "many")])
        with pytest.raises(NumberFormatException):
            merge(
                make_dataframe(spark, SCHEMA, [(1, "old", 1)]), increment, "id"
            ).collect()

    def test_increment_requires_key_column(self, spark, merge):
        with pytest.raises(ValueError, match="no key column"):
            merge(
                make_dataframe(spark, SCHEMA, []),
                make_dataframe(spark, "label string", []),
                "id",
            )


@pytest.mark.usefixtures("either_kind_of_key")
def test_duplicate_keys_produce_one_row_per_matching_pair(spark):
    master = make_dataframe(
        spark, SCHEMA, [(1, "a", 0), (1, "b", 0), (2, "twice", 0), (2, "twice", 0)]
    )
    increment = make_dataframe(
        spark,
        SCHEMA,
        [(1, None, 1), (1, None, 2), (1, None, 2), (3, "new", 3), (3, "new", 3)],
    )
    matched_rows = [(1, label, amount) for label in "ab" for amount in (1, 2, 2)]
    assert_rows(
        upsert(master, increment, "id"),
        matched_rows + [(2, "twice", 0), (3, "new", 3)] * 2,
    )


def test_patched_rows_include_previous_values(spark):
    master = make_dataframe(spark, SCHEMA, [(1, "untouched", 1), (2, "old", None)])
    patches = make_dataframe(spark, SCHEMA, [(2, None, 2), (3, "new", 3)])
    patched = apply_patches(master, patches, "id", only_patched=True, before="before")
    assert {row.id: row.before for row in patched.collect()} == {
        2: (2, "old", None),
        3: None,
    }


def test_latest_values_skips_nulls_and_latest_rows_preserves_them(spark):
    df = make_dataframe(
        spark,
        ORDERED_SCHEMA,
        [(1, "first", 1, 1, 9), (1, "second", None, 2, 1), (1, None, None, 2, 2)],
    )
    assert_rows(
        latest_values(df, ["id"], ["label", "amount"], ["batch", "row"]),
        [(1, "second", 1)],
    )
    assert_rows(latest_rows(df, "id", ["batch", "row"]), [(1, None, None, 2, 2)])


def test_positioned_patches_are_order_independent_and_idempotent(spark):
    rng = random.Random(1)
    master = [(key, "stored", key) for key in range(8)]
    rows = [
        (
            rng.randrange(4, 14),
            rng.choice([None, "", f"v{row}"]),
            rng.choice([None, 0, row]),
            rng.randrange(3),
            row,
        )
        for row in range(60)
    ]
    expected = {key: values for key, *values in master}
    for key, *updates, _, _ in sorted(rows, key=lambda row: row[-2:]):
        expected[key] = [
            old if new is None else new
            for old, new in zip(expected.get(key, updates), updates)
        ]

    def build_patches(batch):
        return positioned_patches(
            make_dataframe(spark, ORDERED_SCHEMA, batch),
            "id",
            ["label", "amount"],
            ["batch", "row"],
        )

    target_df, updates = make_dataframe(spark, SCHEMA, master), build_patches([])
    for batch in (rows[40:], rows[:20], rows[10:50]):
        updates = materialize(merge_positioned(updates, build_patches(batch), "id"))
        target_df = materialize(
            apply_patches(target_df, extract_patch_values(updates, "id"), "id")
        )
    assert_rows(target_df, [(key, *values) for key, values in expected.items()])
