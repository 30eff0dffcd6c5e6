import pytest
from pyspark.sql import functions as F

from rollbook.llm.bottom_k import BottomKSketcher, sketch_from_text, sketch_to_text
from tests.llm.support import (
    assert_no_python_or_cross_join,
    make_documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows, make_dataframe

SKETCHER = BottomKSketcher()


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_sketches(spark, pairs: list[tuple]) -> list[tuple]:
    texts = make_dataframe(spark, "a string, b string", pairs)
    sketches = texts.select(
        *(SKETCHER.sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    union_size = SKETCHER.distinct_shingles(SKETCHER.merge(a, b))
    return sketches.select(
        SKETCHER.resemblance(a, b), SKETCHER.containment(a, b), union_size
    ).collect()


@pytest.mark.parametrize(("length", "error"), [(60, 0), (4_000, 0.2)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, length, error
):
    words = generate_text(0, 2 * length).split()
    spans = [
        (0, length),
        (0, 2 * length),
        (length // 3, length),
        (length // 2, 2 * length),
        (length, 2 * length),
    ]
    pairs = [
        (" ".join(words[:length]), "\n".join(words[start:stop]).upper())
        for start, stop in spans
    ]
    for texts, (resemblance, containment, union_size) in zip(
        pairs, compare_sketches(spark, pairs)
    ):
        a, b = map(shingles, texts)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=error * 0.6)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert union_size == pytest.approx(len(a | b), rel=error)


def test_empty_and_incomparable_sketches(spark):
    pairs = [(None, " "), ("", "a"), ("a", ""), ("a", generate_text(1, 40_000))]
    assert [row[:2] for row in compare_sketches(spark, pairs)] == [
        (1, 1),
        (0, 1),
        (0, 0),
        (0, None),
    ]


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = generate_text(2, 3_000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3_000, 100)
    ] * 2
    chunk_sketches = SKETCHER.fingerprints(
        make_documents(spark, [*chunks, (1, None), (None, "a b"), (2, "")])
    )
    full_sketches = SKETCHER.fingerprints(
        make_documents(spark, [(1, " ".join(words)), (None, "a b"), (2, "")])
    )
    assert_rows(
        SKETCHER.merge_groups(chunk_sketches, ["doc_id"]),
        full_sketches.drop("n_shingles").collect(),
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_gets_a_sketch_that_round_trips_through_text(spark, rows):
    sketches = SKETCHER.fingerprints(make_documents(spark, rows))
    assert_no_python_or_cross_join(sketches)
    round_trips = sketch_from_text(sketch_to_text(F.col("sketch"))) == F.col("sketch")
    expected = [
        (doc_id, min(len(shingles(text)), SKETCHER.k), True) for doc_id, text in rows
    ]
    assert_rows(sketches.select("doc_id", F.size("sketch"), round_trips), expected)
