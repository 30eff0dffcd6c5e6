"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from rollbook.llm import decontamination
from rollbook.llm.decontamination import decontaminate, find_leaks
from rollbook.llm.queries import benchmark_leaks
from tests.llm.support import (
    assert_no_python_or_cross_join,
    make_documents,
    collect_preserved_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, physical_plan

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the old mill while {1} rides a bike. If {2} then walks back another {5} {7}, "
    "how much farther than {3} did the walker go?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 3, 12, "km", "km")
PASSAGE = generate_text(1, 50)
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, PASSAGE),
    (3, "why do große owls hoot"),
    (4, "1 2 3 4 5 6 7 8 9"),
    (5, "so what"),
]
ITEMS += [(6, None), (7, ""), (None, generate_text(2, 20))]
CASES = {
    "exact": (ITEM, [(1, False)]),
    "upper case": (ITEM.upper(), [(1, False)]),
    "lower case, other spacing": (ITEM.lower().replace(" ", " \n "), [(1, False)]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Raj", "Mia Li", "Raj", "Mia Li", "1,5", "six", "miles", "miles"
        ),
        [(1, True)],
    ),
    "roles mixed up": (
        QUESTION_TEMPLATE.format("Raj", "Mia", "Leo", "Raj", 4, 7, "miles", "hours"),
        [],
    ),
    "a part": (" ".join(PASSAGE.split()[20:33]), [(2, False)]),
    "a phrase": (" ".join(PASSAGE.split()[20:30]), []),
    "two items, one twice": (f"{PASSAGE} {ITEM} {PASSAGE}", [(1, False), (2, False)]),
    "short item": ("WHY DO GROSSE OWLS HOOT?", [(3, False)]),
    "only slots": ("1 2 3 4 5 6 7 8 9", [(4, False)]),
    "other numbers alone": ("9 8 7 6 5 4 3 2 1", []),
    "too short to tell": ("so what", []),
    "item without id": (generate_text(2, 20), [(None, False)]),
}


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 1 << 14, 0], ids=["index", "keys", "nothing"]
)
def test_finds_leaks_by_template_and_consistent_slots(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, f"{generate_text(50, 30)} {text} {generate_text(51, 30)}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    result = find_leaks(make_documents(spark, rows), make_benchmark(spark, ITEMS))
    assert_no_python_or_cross_join(result)
    leaks = {list(CASES)[row.doc_id]: row.leaks for row in result.collect()}
    actual = {
        case: [(leak.item_id, leak.reparameterised) for leak in case_leaks]
        for case, case_leaks in leaks.items()
    }
    assert actual == {case: expected for case, (_, expected) in CASES.items()}
    assert [
        leaks[case][0].coverage for case in ("exact", "other values", "a part")
    ] == [1, 1, 13 / 50]


def test_windows_are_prefiltered_before_shuffle_join_with_large_index(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 1 << 14)
    monkeypatch.setattr(decontamination, "materialize", lambda df: df)
    plan = physical_plan(
        find_leaks(make_documents(spark, [(1, ITEM)]), make_benchmark(spark, ITEMS))
    )
    expected_order = (
        "SortMergeJoin [key",
        "Exchange hashpartitioning(key",
        "LeftSemi, BuildRight",
        "regexp_extract_all",
    )
    assert sorted(expected_order, key=plan.index) == list(expected_order)


def test_finds_copies_regardless_of_case_and_surrounding_text(spark):
    story = "Tom buys a lamp at the fair and later Tom sells it to a friend of Tom"
    items = [
        (1, story),
        (2, "did ann meet bob in rome or in oslo"),
        (3, "Who Wrote The Old Mill Song"),
    ]
    copies = [
        (1, story.title()),
        (1, story.swapcase()),
        (1, "Tom Buys a Lamp at the Fair and Later Tom Sells It to a Friend of Tom"),
        (1, f"Next Question {story} Answer Below"),
        (2, "Did Ann meet Bob in Rome or in Oslo?"),
        (3, "Nobody knows who wrote the Old Mill song."),
    ]
    clean_rows = [(4, "Tom Buys A Lamp"), (4, "Who Sang The New River Ballad")]
    result = find_leaks(
        make_documents(spark, copies + clean_rows), make_benchmark(spark, items)
    ).collect()
    expected = [(item_id, [(item_id, 1.0, False)]) for item_id, _ in copies] + [
        (4, []),
        (4, []),
    ]
    assert (
        sorted((row.doc_id, list(map(tuple, row.leaks))) for row in result) == expected
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (9, ITEM),
        (9, ITEM),
        (None, PASSAGE),
        (30, f"{generate_text(30, 40_000)} {PASSAGE}"),
    ]
    result = decontaminate(
        make_documents(spark, edge_case_rows() + contaminated_rows),
        make_benchmark(spark, ITEMS),
    )
    assert_same_rows(collect_preserved_documents(result), edge_case_rows())


def test_empty_tables(spark):
    assert find_leaks(make_documents(spark, []), make_benchmark(spark, ITEMS)).isEmpty()
    assert find_leaks(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    ).collect() == [(1, [])]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    items = [
        text.casefold()
        for text, in read_parquet_rows(medium_dir, "benchmark", ("text",))
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_parquet_rows(medium_dir)
        if any(map(text.casefold().__contains__, items))
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids
