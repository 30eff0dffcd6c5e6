"""Tests for reading CSV directories from disk. All members and malformed lines are synthetic."""

import gzip

import pytest

from rollbook.schema import LINE_SCHEMA, MEMBER_COLUMNS
from rollbook.sources.csv_files import (
    read_csv,
    read_members,
    read_members_by_header,
    read_numbered_lines,
)
from rollbook.sources.csv_lines import header_deviations
from rollbook.sources.replay import replay_csv_files
from tests.awkward_data import EDGE_CASE_FILES, EDGE_CASE_MEMBERS
from tests.support import SPACED_HEADER, assert_rows, make_dataframe, write_files

ANN_CSV_LINE = "1,ann,ann@gmail.example,1500000000,10.0.0.1,5,1,2,1990,7,0"


def test_read_csv_returns_strings_or_inferred_types(spark, tmp_path):
    csv_dir = write_files(
        tmp_path,
        {"a.csv": ["id, note ", '1,"say ""hi"""'], "b.csv": ["id, note ", "2,a\\b"]},
    )
    assert read_csv(spark, csv_dir).dtypes == [("id", "string"), ("note", "string")]
    inferred_df = read_csv(spark, csv_dir, infer_types=True)
    assert inferred_df.dtypes == [("id", "int"), ("note", "string")]
    assert_rows(inferred_df, [(1, 'say "hi"'), (2, "a\\b")])


def test_read_members_applies_schema_by_position(spark, tmp_path):
    df = read_members(
        spark,
        write_files(
            tmp_path, {"a b%.csv": [SPACED_HEADER, ANN_CSV_LINE], "empty.csv": []}
        ),
    )
    assert_rows(
        df,
        [
            (
                "a b%.csv",
                1,
                "ann",
                "ann@gmail.example",
                1500000000,
                "10.0.0.1",
                5,
                1,
                2,
                1990,
                7,
                0,
                False,
            )
        ],
    )


def test_flags_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    expected_by_line = {
        '2,"b, ""b""",,,,3,,,,,': (2, 'b, "b"', 3, False),
        "3, c\\ ,,,,+3,,,,,": (3, " c\\ ", 3, False),
        '4,"",,,,"3",,,,,': (4, None, 3, False),
        "5,null,,,,3.0,,,,,": (5, "null", None, True),
        "6,short": (6, "short", None, True),
        "7,long,,,,3,,,,,,": (7, "long", 3, True),
        "# a note": (None, None, None, True),
        SPACED_HEADER: (None, " name", None, True),
    }
    df = read_members(
        spark,
        write_files(tmp_path, {"a.csv": [SPACED_HEADER, "", "  ", *expected_by_line]}),
    )
    assert_rows(
        df.select("member_id", "name", "posts", "malformed"), expected_by_line.values()
    )


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    content = f"\ufeff{SPACED_HEADER}\r\n{ANN_CSV_LINE}\r\n".encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    expected = [("a.csv", 1, 0), ("b.csv.gz", 1, 0)]
    for df in (
        read_members(spark, str(tmp_path)),
        read_members_by_header(spark, str(tmp_path))[0],
    ):
        assert_rows(df.select("file_name", "member_id", "referred_by"), expected)


def test_maps_columns_by_header_per_file(spark, tmp_path):
    files = {
        "whole.csv": [SPACED_HEADER, ANN_CSV_LINE],
        "odd.csv": [
            " POSTS ,Signature,name,Member_Id,name",
            "3,bye,bob,2,ignored",
            "4",
        ],
    }
    members_df, drift_df = read_members_by_header(spark, write_files(tmp_path, files))
    assert_rows(
        members_df.select("member_id", "name", "posts"),
        [(1, "ann", 5), (2, "bob", 3), (None, None, 4)],
    )
    missing = [
        name for name in MEMBER_COLUMNS if name not in ("member_id", "name", "posts")
    ]
    assert_rows(drift_df, [("whole.csv", [], []), ("odd.csv", missing, ["Signature"])])


def test_distinguishes_same_file_name_in_different_subdirectories(spark, tmp_path):
    write_files(tmp_path / "monday", {"a.csv": ["member_id,posts", "1,10"]})
    write_files(tmp_path / "tuesday", {"a.csv": ["posts,member_id", "20,2"]})
    df, _ = read_members_by_header(spark, str(tmp_path))
    assert_rows(
        df.select("file_name", "member_id", "posts"),
        [("monday/a.csv", 1, 10), ("tuesday/a.csv", 2, 20)],
    )
    assert_rows(
        read_numbered_lines(spark, str(tmp_path)).select("line_no"),
        [(1,), (2,), (1,), (2,)],
    )


def test_reads_file_split_across_partitions(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    lines = [
        SPACED_HEADER,
        *("" if i % 10 == 0 else f"{i},{'x' * (i % 40)}" for i in range(150)),
    ]
    files = {"large.csv": lines, "small.csv": lines[:3]}
    csv_dir = write_files(tmp_path, files)
    numbered_lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]
    expected_ids = [
        (name, int(line.split(",")[0]))
        for name, line_no, line in numbered_lines
        if line_no > 1 and line
    ]

    assert read_members(spark, csv_dir).rdd.getNumPartitions() > 5
    assert_rows(
        read_members(spark, csv_dir).select("file_name", "member_id"), expected_ids
    )
    assert_rows(
        read_members_by_header(spark, csv_dir)[0].select("file_name", "member_id"),
        expected_ids,
    )
    assert_rows(read_numbered_lines(spark, csv_dir), numbered_lines)


@pytest.mark.parametrize("lines_per_piece", [4, 1_000])
def test_replayed_lines_round_trip(spark, lines_per_piece):
    file_names = ["a.csv", "B 100%+1.csv", "_c=é.csv", "2020/01.csv"]
    lines = [
        (name, line_no, f'{name},"{line_no}" ')
        for name in file_names
        for line_no in range(1, 12)
    ]
    lines += [
        ("edges.csv", line_no, line)
        for line_no, line in enumerate(["", "\t", "a\rb", "c\r", " ", "d"], start=1)
    ]
    csv_dir = replay_csv_files(
        make_dataframe(spark, LINE_SCHEMA, reversed(lines)), lines_per_piece
    )
    assert_rows(read_numbered_lines(spark, csv_dir), lines)


def test_skips_only_first_line_and_blank_lines(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionNum": 1, "spark.sql.files.openCostInBytes": 0}
    )
    df = read_members(spark, write_files(tmp_path, EDGE_CASE_FILES))
    assert_rows(
        df.select("file_name", "member_id", "name", "malformed"), EDGE_CASE_MEMBERS
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"


def test_blank_or_absent_header_reports_all_columns_missing_and_unknown_columns_keep_case(
    spark,
):
    lines = [
        ("blank", 1, " "),
        ("blank", 2, ANN_CSV_LINE),
        ("absent", 2, ANN_CSV_LINE),
        ("more", 1, f"{SPACED_HEADER}, SIGNATURE,"),
    ]
    missing = [
        (file, name, "missing")
        for file in ("blank", "absent")
        for name in MEMBER_COLUMNS
    ]
    assert_rows(
        header_deviations(make_dataframe(spark, LINE_SCHEMA, lines)),
        [*missing, ("more", "SIGNATURE", "unknown")],
    )
