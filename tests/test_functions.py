"""Tests for column expressions. All addresses and malformed fields are synthetic."""

import csv
import datetime
import io
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rollbook.functions import csv_fields, dates, emails, ipv4
from rollbook.functions.text import folded
from tests.support import make_dataframe, collect_rows


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    df = make_dataframe(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("value", column_fn(F.col("value"))))) == expected


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_corrected_email_keeps_repairs_or_nulls_address(spark):
    expected = {
        "ann@x.example": "ann@x.example",
        " Ann@X.example ": " Ann@X.example ",
        "@x.example": "@x.example",
        "ann@@x.example": "ann@x.example",
        "ann@gma@gmail.example": "ann@gmail.example",
        "a@b@c": "a@c",
        "a@b@c@d": "a@b@d",
        "@@@a": "@@a",
        **dict.fromkeys(
            ["ann.x@example", "ann@", "a@b@", "a@@@", "ann.example", "", None]
        ),
    }
    assert_maps(spark, emails.corrected_email, expected)


def test_corrected_email_matches_reference_for_all_short_inputs(spark):
    def correct_email(email: str) -> str | None:
        parts = email.split("@")
        if len(parts) > 2:
            del parts[-2]
            return "@".join(parts) if any(parts[1:]) else None
        return email if len(parts) == 2 and "." in parts[1] else None

    assert_maps(
        spark,
        emails.corrected_email,
        {text: correct_email(text) for text in all_texts("é@.\n", 7)},
    )


def test_email_domain_ends_at_next_at_sign(spark):
    assert_maps(
        spark,
        emails.email_domain,
        {"a@x.example": "x.example", "a@b@d": "b", "@@a": "", None: None},
    )


def test_domain_provider_uses_first_matching_rule(spark):
    expected = {
        "gmail.example": "Gmail",
        "notgmail.example": "Gmail",
        "yahoo.gmail.example.edu": "Gmail",
        "hotmail.yahoo.zz": "Yahoo",
        "hotmail.example": "Hotmail",
        "x.example.edu": ".edu",
        "x.edu.example.edu": ".edu",
        "x.edu.a.edu.zz": ".edu.a.edu.zz",
        "x.edu.example.gov": ".edu.example.gov",
        "x.example.gov": ".gov",
        "é.gov.zz": ".gov.zz",
        **dict.fromkeys(["GMAIL.EXAMPLE", "eduardo.example", "edu.zz", ""], "Others"),
        None: None,
    }
    assert_maps(spark, emails.domain_provider, expected)


def test_repair_outcome_classifies_every_case(spark):
    expected = {
        None: "missing",
        "": "missing",
        "ann": "no_at",
        "a.b@c": "no_dot",
        "a@b.zz": "kept",
        "a@b@": "no_domain",
        "a@b@c": "repaired",
        "a@b@c@d": "still_broken",
    }
    assert_maps(spark, emails.repair_outcome, expected)


def test_is_class_c_matches_first_octet_192_to_223(spark):
    expected = {f"{octet}.0.2.1": 192 <= octet <= 223 for octet in range(300)}
    expected |= dict.fromkeys(["200", " 200 .1", "+200.1", "000200.1", "\t200\n"], True)
    expected |= dict.fromkeys(
        ["-200.1", "2000.1", "20 0.1", "2e2.1", "２００.1", "9" * 30, "unknown", ""],
        False,
    )
    assert_maps(spark, ipv4.is_class_c, expected)


def test_is_ipv4_requires_four_canonical_octets(spark):
    expected = {f"10.0.0.{octet}": octet < 256 for octet in range(300)}
    expected |= dict.fromkeys(
        [
            "10.0.0",
            "10.0.0.1.1",
            "10.0.0.01",
            " 10.0.0.1",
            "10.0.0.1\n",
            "10.0.*.*",
            "",
        ],
        False,
    )
    assert_maps(spark, ipv4.is_ipv4, expected)


def test_network_label_accepts_any_non_empty_string(spark):
    expected = {
        "10.1.2.3": "10.1.2.x",
        "10.1": "10.1.x",
        "unknown": "unknown.x",
        "...": "...x",
        "": None,
        None: None,
    }
    assert_maps(spark, ipv4.network_label, expected)


def test_utc_year_returns_year_or_null_when_out_of_range(spark):
    expected = {
        0: 1970,
        -1: 1969,
        1_577_836_799: 2019,
        1_577_836_800: 2020,
        -62_135_596_800: 1,
        253_402_300_799: 9999,
        **dict.fromkeys([-62_135_596_801, 253_402_300_800, 2**63 - 1, -(2**63), None]),
    }
    assert_maps(spark, dates.utc_year, expected, "bigint")


@pytest.mark.parametrize(
    ("birthday", "age"),
    [
        ((28, 2, 2000), 21),
        ((29, 2, 2000), 20),
        ((28, 2, 2021), 0),
        ((1, 1, 1900), 121),
        ((1, 3, 2021), None),
        ((29, 2, 1900), None),
        ((31, 12, 1899), None),
        ((0, 0, 0), None),
        ((1, 1, 2**31 - 1), None),
    ],
)
def test_age_counts_completed_years(spark, birthday, age):
    member_df = make_dataframe(
        spark, "bday_day int, bday_month int, bday_year int", [birthday]
    )
    assert collect_rows(
        member_df.select(dates.age_on(F.lit(datetime.date(2021, 2, 28))))
    ) == [(age,)]


def test_normalization_only_trims_spaces_and_lowercases_ascii(spark):
    assert_maps(
        spark,
        folded,
        {
            " Ann B ": "ann b",
            "\tANN": "\tann",
            "ÄNN": "Änn",
            "İK": "İk",
            "": "",
            None: None,
        },
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    def to_csv_line(fields: tuple[str, ...]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = [
        *itertools.product(all_texts('a,"\\', 3), repeat=2),
        ('"' * 50_000, " é ", "x," * 50_000, "$1"),
    ]
    assert_maps(
        spark,
        csv_fields.split_fields,
        {to_csv_line(fields): list(fields) for fields in records},
    )


def test_integer_cast_accepts_only_in_range_digits_with_optional_sign(spark):
    expected = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**31 - 1): 2**31 - 1,
        str(-(2**31)): -(2**31),
    }
    expected |= dict.fromkeys(
        [str(2**31), "7.0", " 7", "7 ", "1e3", "n/a", "-", "٧", "", None]
    )
    assert_maps(
        spark, lambda field: csv_fields.cast_field(field, IntegerType()), expected
    )


def test_infers_narrowest_field_type(spark):
    examples = {
        "int": ["0", "-7"],
        "bigint": [str(2**31), str(-(2**63))],
        "double": [str(2**63), "7.", ".5", "+1.5e-3", "1E5"],
        "string": [".", "e5", "1e", "1.2.3", " 7", "NaN"],
    }
    expected = {
        value: csv_fields.INFERRED_TYPES.index(dtype)
        for dtype, values in examples.items()
        for value in values
    }
    assert_maps(spark, csv_fields.narrowest_type, expected)
