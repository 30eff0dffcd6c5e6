"""Tests for PII pseudonymization. All personal data is synthetic."""

import datetime
import re

import pytest

from rollbook.llm.pseudonyms import pseudonymize, depseudonymize
from rollbook.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_texts
from tests.llm.support import (
    assert_no_python_or_cross_join,
    make_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import assert_rows

KEY = "a key for the tests"
PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "10.200.3.44": "ipv4",
    "+1 (974) 555-3436": "phone",
    "974.555.3436": "phone",
    "+44 20 7946 0958": "phone",
    "Ann.Lee90@mail.example.com": "email",
    "ann.lee90@mail.example.com": "email",
    "rené.1@example.org": "email",
    "2020-02-29": "date",
    "2020/02/29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
    "25/12/1987": "date",
    "29/02/2020": "date",
    "25/3/1987": "date",
    "3/25/1987": "date",
    "25.3.1987": "date",
    "3/4/1987": "date",
    "11/4/1987": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
}
NON_PII_VALUES = [
    "4111111111111112",
    "0000000000000000",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "123-00-6789",
    "10.256.3.44",
    "1.2.3.4.5",
    "2021-02-29",
    "1899-12-31",
    "2100-01-01",
    "13/13/2020",
    "x4111111111111111",
    "0.4111111111111111",
    "ann@localhost",
    "Version 2.0.",
    "12345",
    "29/02/1900",
    "31/4/1987",
    "2/30/1987",
    "3/4/1899",
    "1.3.4.1987",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, tuple[str, list[str]]]:
    values = [*PII_VALUES, *NON_PII_VALUES]
    result = pseudonymize(
        make_documents(
            spark, [(n, f"é😀 ({value}).") for n, value in enumerate(values)]
        ),
        KEY,
    )
    assert_no_python_or_cross_join(result)
    return {
        values[row.doc_id]: (re.fullmatch(r"é😀 \((.*)\)\.", row.text)[1], row.kinds)
        for row in result.collect()
    }


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("value", PII_VALUES)
def test_pii_value_is_replaced_with_format_preserved(replaced, value):
    pseudonym, kinds = replaced[value]
    assert kinds == [PII_VALUES[value]]
    assert pseudonym != value
    assert shape(pseudonym) == shape(value) or "February" in value


@pytest.mark.parametrize("value", NON_PII_VALUES)
def test_non_pii_value_is_unchanged(replaced, value):
    assert replaced[value] == (value, [])


def test_pseudonyms_have_valid_check_digits(replaced):
    for value, kind in PII_VALUES.items():
        pseudonym = replaced[value][0].replace(" ", "")
        if kind == "card":
            luhn_terms = [
                int(digit) * (1 + index % 2)
                for index, digit in enumerate(reversed(extract_digits(pseudonym)))
            ]
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36)) for char in pseudonym[4:] + pseudonym[:4]
                    )
                )
                % 97
                == 1
            )


def test_equal_values_get_consistent_pseudonyms_across_formats(replaced):
    pseudonyms = {value: text for value, (text, _) in replaced.items()}
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (974) 555-3436"]) == "1" + extract_digits(
        pseudonyms["974.555.3436"]
    )
    assert (
        pseudonyms["Ann.Lee90@mail.example.com"].lower()
        == pseudonyms["ann.lee90@mail.example.com"]
    )
    day = datetime.date.fromisoformat(pseudonyms["2020-02-29"])
    assert pseudonyms["02/29/2020"] == f"{day:%m/%d/%Y}"
    assert pseudonyms["February 29, 2020"] == f"{day:%B} {day.day}, {day.year}"
    day = datetime.datetime.strptime(pseudonyms["25/3/1987"], "%d/%m/%Y")
    assert pseudonyms["3/25/1987"] == f"{day.month}/{day.day}/{day.year}"
    assert pseudonyms["25.3.1987"] == f"{day.day}.{day.month}.{day.year}"


def test_pseudonyms_are_a_permutation_of_the_value_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    pseudonyms = (
        pseudonymize(make_documents(spark, [(1, " ".join(addresses))]), KEY)
        .first()
        .text.split()
    )
    assert sorted(pseudonyms) == addresses
    assert sum(old == new for old, new in zip(addresses, pseudonyms)) < 10


def test_date_pseudonyms_do_not_collide_across_formats(spark):
    days = [
        datetime.date(year, 1, 1) + datetime.timedelta(offset)
        for year in (1900, 2096)
        for offset in range(366)
    ]
    date_formats = (
        "{0:%d/%m/%Y}",
        "{0:%m/%d/%Y}",
        "{0.day}/{0.month}/{0.year}",
        "{0.month}/{0.day}/{0.year}",
    )
    date_formats += ("{0:%d.%m.%Y}", "{0.day}.{0.month}.{0.year}")
    dates = sorted(
        {date_format.format(day) for date_format in date_formats for day in days}
    )
    _, text, kinds = pseudonymize(
        make_documents(spark, [(1, " ".join(dates))]), KEY
    ).first()
    assert len(set(text.split())) == len(kinds) == len(dates)
    assert shape(text) == shape(" ".join(dates))
    assert sum(old == new for old, new in zip(dates, text.split())) < 10
    assert (
        depseudonymize(make_documents(spark, [(1, text)]), KEY).first().text.split()
        == dates
    )


def test_depseudonymize_restores_text_only_with_correct_key(spark):
    text = "; ".join([*PII_VALUES, *NON_PII_VALUES])
    pseudonymized = make_documents(
        spark, [pseudonymize(make_documents(spark, [(1, text)]), KEY).first()[:2]]
    )
    assert depseudonymize(pseudonymized, KEY).first().text == text
    assert depseudonymize(pseudonymized, "another key").first().text != text


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    assert_rows(
        pseudonymize(make_documents(spark, rows), KEY), [(*row, []) for row in rows]
    )


def test_query_replaces_pii_and_leaves_other_texts_unchanged(
    spark, configure, small_dir
):
    configure({PSEUDONYM_KEY_SETTING: KEY})
    texts = {
        row.doc_id: row.text for row in pseudonymized_texts(spark, small_dir).collect()
    }
    pii_pattern = r"\S+@\S+\.com|\d+\.\d+\.\d+\.\d+|\+1 \(\d+\) [\d-]+"
    matches = [
        (doc_id, value)
        for doc_id, text in read_parquet_rows(small_dir)
        for value in re.findall(pii_pattern, text)
    ]
    assert (
        matches and [value for doc_id, value in matches if value in texts[doc_id]] == []
    )
    assert all(
        texts[doc_id] == text
        for doc_id, text in read_parquet_rows(small_dir)
        if not re.search(r"\d\d|@", text)
    )
