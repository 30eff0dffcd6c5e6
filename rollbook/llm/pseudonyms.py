"""Format-preserving pseudonyms for personal data, with built-in functions only.

A value that passes its format's validation is read as a row of symbols, each with its own range. A keyed Feistel
network permutes the rows of that shape, and the result is written back in the value's layout, with new check
digits. So a pseudonym is a valid value of the same kind, equal values get equal pseudonyms in all documents however
they are spaced, and different values get different ones. No table of values is kept and nothing is shuffled.
"""

import datetime
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import case_when, let
from rollbook.operators.frames import with_computed

FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 to 2099, as the two halves of a Feistel network.
_MIN_DATE = datetime.date(1900, 1, 1)
_ERAS, _DAYS_IN_ERA = 17, 4297
_YEARS = (1900, 2099)
_LEAP_YEARS_BY_FOUR = (1904 // 4, 2096 // 4)
_LEAP_DAY = "02-29"

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MMMM d, yyyy": _MONTH_PATTERN + r" [1-9]\d?, \d{4}",
    "d MMMM yyyy": r"[1-9]\d? " + _MONTH_PATTERN + r" \d{4}",
}
# Layouts that only some days can have: written for another day, the text would be read by a different layout.
_PARTIAL_DATE_LAYOUTS = {
    "dd/MM/yyyy": r"(?:1[3-9]|[23]\d)/\d\d/\d{4}",
    "d/M/yyyy": r"(?:1[3-9]|[23]\d)/[1-9]/\d{4}",
    "M/d/yyyy": r"(?:[1-9]/[1-9]\d?|1[0-2]/[1-9])/\d{4}",
    "d.M.yyyy": r"(?:[1-9]\.[1-9]\d?|[1-3]\d\.[1-9])\.\d{4}",
}
_EMAIL_PATTERN = r"[\p{L}\d._%+-]{1,64}+@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)++"
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_SSN_PATTERN = r"\d{3}-\d\d-\d{4}"
_IPV4_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
_PHONE_PATTERN = (
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|\+[2-9](?:[ -]?\d){7,14}"
)
# A value is no part of a longer word or number, except that a time of day may follow.
_LEFT_BOUNDARY_PATTERN = r"(?<![\p{L}\d])(?<!\d[.-])"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?=T\d\d:)|(?![\p{L}\d]|[.-]\d))"


class _PiiFormat(NamedTuple):
    """``symbols`` reads a matched text, and ``write`` puts other symbol values into its layout."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """One row per input row: ``doc_id``, the ``text`` with pseudonyms, and the ``kinds`` replaced, in their order.

    Replaced are card numbers with a right Luhn digit (the first digit stays), IBANs with right check digits (the
    letters stay), US social security numbers, IPv4 addresses, phone numbers (the country code stays), calendar
    dates from 1900 to 2099, and the ASCII letters and digits before the @ of e-mail addresses. All else, lookalikes
    that fail validation included, is left as it is. A null text stays null and has no kinds.

    A date whose layout depends on its value, such as 25/12/1987 or 3/4/1987, becomes one that is written alike. It
    stays linked among such layouts, but not with 1987-12-25. There, a 29 February only moves to another leap year.

    Whoever has the key can undo this. It is part of the query plan, so guard the event logs like the key.
    """
    return _replace_pii(documents, key, direction=1)


def depseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """The inverse of :func:`pseudonymize`, with the same columns."""
    return _replace_pii(documents, key, direction=-1)


def _replace_pii(documents: DataFrame, key: str, direction: int) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pattern = (
        _LEFT_BOUNDARY_PATTERN
        + "(?:"
        + "|".join(form.pattern for form in _PII_FORMATS)
        + ")"
        + _RIGHT_BOUNDARY_PATTERN
    )
    text, values = F.col("text"), F.col("values")
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        matches, lambda match: _build_replacement(match, key, direction)
    )
    pieces = F.zip_with(
        F.split(text, pattern),
        values,
        lambda gap, value: F.concat_ws("", gap, value.text),
    )
    return with_computed(
        documents.select("doc_id", "text"), "values", replacements
    ).select(
        "doc_id",
        F.when(F.size(values) > 0, F.array_join(pieces, ""))
        .otherwise(text)
        .alias("text"),
        F.array_compact(values.kind).alias("kinds"),
    )


def _build_replacement(match: Column, key: str, direction: int) -> Column:
    """A struct of ``kind`` and ``text``. A match that is not valid has no kind and keeps its text."""

    def replace(number: Column) -> Column:
        def by_format(part: Callable[[_PiiFormat], Column]) -> Column:
            return case_when(
                (number == index, part(form)) for index, form in enumerate(_PII_FORMATS)
            )

        kind = by_format(lambda form: F.lit(form.kind))
        permuted = let(
            by_format(lambda form: form.symbols(match)),
            lambda row: _feistel(row, key, kind, direction),
        )
        written = let(
            permuted, lambda values: by_format(lambda form: form.write(match, values))
        )
        return F.struct(
            kind.alias("kind"),
            F.when(number.isNull(), match).otherwise(written).alias("text"),
        )

    valid_format = case_when(
        (match.rlike(f"^(?:{form.pattern})$"), F.when(form.is_valid(match), index))
        for index, form in enumerate(_PII_FORMATS)
    )
    return let(valid_format, replace)


def _feistel(symbols: Column, key: str, tweak: Column, direction: int) -> Column:
    """The permuted values. Each step adds a keyed hash of one half to the other half, symbol by symbol."""

    def mix(values: Column, step: Column) -> Column:
        def stays(position: Column) -> Column:
            return position % 2 == step % 2

        def moved(digest: Column, value: Column, position: Column) -> Column:
            low = symbols[position].low
            size = symbols[position].size
            shift = F.pmod(F.xxhash64(digest, position), size).cast("int")
            return F.when(stays(position), value).otherwise(
                low + F.pmod(value - low + direction * shift, size)
            )

        half = F.filter(values, lambda _, position: stays(position)).cast(
            "array<string>"
        )
        keyed = F.sha2(
            F.concat_ws(":", F.lit(key), tweak, F.size(values), step, half), 256
        )
        return let(
            keyed,
            lambda digest: F.transform(
                values, lambda value, position: moved(digest, value, position)
            ),
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), symbols.value, mix
    )


def _make_symbol(value: Column, *ranges: tuple[int, int]) -> Column:
    """A ``value`` with the ``low`` end and ``size`` of the range that it lies in. One outside all never changes."""
    value = value.cast("int")
    low = case_when(
        (value.between(first, last), F.lit(first)) for first, last in ranges
    )
    size = case_when(
        (value.between(first, last), F.lit(last - first + 1)) for first, last in ranges
    )
    return F.struct(
        value.alias("value"),
        low.otherwise(value).alias("low"),
        size.otherwise(1).alias("size"),
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(text: Column) -> Column:
    return F.split(text, r"\D").cast("array<int>")


def _digit_symbols(digits: Column, kept: Column | int = 0) -> Column:
    """Digits of which the first ``kept`` never change."""

    def symbol(digit: Column, position: Column) -> Column:
        low = F.when(position < kept, digit).otherwise(0)
        size = F.when(position < kept, 1).otherwise(10)
        return F.struct(digit.alias("value"), low.alias("low"), size.alias("size"))

    return F.transform(digits, symbol)


def _replace_digits(text: Column, digits: Column) -> Column:
    """The text with these digits in place of its own."""
    return F.array_join(
        F.zip_with(
            F.split(text, r"\d"), digits, lambda gap, digit: F.concat_ws("", gap, digit)
        ),
        "",
    )


def _replace_numbers(text: Column, numbers: Column) -> Column:
    """A text of numbers and one kind of separator, with other numbers in the same widths."""
    fields = F.zip_with(
        F.split(text, r"\D"),
        numbers,
        lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
    )
    return F.call_function("array_join", fields, F.regexp_extract(text, r"\D", 0))


def _luhn_remainder(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits), lambda digit, position: digit * (position % 2 + 1)
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def _is_valid_card(text: Column) -> Column:
    return (_luhn_remainder(_extract_digits(text)) == 0) & ~text.startswith("0")


def _card_symbols(text: Column) -> Column:
    return _digit_symbols(_extract_digits(F.left(text, F.length(text) - 1)), kept=1)


def _format_card(text: Column, digits: Column) -> Column:
    check = F.pmod(-_luhn_remainder(F.array_append(digits, 0)), F.lit(10))
    return _replace_digits(text, F.array_append(digits, check))


def _iban_remainder(text: Column) -> Column:
    rotated = F.replace(
        F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))), F.lit(" ")
    )
    values = F.transform(
        F.split(rotated, ""), lambda sign: F.conv(sign, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda rest, value: (rest * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _is_valid_iban(text: Column) -> Column:
    return (_iban_remainder(text) == 1) & F.substring(text, 3, 2).between("02", "98")


def _iban_symbols(text: Column) -> Column:
    return _digit_symbols(_extract_digits(F.substr(text, F.lit(5))))


def _format_iban(text: Column, digits: Column) -> Column:
    check = 98 - _iban_remainder(_replace_digits(text, F.concat(F.lit([0, 0]), digits)))
    return _replace_digits(
        text, F.concat(_extract_digits(F.lpad(check.cast("string"), 2, "0")), digits)
    )


def _ssn_symbols(text: Column) -> Column:
    area, group, serial = (_extract_numbers(text)[index] for index in range(3))
    return F.array(
        _make_symbol(area, (1, 665), (667, 899)),
        _make_symbol(group, (1, 99)),
        _make_symbol(serial, (1, 9999)),
    )


def _ipv4_symbols(text: Column) -> Column:
    return F.transform(
        _extract_numbers(text),
        lambda octet: _make_symbol(octet, (0, 9), (10, 99), (100, 255)),
    )


def _make_range_validator(
    symbols: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: F.forall(symbols(text), lambda symbol: symbol.size > 1)


def _phone_symbols(text: Column) -> Column:
    """A number without a country code counts as North American. Other codes have up to three digits."""
    full = F.when(text.startswith("+"), text).otherwise(F.concat(F.lit("+1"), text))
    return _digit_symbols(
        _extract_digits(full), kept=F.when(full.startswith("+1"), 1).otherwise(3)
    )


def _format_phone(text: Column, digits: Column) -> Column:
    return _replace_digits(
        text, F.when(text.startswith("+"), digits).otherwise(F.slice(digits, 2, 10))
    )


def _local_part_chars(address: Column) -> Column:
    return F.split(F.substring_index(address, "@", 1), "")


def _email_symbols(address: Column) -> Column:
    def symbol(sign: Column) -> Column:
        code = F.ascii(F.when(sign.between("A", "Z"), F.lower(sign)).otherwise(sign))
        return _make_symbol(code, (ord("0"), ord("9")), (ord("a"), ord("z")))

    return F.transform(_local_part_chars(address), symbol)


def _format_email(address: Column, codes: Column) -> Column:
    def sign(old: Column, code: Column) -> Column:
        return (
            F.when(code > 127, old)
            .when(old.between("A", "Z"), F.upper(F.char(code)))
            .otherwise(F.char(code))
        )

    mailbox = F.array_join(F.zip_with(_local_part_chars(address), codes, sign), "")
    return F.concat_ws("@", mailbox, F.substring_index(address, "@", -1))


def _make_date_format(layout: str, pattern: str) -> _PiiFormat:
    def symbols(text: Column) -> Column:
        day = F.datediff(F.try_to_date(text, layout), F.lit(_MIN_DATE))
        era = F.floor(day / _DAYS_IN_ERA)
        day_in_era = day % _DAYS_IN_ERA
        return F.array(
            _make_symbol(era, (0, _ERAS - 1)),
            _make_symbol(day_in_era, (0, _DAYS_IN_ERA - 1)),
        )

    def write(_: Column, values: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_MIN_DATE), values[0] * _DAYS_IN_ERA + values[1]), layout
        )

    return _PiiFormat("date", pattern, _make_range_validator(symbols), symbols, write)


def _date_shape(day: datetime.date) -> tuple[bool, bool, bool]:
    """Which fields need two digits, and whether the day is too large for a month."""
    return day.month > 9, day.day > 9, day.day > 12


def _make_partial_date_format(layout: str, pattern: str) -> _PiiFormat:
    """The symbols are the day's place among those of its shape in a common year, and the year."""
    days = sorted(
        (_MIN_DATE + datetime.timedelta(number) for number in range(365)),
        key=_date_shape,
    )
    shapes = [_date_shape(day) for day in days]
    places = [
        (bisect_left(shapes, shape) + 1, bisect_right(shapes, shape))
        for shape in dict.fromkeys(shapes)
    ]

    def calendar() -> Column:
        return F.split(
            F.lit(" ".join([*(f"{day:%m-%d}" for day in days), _LEAP_DAY])), " "
        )

    def is_valid(text: Column) -> Column:
        return F.year(F.try_to_date(text, layout)).between(*_YEARS)

    def date_symbols(date: Column) -> Column:
        day = F.substring(date.cast("string"), 6, 5)
        year = F.year(date)
        years = F.when(
            day == _LEAP_DAY, _make_symbol(year / 4, _LEAP_YEARS_BY_FOUR)
        ).otherwise(_make_symbol(year, _YEARS))
        return F.array(
            let(
                F.array_position(calendar(), day),
                lambda place: _make_symbol(place, *places),
            ),
            years,
        )

    def write(_: Column, values: Column) -> Column:
        day = F.element_at(calendar(), values[0])
        year = F.when(day == _LEAP_DAY, values[1] * 4).otherwise(values[1])
        return F.date_format(F.concat_ws("-", year, day).cast("date"), layout)

    return _PiiFormat(
        "date",
        pattern,
        is_valid,
        lambda text: let(F.try_to_date(text, layout), date_symbols),
        write,
    )


def _always_valid(_: Column) -> Column:
    return F.lit(True)


_PII_FORMATS = (
    _PiiFormat("email", _EMAIL_PATTERN, _always_valid, _email_symbols, _format_email),
    _PiiFormat("iban", _IBAN_PATTERN, _is_valid_iban, _iban_symbols, _format_iban),
    _PiiFormat("card", _CARD_PATTERN, _is_valid_card, _card_symbols, _format_card),
    _PiiFormat(
        "ssn",
        _SSN_PATTERN,
        _make_range_validator(_ssn_symbols),
        _ssn_symbols,
        _replace_numbers,
    ),
    _PiiFormat(
        "ipv4",
        _IPV4_PATTERN,
        _make_range_validator(_ipv4_symbols),
        _ipv4_symbols,
        _replace_numbers,
    ),
    _PiiFormat("phone", _PHONE_PATTERN, _always_valid, _phone_symbols, _format_phone),
    *(
        _make_partial_date_format(layout, pattern)
        for layout, pattern in _PARTIAL_DATE_LAYOUTS.items()
    ),
    *(_make_date_format(layout, pattern) for layout, pattern in _DATE_LAYOUTS.items()),
)
