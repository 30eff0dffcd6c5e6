"""A small edge-case data set sampled from boundary values, with many nulls, duplicates and ties.

All names, addresses and malformed lines are synthetic test data.
"""

import datetime
import random

from rollbook.schema import MEMBER_COLUMNS

NEW_YEAR_EPOCH = 1_577_836_800
SECONDS_PER_DAY = 86_400

IDS = [-3, 0, *range(1, 60), 2**40, 2**63 - 1, -(2**63)]
NAMES = [
    *(
        "ann",
        "Ann",
        " ann ",
        "anna",
        "an",
        "enn",
        "nan",
        "a",
        "b",
        "",
        " ",
        "null",
        None,
    ),
    *(
        "Änn",
        "änn",
        "a🦊n",
        "ann🦊",
        "～",
        "🦊",
        'say "hi", ann',
        '"',
        "back\\slash",
        "x" * 300,
        "x" * 301,
    ),
]
LOCAL_PARTS = [
    "ann@",
    "Ann@",
    " ann@",
    "bob@",
    "@",
    "ann@@",
    "ann@old@",
    "a@b@c@",
    "@@@",
    "Änn@",
    "",
]
DOMAINS = [
    *(
        "gmail.example",
        "gmail.example",
        "gmail.example ",
        "GMAIL.EXAMPLE",
        "gmial.example",
        "gov.gmail.example",
    ),
    *("yahoo.example", "hotmail.example", "hotmail.yahoo.zz", "gmail", "", "@", "."),
    *(
        "x.example.edu",
        "x.edu.zz",
        "x.edu.zz ",
        "a.edu.b.edu.zz",
        "edu.zz",
        "eduardo.example",
    ),
    *("x.example.gov", "x.gov.zz", "x.gov.edu", "é.edu.gov"),
]
MISSPELT_DOMAINS = ["gmil.example", "yah🦊o.example", "x.gvo.zz", "hotmail.exam"]
IP_ADDRESSES = [
    *["10.1.2.3"] * 12,
    *(
        "10.1.2.4",
        "10.1.2.4",
        "10.1.2",
        "10.1.3.0",
        "10.255.0.1",
        "0.0.0.0",
        "10.1.2.256",
        "10.01.2.3",
    ),
    *(
        "191.0.2.1",
        "192.0.2.1",
        " 192.0.2.1",
        "0192.0.2.1",
        "+192 .0",
        "223",
        "224.0.0.1",
        "-200.1",
        "１９２.0",
    ),
    *(
        "10.1.2.3\n",
        "10.1.2.3:80",
        "10.1.2.3.4",
        "::1",
        "unknown",
        "...",
        ".",
        " ",
        "",
        None,
    ),
]
TIMESTAMPS = [
    *(
        NEW_YEAR_EPOCH + offset
        for offset in (-1, 0, 0, 1, 599, 600, 601, 1_200, 1_801, 2_401, 3_599, 3_600)
        * 3
    ),
    *(
        NEW_YEAR_EPOCH + offset
        for offset in (
            SECONDS_PER_DAY - 1,
            SECONDS_PER_DAY,
            SECONDS_PER_DAY + 1,
            2 * SECONDS_PER_DAY,
            7 * SECONDS_PER_DAY,
            7 * SECONDS_PER_DAY + 1,
            59 * SECONDS_PER_DAY,
            425 * SECONDS_PER_DAY,
        )
    ),
    *(None, 0, -1, 1, 2**32 - 1, 2**32, NEW_YEAR_EPOCH * 1_000, 2**63 - 1, -(2**63)),
    *(-62_135_596_801, -62_135_596_800, 253_402_300_799, 253_402_300_800),
]
BIRTHDAYS = [
    *[(1, 1, 1990)] * 8,
    *(
        (2, 1, 1990),
        (29, 2, 2000),
        (29, 2, 1900),
        (31, 2, 1990),
        (31, 12, 1899),
        (1, 1, 2020),
        (2, 1, 2020),
    ),
    *(
        (0, 0, 0),
        (32, 1, 1990),
        (1, 13, 1990),
        (1, 1, 0),
        (1, 1, 2**31 - 1),
        (-(2**31), 1, 1990),
    ),
    *((None, 1, 1990), (1, None, 1990), (1, 1, None)),
]
COUNTS = [None, -1, 0, 0, 1, 1, *range(2, 14), 2**31 - 1]
MALFORMED_NUMBERS = [
    "n/a",
    "7.0",
    " 7",
    "7 ",
    "+7",
    "007",
    "1e3",
    ".5",
    "-",
    "9" * 20,
    str(2**31),
    "٧",
    '""',
    '"7"',
]
NON_DATA_LINES = [
    "",
    "  ",
    "\t",
    ",",
    "," * 10,
    "# exported by hand",
    ", ".join(MEMBER_COLUMNS),
]
FILE_NAMES = [
    "a.csv",
    "B 100%+1.csv",
    "_c=é.csv",
    "007",
    "no_header.csv",
    "blank_header.csv",
]
# Files with lines that CSV readers tend to skip or split, and their expected rows as (file, id, name, malformed flag).
EDGE_CASE_FILES = {
    "blank.csv": ["", "1,ann,,,,,,,,,0", "2,bob,,,,,,,,,0"],
    "tab.csv": [",".join(MEMBER_COLUMNS), "\t", " "],
    "returns.csv": [",".join(MEMBER_COLUMNS) + "\r", "3,c\rd,,,,,,,,,0\r", "\r"],
}
EDGE_CASE_MEMBERS = [
    ("blank.csv", 1, "ann", False),
    ("blank.csv", 2, "bob", False),
    ("tab.csv", None, None, True),
    ("returns.csv", 3, "c\rd", False),
]


def _random_member(rng: random.Random, member_id: int | None) -> dict:
    email = (
        None if rng.random() < 0.05 else rng.choice(LOCAL_PARTS) + rng.choice(DOMAINS)
    )
    referrer = rng.choice(
        [None, 0, 1, 1, 999, member_id, *rng.sample(IDS, 5), rng.randrange(100, 110)]
    )
    values = [
        member_id,
        rng.choice(NAMES),
        email,
        rng.choice(TIMESTAMPS),
        rng.choice(IP_ADDRESSES),
        rng.choice(COUNTS),
    ]
    return dict(
        zip(
            MEMBER_COLUMNS,
            [*values, *rng.choice(BIRTHDAYS), rng.choice(COUNTS), referrer],
        )
    )


def _drop_random_fields(rng: random.Random, member: dict) -> dict:
    keep_rate = rng.choice([0, 0.2, 1, 1])
    return {
        name: value
        for name, value in member.items()
        if name == "member_id" or rng.random() < keep_rate
    }


def _random_increments(rng: random.Random, master: list[dict]) -> list[dict]:
    ids = [None, None, *[1] * 20, *IDS[::3], *range(100, 130)]
    records = [
        _drop_random_fields(rng, _random_member(rng, rng.choice(ids)))
        for _ in range(300)
    ]
    records += rng.sample(records, 30) + rng.sample(master, 10)
    batches = [rng.choice([-2, 0, 1, 7]) for _ in records]
    # Batch 4 is a no-op between batches 1 and 7, and row ids are independent of batch order.
    records, batches = [*records, {"name": "no id"}], [*batches, 4]
    row_ids = rng.sample(range(-300_000, 300_000), len(records))
    base_time = datetime.datetime(2020, 1, 2)
    delays = [
        datetime.timedelta(seconds=seconds)
        for seconds in (-SECONDS_PER_DAY, 0, 1e-6, 600, 30 * SECONDS_PER_DAY)
    ]
    return [
        {
            "row_id": row_id,
            "batch_no": batch_no,
            "received_at": base_time + rng.choice(delays),
            **record,
        }
        for row_id, batch_no, record in zip(row_ids, batches, records)
    ]


def _csv_field(rng: random.Random, value: object) -> str:
    if isinstance(value, str):
        text = value.replace("\n", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
    if rng.random() < 0.03:
        return rng.choice(MALFORMED_NUMBERS)
    return "" if value is None else str(value)


def _csv_line(rng: random.Random, headers: list[str]) -> str:
    if rng.random() < 0.15:
        return rng.choice(NON_DATA_LINES)
    member = _drop_random_fields(rng, _random_member(rng, rng.choice([None, *IDS])))
    fields = [_csv_field(rng, member.get(name.strip(' "').lower())) for name in headers]
    return ",".join(rng.choice([*[fields] * 8, fields[:4], [*fields, "extra"]]))


def _random_lines(rng: random.Random, vary_headers: bool = False) -> list[tuple]:
    lines = [("only_header.csv", 1, ",".join(MEMBER_COLUMNS))]
    for file_name in FILE_NAMES:
        headers = [f" {name}" for name in MEMBER_COLUMNS]
        if vary_headers:
            headers = rng.sample(
                [*headers, "NAME ", "Signature", "", '"posts"', "İP_ADDRESS"], 12
            )
        if file_name != "no_header.csv":
            lines.append(
                (
                    file_name,
                    1,
                    " " if file_name == "blank_header.csv" else ",".join(headers),
                )
            )
        lines += [
            (file_name, line_no, _csv_line(rng, headers)) for line_no in range(2, 24)
        ]
    return rng.sample(lines, len(lines))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of the edge-case data set, keyed by table name."""
    rng = random.Random(seed)
    master = [_random_member(rng, member_id) for member_id in IDS]
    for member_index, referrer_index in {10: 11, 11: 12, 12: 10, 13: 12}.items():
        master[member_index]["referred_by"] = IDS[referrer_index]
    export = [
        _random_member(rng, rng.choice([None, 1, *IDS[::2], *range(100, 400)]))
        for _ in range(400)
    ]
    export += rng.sample(master, 25)
    export += rng.sample(export, 60)
    export += [{"email": f"ann@{domain}"} for domain in MISSPELT_DOMAINS]
    return {
        "members": export,
        "existing_members": master,
        "member_increments": _random_increments(rng, master),
        "member_labels": [
            (member_id, rng.randrange(2)) for member_id in [*IDS[::2], 999]
        ],
        "pair_reviews": [
            (index, *pair, index % 2)
            for index, pair in enumerate(zip(IDS, [*IDS[2:], 999]))
        ],
        "export_lines": _random_lines(rng),
        "initial_lines": _random_lines(rng),
        "increment_lines": _random_lines(rng),
        "legacy_lines": _random_lines(rng, vary_headers=True),
    }
