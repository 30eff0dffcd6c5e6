"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from rollbook.llm.queries import secret_spans
from rollbook.llm.secret_scan import STRONG_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    assert_no_python_or_cross_join,
    make_documents,
    collect_preserved_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import assert_rows, assert_same_rows

AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "madeUp/For+Tests0123" * 2
HEX_TOKEN = "0123456789abcdef" * 2
LINKED = {
    f"just {OPAQUE_TOKEN} here": [],
    "user: ann, host: db.example": [],
    "pwd=abc!": [],
    f"see https://docs.example/x?v={OPAQUE_TOKEN}": [],
    f"see https://git.example/commit/{HEX_TOKEN}": [("hex", HEX_TOKEN)],
    f"😀 {AWS_ACCESS_KEY} and {OPAQUE_TOKEN}": [
        ("access", AWS_ACCESS_KEY),
        ("opaque", OPAQUE_TOKEN),
    ],
    f"{OPAQUE_TOKEN}{' ' * 256}{AWS_ACCESS_KEY}": [
        ("opaque", OPAQUE_TOKEN),
        ("access", AWS_ACCESS_KEY),
    ],
    f"{OPAQUE_TOKEN}{' ' * 257}{AWS_ACCESS_KEY}": [("access", AWS_ACCESS_KEY)],
    f"{AWS_ACCESS_KEY}\n \n{OPAQUE_TOKEN}": [("access", AWS_ACCESS_KEY)],
    "[one]\nuser = ann\n[two]\npwd = abc!\n": [],
    "\n\nServer=db:1433;Uid=ann;Pwd=abc!": [
        ("endpoint", "db:1433"),
        ("user", "ann"),
        ("password", "abc!"),
    ],
    "postgres://ann:s3!x@db.example/shop": [
        ("user", "ann"),
        ("password", "s3!x"),
        ("endpoint", "db.example"),
    ],
    "login=ann password=abcdefgh": [("user", "ann"), ("assign", "abcdefgh")],
}


def strong_spans(text: str | None, whole: bool = False) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_regex_search(spark):
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        AWS_ACCESS_KEY,
        HEX_TOKEN,
        HEX_TOKEN[:12],
        "abc",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120))))
        for n in range(100, 400)
    ] + edge_case_rows()
    rows += [
        (5, "token: token: abcdefgh"),
        (5, f"é token={HEX_TOKEN} " * 3_000),
        (None, AWS_ACCESS_KEY),
        (None, AWS_ACCESS_KEY),
    ]
    result = find_secrets(make_documents(spark, rows))
    assert_no_python_or_cross_join(result)
    actual = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind in STRONG_KINDS])
        for row in result.collect()
    ]
    assert_same_rows(actual, [(doc_id, strong_spans(text)) for doc_id, text in rows])


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    texts = list(LINKED)
    actual = {
        texts[row.doc_id]: [
            (span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans
        ]
        for row in find_secrets(make_documents(spark, enumerate(texts))).collect()
    }
    assert actual == LINKED


def test_redaction_merges_overlaps_and_keeps_every_row(spark):
    secret_text, redacted_text = (
        f'😀 token = "x{HEX_TOKEN}y"\ufeff, {AWS_ACCESS_KEY}\ufeff',
        '😀 token = "#"\ufeff, #\ufeff',
    )
    unchanged = [*edge_case_rows(), (20, OPAQUE_TOKEN)]
    rows = [
        (20, secret_text),
        (20, secret_text),
        (None, f"{AWS_ACCESS_KEY} {OPAQUE_TOKEN}"),
        *unchanged,
    ]
    actual = collect_preserved_documents(
        redact_secrets(make_documents(spark, rows), "#")
    )
    assert_same_rows(
        actual, [(20, redacted_text), (20, redacted_text), (None, "# #"), *unchanged]
    )


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_strong_spans(spark, medium_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = strong_spans(text, whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_KINDS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_rows(
        secret_spans(spark, medium_dir),
        [build_expected_row(*row) for row in read_parquet_rows(medium_dir)],
    )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [
        f'😀 my_API_key" : "{HEX_TOKEN}"',
        f"token=short secret={AWS_ACCESS_KEY}",
        "login=ann password=abcdefgh",
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_strong = [
        "assign:5:49,hex:17:49",
        "assign:12:39,access:19:39",
        "assign:10:27",
        "",
    ]
    expected_linked = ["", "password:6:11,", "user:6:9,", ""]
    expected = [
        (n, hashlib.sha256(spans.encode()).hexdigest(), expected_linked[n] + spans)
        for n, spans in enumerate(expected_strong)
    ]
    assert_rows(
        secret_spans(spark, str(tmp_path)).select("doc_id", "base_sha256", "spans"),
        expected,
    )
