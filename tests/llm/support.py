"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_dataframe, physical_plan

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "Spans",
    "digest",
    "key",
    "group",
    "count",
    "score",
    "values",
    "words",
    "codes",
    "parts",
    "position",
    "fingerprint",
    "sketch",
    "label",
    "leftover",
    "part",
    "start",
    "offset",
    "host",
    "rule",
    "verdict",
    "a.b",
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share almost no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, unusual characters, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "  Two\n\nWORDS "),
        (6, "Ünï 😀 \u00a0漢字\u2003x\ufeff \x00 İstanbul STRASSE straße"),
        (7, generate_text(7, 40_000)),
        (8, "x" * 5_000),
        (9, generate_text(9, 60)),
        (9, generate_text(9, 60)),
        (9, generate_text(10, 60)),
        (None, generate_text(11, 60)),
        (None, None),
        (-(1 << 62), generate_text(12, 60)),
        ((1 << 62) + 1, generate_text(12, 60)),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns that conflict with the operators' internal ones."""
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_preserved_documents(result: DataFrame) -> list[tuple]:
    """Assert that all columns from :func:`make_documents` are preserved and return the (id, text) rows."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [row[:2] for row in rows]


def read_parquet_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def assert_no_python_or_cross_join(result: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(result)
    )
