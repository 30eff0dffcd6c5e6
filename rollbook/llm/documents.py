"""Corpus table schemas and shared helpers for document operators.

Operators read only ``doc_id`` and ``text``, so other columns may have any name. Both columns are nullable, and the
input may contain duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text. Unlike ``doc_id``, the key is never null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
