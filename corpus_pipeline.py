"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except
the last preserve the input columns. Null text is treated as empty, ids may be null or duplicated, extra
columns may have any name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import decontaminate
from rollbook.llm.documents import read_corpus_table, unique_column_name
from rollbook.llm.quality import filter_by_quality_score
from rollbook.llm.queries import train_quality_model, build_training_segments
from rollbook.llm.secret_scan import redact_secrets
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled ones. Keep all if there are no labels."""
    return filter_by_quality_score(docs, train_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows. Recompute ``n_chars`` where the text changes."""
    hash_col = unique_column_name(docs, "digest")
    redacted = redact_secrets(docs.withColumn(hash_col, F.xxhash64("text")))
    n_chars = F.when(F.xxhash64("text") == F.col(hash_col), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop(hash_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of length 2,048, returning one row per segment with its ids and position."""
    return build_training_segments(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
