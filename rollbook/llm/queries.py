"""Predefined corpus queries. Each applies one operator to a full table with production settings."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bottom_k import BottomKSketcher
from rollbook.llm.byte_cnn import ByteCnn
from rollbook.llm.decontamination import find_leaks
from rollbook.llm.documents import in_fold, read_corpus_table
from rollbook.llm.kneser_ney import score_documents, train_model
from rollbook.llm.packing import explode_segments, pack_sequences
from rollbook.llm.pseudonyms import pseudonymize
from rollbook.llm.quality import QUALITY_THRESHOLD, score_quality, train_classifier
from rollbook.llm.secret_scan import STRONG_KINDS, find_secrets
from rollbook.llm.simhash import near_duplicate_groups
from rollbook.llm.token_store import read_documents, write_token_store
from rollbook.llm.tokenization import resolve_tokenizer_path
from rollbook.llm.url_filter import ALLOW, BLOCK, classify_urls
from rollbook.workspace import new_folder

PSEUDONYM_KEY_SETTING = "spark.rollbook.pseudonyms.secret"
PUBLIC_PSEUDONYM_KEY = "a public key, for trying things out"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Blocklist of tracking, adult content, gambling, pharmacy and spam sites.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

# Holdout splits excluded from training, as (fold index, number of folds).
QUALITY_HELD_OUT = (1, 3)
LANGUAGE_MODEL_HELD_OUT = (0, 10)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms and report the kinds replaced."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_PSEUDONYM_KEY)
    if key == PUBLIC_PSEUDONYM_KEY:
        warnings.warn(
            f"Anyone can undo these pseudonyms. Set {PSEUDONYM_KEY_SETTING}.",
            stacklevel=2,
        )
    pseudonymized_df = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), key
    )
    n_pseudonyms = F.size("kinds").cast("long").alias("n_pseudonyms")
    return pseudonymized_df.select(
        "doc_id", "text", n_pseudonyms, F.array_join("kinds", ",").alias("kinds")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the ``STRONG_KINDS`` matches.

    Assignment spans cover the entire assignment.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_spans(*STRONG_KINDS)))
        .cast("long")
        .alias("n_linked"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-coverage item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("leaks", 0)
    return find_leaks(documents, benchmark).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        best_match.item_id.alias("item_id"),
        F.coalesce(best_match.coverage, F.lit(0.0)).alias("coverage"),
        F.coalesce(best_match.reparameterised, F.lit(False)).alias("reparameterised"),
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> ByteCnn:
    """Train a quality classifier on ``documents`` and the corpus labels, excluding the one-third holdout split."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_classifier(documents, labels.filter(~in_fold(*QUALITY_HELD_OUT)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, train_quality_model(documents, data_dir)).select(
        "doc_id",
        in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def build_training_segments(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token IDs and checksum."""
    segments_df = explode_segments(
        pack_sequences(
            documents,
            resolve_tokenizer_path("word_bpe_49k.json"),
            end_id=1,
            capacity=2048,
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_training_segments(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its connected component of near-duplicates."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated distinct shingle count."""
    return BottomKSketcher().fingerprints(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""

    def create_inline_table(rows: list[tuple[str, ...]]) -> DataFrame:
        return spark.tvf.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))

    rules_df = create_inline_table(list(URL_RULES)).toDF("host", "path", "verdict")
    blocked_hosts_df = create_inline_table([(host,) for host in BLOCKED_HOSTS]).toDF(
        "host"
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules_df, blocked_hosts_df
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token IDs to a compressed store and read back each document's offset, token count and checksum."""
    path = new_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a trigram model trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = train_model(
        documents.filter(~is_held_out), new_folder(spark, "language-model"), order=3
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
