"""Document quality classification with a byte-level CNN, trained on a bounded sample and applied to full texts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_cnn import CHUNK_BYTES, ByteCnn, Chunks, fit
from rollbook.llm.documents import select_texts, text_or_empty
from rollbook.llm.text_blocks import RaggedArray, utf8_bytes
from rollbook.llm.workers import ship_library

QUALITY_THRESHOLD = 0.5


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_chunks: int = 8,
) -> ByteCnn:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from document text alone.

    Samples up to ``max_documents`` labelled documents by ``doc_id`` hash, with up to ``max_chunks`` chunks spread
    across each document (at most 20 MB by default). The result is independent of row order and partitioning.
    Labels with a null ID, null quality or no matching document are ignored; multiple labels for one ID are averaged.
    Documents are deduplicated. If there are no labels, the model scores every text as 0.5.
    """
    ship_library(documents.sparkSession)

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = Chunks.of(utf8_bytes(texts), max_chunks)
        return RaggedArray(
            chunks.padded().ravel(), chunks.offsets * CHUNK_BYTES
        ).to_binary()

    texts_df = select_texts(documents)
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    mean_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels_df = (
        mean_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    sample = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", sample_chunks("text").alias("chunks"))
        .distinct()
        .orderBy(*sort_keys, "chunks")
        .limit(max_documents)
        .toArrow()
    )
    data, offsets = utf8_bytes(sample["chunks"].combine_chunks())
    return fit(
        RaggedArray(data.reshape(-1, CHUNK_BYTES), offsets // CHUNK_BYTES),
        sample["label"].to_numpy(),
    )


def score_quality(documents: DataFrame, model: ByteCnn) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of quality 1) for each input row. Null text is treated as empty."""
    return documents.select("doc_id", _predict_quality(documents, model).alias("score"))


def filter_by_quality_score(
    documents: DataFrame, model: ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows with a quality score of at least ``threshold``, preserving all columns."""
    return documents.filter(_predict_quality(documents, model) >= threshold)


def _predict_quality(documents: DataFrame, model: ByteCnn) -> Column:
    ship_library(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(utf8_bytes(texts)))

    return predict_probability(text_or_empty())
