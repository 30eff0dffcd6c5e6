import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.byte_cnn import CHUNK_BYTES, FILTER_BYTES, ByteCnn, Chunks
from rollbook.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_classifier,
)
from rollbook.llm.queries import quality_scores
from rollbook.llm.text_blocks import utf8_bytes
from tests.llm.support import (
    make_documents,
    collect_preserved_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, assert_same_rows, make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def network() -> ByteCnn:
    rng = np.random.default_rng(0)
    return ByteCnn(
        *(rng.normal(0, 0.3, weights.shape) for weights in ByteCnn.untrained(rng))
    )


def probabilities(network: ByteCnn, texts: list[str]) -> np.ndarray:
    return network.probabilities(utf8_bytes(pa.array(texts)))


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 100_000])
def test_chunks_cover_every_convolution_window(length):
    chunks = Chunks.of(utf8_bytes(pa.array(["x" * length])))
    assert (chunks.starts[0], chunks.ends[-1]) == (0, length)
    assert (chunks.ends[:-1] - chunks.starts[1:] >= FILTER_BYTES - 1).all()


def test_gradients_match_finite_differences(network):
    texts = [generate_text(seed, 200)[:300] for seed in range(3)]
    labels = np.array([1, 0, 1])

    def loss(step: float, direction: ByteCnn) -> float:
        scores = probabilities(
            ByteCnn(
                *(weights + step * delta for weights, delta in zip(network, direction))
            ),
            texts,
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = network.gradients(
        Chunks.of(utf8_bytes(pa.array(texts))).padded(), labels
    )
    for name, gradient in gradients._asdict().items():
        delta = np.random.default_rng(1).normal(size=gradient.shape)
        direction = ByteCnn(*[0] * len(network))._replace(**{name: delta})
        numerical_derivative = (loss(1e-7, direction) - loss(-1e-7, direction)) / 2e-7
        assert numerical_derivative == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_each_row_score_depends_only_on_its_text(spark, network):
    expected = [
        (doc_id, float(probabilities(network, [text or ""])[0]))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(
        score_quality(make_documents(spark, edge_case_rows()), network), expected
    )
    assert score_quality(make_documents(spark, []), network).isEmpty()


def test_keeps_all_rows_when_no_labels_are_usable(spark):
    documents = make_documents(spark, edge_case_rows())
    untrained = train_classifier(
        documents, make_dataframe(spark, LABELS_SCHEMA, [(1, None), (None, 0), (99, 0)])
    )
    assert_same_rows(
        collect_preserved_documents(filter_by_quality_score(documents, untrained)),
        edge_case_rows(),
    )


def test_capped_training_sample_ignores_row_order_and_duplicates(spark):
    # Every second text is deliberately corrupted.
    rows = [
        (n, generate_text(n, 80) if n % 2 else generate_text(n, 80).replace(" ", "#! "))
        for n in range(100)
    ]
    labels = make_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)] * 2)
    model = train_classifier(make_documents(spark, rows), labels, max_documents=30)
    retrained_model = train_classifier(
        make_documents(spark, rows[::-1] * 2).repartition(3), labels, max_documents=30
    )
    assert all(map(np.array_equal, model, retrained_model))
    assert_same_rows(
        collect_preserved_documents(
            filter_by_quality_score(make_documents(spark, rows), model)
        ),
        rows[1::2],
    )


def test_held_out_recall_exceeds_per_class_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_parquet_rows(data_dir, "labels", ("doc_id", "quality")))
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    predictions = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    recall = [
        np.mean(
            [
                predicted == label
                for label, predicted in predictions
                if label == class_id
            ]
        )
        for class_id in (0, 1)
    ]
    assert recall[0] > 0.75 and recall[1] > 0.98
