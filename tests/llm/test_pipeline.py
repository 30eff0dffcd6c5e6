import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.documents import read_corpus_table
from rollbook.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    edge_case_rows,
    read_parquet_rows,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(spark, small_dir, name, rows):
    documents = make_documents(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = STAGES[name](spark, documents, small_dir)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
    else:
        assert result.dtypes == documents.dtypes
        assert set(result.collect()) <= {
            (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES), None) for row in rows
        }


def test_each_stage_produces_expected_output_end_to_end(spark, medium_dir):
    results = [read_corpus_table(spark, medium_dir, "documents")]
    for stage in STAGES.values():
        results.append(materialize(stage(spark, results[-1], medium_dir)))
    stage_texts = [
        {row.doc_id: row.text for row in result.collect()} for result in results[:-1]
    ]
    raw, quality_filtered, deduplicated, decontaminated, redacted = stage_texts
    assert all(after.keys() <= before.keys() for before, after in pairwise(stage_texts))

    labels = dict(read_parquet_rows(medium_dir, "labels", ("doc_id", "quality")))
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels.items()
    ) > 0.95 * len(labels)
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(quality_filtered)
        < len(raw)
    )
    items = [text for text, in read_parquet_rows(medium_dir, "benchmark", ("text",))]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in items)
    }
    assert (
        redacted
        == {
            doc_id: re.sub("[0-9a-f]{40}", "[REDACTED]", text)
            for doc_id, text in decontaminated.items()
        }
        != decontaminated
    )
    assert results[-2].filter("n_chars != length(text)").isEmpty()
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, medium_dir).collect()
    } == set(redacted)
