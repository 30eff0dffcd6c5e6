from rollbook.llm.__main__ import parse_arguments, run
from tests.llm.support import read_parquet_rows


def test_writes_query_result_to_output_directory(spark, small_dir, tmp_path):
    run(
        spark,
        parse_arguments(["document_fingerprints", small_dir, str(tmp_path / "result")]),
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert (result.columns, result.count()) == (
        ["doc_id", "sketch", "n_shingles"],
        len(read_parquet_rows(small_dir)),
    )
