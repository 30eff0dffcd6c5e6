import pytest
from pyspark.sql import functions as F

from rollbook.operators.sieve import BloomFilter


@pytest.mark.parametrize(
    ("known", "max_words", "most_others"),
    [(0, 1, 0), (1_000, 1_000, 150), (1_000, 50, 4_000)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, known, max_words, most_others
):
    df = spark.range(-1, 10_000).withColumn(
        "hash", F.when(F.col("id") >= 0, F.xxhash64("id"))
    )
    bloom_filter = BloomFilter(
        df.filter(F.col("id") < known), "hash", max_words=max_words
    )
    matched_ids = sorted(row.id for row in bloom_filter.sift(df, "hash").collect())
    assert matched_ids[:known] == list(range(known))
    assert len(matched_ids) <= known + most_others
