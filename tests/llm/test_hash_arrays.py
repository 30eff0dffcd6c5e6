import resource
from collections import Counter

import numpy as np
import pyarrow.fs
import pytest

from rollbook.llm import hash_arrays
from rollbook.llm.hash_arrays import ShardedHashTable, MappedHashTable, sum_by_hash
from rollbook.llm.text_blocks import avalanche

# Skewed input: a third of the rows share the same value.
VALUES = [0 if number % 3 == 0 else number**2 % 40_009 for number in range(90_000)]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> ShardedHashTable:
    def to_weighted_hashes(batches):
        for batch in batches:
            values = batch["value"].to_numpy()
            yield avalanche(values.view(np.uint64)), [np.ones(len(values)), values % 2]

    df = spark.range(0, len(VALUES), 1, 3).selectExpr(
        "if(id % 3 = 0, 0, id * id % 40009) AS value"
    )
    return sum_by_hash(
        df,
        to_weighted_hashes,
        columns=2,
        shard_bits=2,
        folder=f"file:{tmp_path_factory.mktemp('table')}",
    )


def assert_counts_match(table: ShardedHashTable) -> None:
    counts = Counter(VALUES)
    lookup_values = range(100_000)
    actual = MappedHashTable(table).lookup(
        avalanche(np.array(lookup_values, np.uint64))
    )
    assert actual.T.tolist() == [
        [counts[value], counts[value] * (value % 2)] for value in lookup_values
    ]


def test_lookup_returns_sums_for_known_hashes_and_zero_for_unknown(table):
    assert_counts_match(table)
    counts_of_counts = Counter(Counter(VALUES).values())
    assert (table.entries, table.totals[0]) == (len(set(VALUES)), len(VALUES))
    assert table.rare == [counts_of_counts[count] for count in (1, 2, 3, 4)]


def test_shard_count_can_exceed_open_file_limit(table):
    """All 1,024 shards point to the table's first file, so each returns the same lookup results."""
    hashes = avalanche(np.arange(2_000, dtype=np.uint64))
    hashes = hashes[hashes >> 62 == 0]
    expected = np.tile(MappedHashTable(table).lookup(hashes), 1_024)
    all_shard_hashes = (
        np.arange(1_024, dtype=np.uint64)[:, None] << 54 | hashes >> 8
    ).ravel()
    original_limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (1_000, original_limits[1]))
    try:
        actual = MappedHashTable(table._replace(files=table.files[:1] * 1_024)).lookup(
            all_shard_hashes
        )
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, original_limits)
    assert expected.any() and np.array_equal(actual, expected)


def test_remote_files_are_downloaded_once(table, monkeypatch, tmp_path):
    remote_fs = pyarrow.fs.SubTreeFileSystem("/", pyarrow.fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "_filesystem", lambda uri: (remote_fs, uri.removeprefix("file:/"))
    )
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    assert_counts_match(table)
    monkeypatch.delattr(pyarrow.fs, "copy_files")
    assert_counts_match(table)
    assert len(list(tmp_path.iterdir())) == len(table.files)
