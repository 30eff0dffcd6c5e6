"""Link 64-bit fingerprints within a given Hamming distance by self-joining their binary trie.

The trie is traversed in node pairs. Descending into children with different bits uses one bit of the distance
budget, and a pair that exceeds the budget is pruned along with its subtrees.

The budget grows with depth. Split two fingerprints that differ in at most d bits into d + 1 blocks: by the cycle
lemma, there is a starting block such that the first j blocks contain fewer than j differences, for every j. Each
rotation therefore gets its own trie, in which the first block must match exactly and each subsequent block allows one
more difference. The subtrees below the first block are independent and are distributed across tasks. Subtrees too
large for one task, such as those with many near-duplicates, are split further in Spark.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.workers import ship_library
from rollbook.operators.frames import union_all
from rollbook.workspace import materialize, materialize_and_measure

BITS = 64

# Identifies a pair of nodes at the same depth of the same trie by their prefixes.
_NODE_PAIR_COLUMNS = ["rotation", "depth", "low", "high"]
_BITS_PER_DESCENT = 4
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    @property
    def block(self) -> int:
        return BITS // (self.max_distance + 1)

    def within(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed in the first ``depth`` bits."""
        return min((depth - 1) // self.block, self.max_distance)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_task_keys: int = 100_000
) -> DataFrame:
    """Return edges (``a``, ``b``) that link near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the graph of all pairs within ``max_distance``. Each task emits a
    spanning forest of the pairs it finds, so the edge count scales with the number of fingerprints rather than the
    number of pairs. No task receives a node pair with more than ``max_task_keys`` keys.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}.")
    ship_library(fingerprints.sparkSession)
    budget = _DistanceBudget(max_distance)

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, starts in _rebatch_by_node_pair(batches):
            keys = batch["key"].to_numpy().view(np.uint64)
            values = batch["fingerprint"].to_numpy()
            roots = np.arange(len(keys))
            for left, right in _iter_close_pairs(
                keys, _get_initial_ranges(batch, starts), budget
            ):
                _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(keys)))
            yield pa.record_batch(
                {"a": values[non_roots], "b": values[roots[non_roots]]}
            )

    df = _partition_by_node_pair(
        fingerprints.select("fingerprint").distinct(), budget, max_task_keys
    )
    sorted_df = df.repartition(*_NODE_PAIR_COLUMNS).sortWithinPartitions(
        *_NODE_PAIR_COLUMNS, "key"
    )
    return sorted_df.mapInArrow(build_spanning_forest, "a bigint, b bigint").distinct()


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _assign_node_pair(df: DataFrame, depth: int, partner: Column) -> DataFrame:
    """Assign each key to the pair formed by its own ``node`` at ``depth`` and the ``partner`` node."""
    node = _prefix(depth)
    pair = (
        F.lit(depth).alias("depth"),
        F.least(node, partner).alias("low"),
        F.greatest(node, partner).alias("high"),
    )
    return df.select("rotation", *pair, node.alias("node"), "key", "fingerprint")


def _partition_by_node_pair(
    fingerprints: DataFrame, budget: _DistanceBudget, max_task_keys: int
) -> DataFrame:
    """Assign keys to node pairs that each fit in a task and together cover all pairs within the maximum distance."""
    rotations = [
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -shift % BITS)
        )
        for shift in range(0, budget.block * (budget.max_distance + 1), budget.block)
    ]
    keys = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotations)).alias("rotation", "key")
    )
    depth, task_sized_dfs = budget.block, []
    df = _assign_node_pair(keys, depth, _prefix(depth))
    while depth < BITS:
        sizes = df.groupBy(_NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"), F.min("node"), F.max("node")
        )
        oversized, metrics = materialize_and_measure(
            sizes.filter(F.col("size") > max_task_keys), pairs=F.count("*")
        )
        if not metrics["pairs"]:
            break
        task_sized_dfs.append(df.join(oversized, _NODE_PAIR_COLUMNS, "left_anti"))
        has_both_nodes = (F.col("min(node)") == F.col("low")) & (
            F.col("max(node)") == F.col("high")
        )
        step = min(_BITS_PER_DESCENT, BITS - depth)
        df = materialize(
            _expand_node_pairs(
                df.join(
                    oversized.filter(has_both_nodes), _NODE_PAIR_COLUMNS, "left_semi"
                ),
                depth,
                step,
                budget,
            )
        )
        depth += step
    return union_all([*task_sized_dfs, df])


def _expand_node_pairs(
    df: DataFrame, depth: int, step: int, budget: _DistanceBudget
) -> DataFrame:
    """Descend ``step`` bits and pair each key's node with every descendant of its partner that is within budget."""
    diff_mask = F.shiftleft(F.col("low").bitwiseXOR(F.col("high")), step).bitwiseOR(
        F.col("flips")
    )
    candidates = df.withColumn(
        "flips", F.explode(F.sequence(F.lit(0), F.lit((1 << step) - 1)))
    )
    within_budget = candidates.filter(
        F.bit_count(diff_mask) <= budget.within(depth + step)
    )
    return _assign_node_pair(
        within_budget, depth + step, _prefix(depth + step).bitwiseXOR(diff_mask)
    )


def _rebatch_by_node_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no node pair spans two batches. Yield each batch with its pairs' start offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        pair_ids = np.stack([rows[name].to_numpy() for name in _NODE_PAIR_COLUMNS])
        starts = np.flatnonzero(
            np.concatenate([[True], (pair_ids[:, 1:] != pair_ids[:, :-1]).any(axis=0)])
        )
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield rows, np.zeros(1, np.int64)


def _get_initial_ranges(batch: pa.RecordBatch, starts: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of both nodes in each pair. A node is a contiguous range of the sorted keys."""
    ends = np.append(starts[1:], len(batch))
    splits = starts + np.add.reduceat(
        batch["node"].to_numpy() == batch["low"].to_numpy(), starts, dtype=np.int64
    )
    return np.stack([starts, splits, np.where(splits == ends, starts, splits), ends])


def _iter_close_pairs(
    keys: np.ndarray, ranges: np.ndarray, budget: _DistanceBudget
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of key pairs within the maximum distance.

    Node pairs are traversed in vectorized batches, depth-first to bound memory usage.
    """

    @cache
    def count_zeros_before(depth: int) -> np.ndarray:
        return np.cumulative_sum(
            (keys >> BITS - 1 - depth & 1) == 0, dtype=np.int32, include_initial=True
        )

    stack = [
        (budget.block, np.vstack([ranges, np.zeros_like(ranges[0])]).astype(np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # A single-key node has no branches below it, so two such nodes can be compared directly.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= budget.max_distance
        )
        yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance = pairs[:, ~is_leaf_pair]
        zeros = count_zeros_before(depth)
        a_split = a_start + zeros[a_end] - zeros[a_start]
        b_split = b_start + zeros[b_end] - zeros[b_start]
        children = np.hstack(
            [
                np.stack([a_start, a_split, b_start, b_split, distance]),
                np.stack([a_split, a_end, b_split, b_end, distance]),
                np.stack([a_start, a_split, b_split, b_end, distance + 1]),
                np.stack([a_split, a_end, b_start, b_split, distance + 1])[
                    :, a_start != b_start
                ],
            ]
        )
        a_start, a_end, b_start, b_end, distance = children
        children = children[
            :,
            (a_start < a_end)
            & (b_start < b_end)
            & (distance <= budget.within(depth + 1)),
        ]
        for offset in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, children[:, offset : offset + _PAIR_BATCH_SIZE]))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each row pair in place. ``roots`` maps each row to the lowest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
