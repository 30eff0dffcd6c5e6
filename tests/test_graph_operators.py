"""Tests for chain and connected-component operators against naive reference traversals."""

import itertools
import random
from collections import defaultdict

import pytest

from rollbook.operators.chains import (
    find_chain_roots,
    aggregate_descendants,
    find_cycle_nodes,
)
from rollbook.operators.components import connected_components, build_star_edges
from tests.support import assert_rows, components, make_dataframe

LINKS_SCHEMA = "node bigint, parent bigint, value int"


def build_parent_graph() -> dict[int, int]:
    """Build a parent map with a long chain, a star, cycles of several lengths, a path into a cycle and branches."""
    rng = random.Random(1)
    unused_ids = iter(rng.sample(range(-1_000, 1_000), 600))
    parents = dict(itertools.pairwise(itertools.islice(unused_ids, 150)))
    parents |= dict.fromkeys(itertools.islice(unused_ids, 100), next(unused_ids))
    for length in (1, 2, 16, 37):
        cycle = list(itertools.islice(unused_ids, length))
        parents |= dict(itertools.pairwise([*cycle, cycle[0]]))
    parents |= dict(itertools.pairwise([*itertools.islice(unused_ids, 70), cycle[0]]))
    for node in unused_ids:
        parents[node] = rng.choice(list(parents))
    return parents


def walk_ancestors(parents: dict[int, int], node: int) -> tuple[list[int], bool]:
    """Return a node's distinct ancestors, nearest first, and whether the traversal reaches a root."""
    ancestors = []
    while node in parents and parents[node] not in ancestors:
        node = parents[node]
        ancestors.append(node)
    return ancestors, node not in parents


def node_value(node: int) -> int | None:
    return None if node % 7 == 0 else node * 2_000_000


@pytest.fixture(
    params=[build_parent_graph(), {1: 2}, {1: 2, 2: 1}],
    ids=["tangle", "one link", "only a loop"],
)
def parents(request) -> dict[int, int]:
    return request.param


@pytest.fixture
def links(spark, parents):
    return make_dataframe(
        spark,
        LINKS_SCHEMA,
        [(node, parent, node_value(node)) for node, parent in parents.items()],
    )


def test_find_chain_roots_returns_root_and_depth(parents, links):
    expected = []
    for node in parents:
        ancestors, has_root = walk_ancestors(parents, node)
        expected.append(
            (node, ancestors[-1], len(ancestors)) if has_root else (node, None, None)
        )
    assert_rows(find_chain_roots(links), expected)


def test_descendants_are_counted_once(parents, links):
    descendants_by_node = defaultdict(list)
    for node in parents:
        ancestors, has_root = walk_ancestors(parents, node)
        for depths, ancestor in enumerate(ancestors if has_root else [], start=1):
            descendants_by_node[ancestor].append((depths, node_value(node) or 0))
    expected = []
    for node, descendants in descendants_by_node.items():
        depths, values = zip(*descendants)
        expected.append((node, depths.count(1), len(depths), sum(values), max(depths)))
    assert_rows(aggregate_descendants(links), expected)


def test_find_cycle_nodes_excludes_nodes_outside_cycles(parents, links):
    paths = {node: walk_ancestors(parents, node)[0] for node in parents}
    assert_rows(
        find_cycle_nodes(links),
        [
            (node, min(ancestors))
            for node, ancestors in paths.items()
            if node in ancestors
        ],
    )


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(1_000, 1_100)),
        *((2_100, leaf) for leaf in range(2_000, 2_100)),
    ]
    edges += [tuple(rng.sample(range(-100, 100), 2)) for _ in range(110)] + [
        (2**63 - 1, -(2**63))
    ] * 2
    expected = [
        (node, min(nodes), len(nodes)) for node, nodes in components(edges).items()
    ]
    assert_rows(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


@pytest.mark.parametrize(
    "partitions", [1, 20], ids=["no group is hot", "every group is hot"]
)
def test_build_star_edges_skips_groups_above_max_nodes(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    groups = {"alone": [1, 1], "three": [4, 2, 3, 2], "four": [5, 6, 7, 8]}
    memberships_df = make_dataframe(
        spark,
        "node bigint, group string",
        [(n, name) for name in groups for n in groups[name]],
    )
    assert_rows(build_star_edges(memberships_df, max_nodes=3), [(3, 2), (4, 2)])
    assert_rows(
        build_star_edges(memberships_df), [(3, 2), (4, 2), (6, 5), (7, 5), (8, 5)]
    )
