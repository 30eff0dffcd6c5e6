"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.skew import (
    join_summary,
    apply_by_key_frequency,
    prepare_skew_join,
)
from rollbook.workspace import materialize, materialize_and_measure


def build_star_edges(memberships: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Build edges ``a``, ``b`` connecting all nodes in the same group, from rows of ``node`` and ``group``.

    Each node is linked to its group's minimum node, so the edge count is linear rather than quadratic in group size.
    Groups with more than ``max_nodes`` distinct nodes produce no edges.
    """
    spokes = apply_by_key_frequency(
        memberships, "group", ordinary=_assign_hubs_by_sort, hot=_assign_hubs_by_join
    )
    if max_nodes is not None:
        spokes = spokes.filter(F.col("size") <= max_nodes)
    return spokes.select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _assign_hubs_by_sort(memberships: DataFrame) -> DataFrame:
    """Return each membership with its group's ``size`` and minimum node as ``hub``, excluding the hub's own rows."""
    group_window = Window.partitionBy("group")
    node_order = group_window.orderBy("node")
    return (
        memberships.withColumns(
            {
                "hub": F.first("node").over(node_order),
                "rank": F.dense_rank().over(node_order),
            }
        )
        .filter(F.col("rank") > 1)
        .select("node", "hub", F.max("rank").over(group_window).alias("size"))
    )


def _assign_hubs_by_join(memberships: DataFrame) -> DataFrame:
    deduplicated = memberships.distinct()
    hubs = deduplicated.groupBy("group").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    with_hubs = join_summary(prepare_skew_join(deduplicated, "group"), hubs, ["group"])
    return with_hubs.filter(F.col("node") != F.col("hub")).drop("group")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its ``component`` (minimum node) and component ``size``.

    Each iteration merges nearby nodes, which shrinks a graph of any shape by a constant factor on average.
    Fully contracted components are excluded from later iterations.
    """
    edges, mappings = materialize(edges), []
    while True:
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, counts = materialize_and_measure(
            _contract_edges(edges, mapping), edges=F.count("*")
        )
        if counts["edges"] == 0:
            return _label_components(mappings)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``.

    Each node selects its neighbour with the lowest hash, and merges into the smaller of that neighbour and the
    neighbour's own selection. Two nodes that select each other therefore merge, along with all that selected either.
    """
    bidirectional = F.inline(
        F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
    )
    selections = (
        edges.select(bidirectional)
        .groupBy("a")
        .agg(F.min_by("b", F.xxhash64(F.lit(seed), "b")))
    )
    two_hops = join_summary(
        selections.toDF("node", "pick"),
        selections.toDF("pick", "second_pick"),
        ["pick"],
    )
    return two_hops.select("node", F.least("pick", "second_pick").alias("into"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, dropping self-loops and duplicates."""
    a, b = F.col("a.into"), F.col("b.into")
    return (
        edges.toDF("one", "other")
        .join(mapping.alias("a"), F.col("one") == F.col("a.node"))
        .join(mapping.alias("b"), F.col("other") == F.col("b.node"))
        .filter(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _label_components(mappings: list[DataFrame]) -> DataFrame:
    """Label each node with its component by composing the merge mappings, starting with the last and smallest."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = (
            mapping.alias("first")
            .join(
                resolved.alias("then"),
                F.col("first.into") == F.col("then.node"),
                "left",
            )
            .select("first.node", F.coalesce("then.into", "first.into").alias("into"))
        )
    resolved = materialize(resolved)
    labels = resolved.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(resolved, labels, ["into"]).drop("into")
