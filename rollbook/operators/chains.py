"""Traversal of graphs in which each node has at most one parent. Chains may be of any length and may end in a cycle.

``edges`` has one ``node``, ``parent`` row for each node that has a parent. The algorithms use pointer jumping:
each iteration replaces a node's ancestor with that ancestor's ancestor, so a chain of length n takes about log2(n)
iterations, with at most one row per node. Each iteration is materialized to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import union_all
from rollbook.workspace import materialize, materialize_and_measure


def _join_ancestors(
    nodes: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row of ``nodes`` (alias "own") to its ancestor's row in ``lookup`` (alias "up")."""
    return nodes.alias("own").join(
        lookup.alias("up"), F.col("own.ancestor") == F.col("up.node"), how
    )


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` with a parent. Both are null if its chain ends in a cycle."""
    active = edges.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("done"),
    )
    active, resolved = materialize(active), []
    while True:
        advanced, counts = materialize_and_measure(
            _join_ancestors(active, union_all([active, *resolved]), "left").select(
                "own.node",
                F.coalesce("up.ancestor", "own.ancestor").alias("ancestor"),
                (F.col("own.depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
                F.coalesce("up.done", F.lit(True)).alias("done"),
            ),
            nodes=F.count("*"),
            arrived=F.count_if("done"),
        )
        active = advanced.filter(~F.col("done"))
        resolved.append(advanced.filter("done"))
        # The active node closest to a root always resolves. If none did, all remaining chains end in cycles.
        if counts["arrived"] in (0, counts["nodes"]):
            rooted = union_all(resolved).select(
                "node", F.col("ancestor").alias("root"), "depth"
            )
            return union_all([rooted, active.select("node")])


def aggregate_descendants(edges: DataFrame) -> DataFrame:
    """Aggregate the descendants of each ``node`` that has any.

    Returns the ``children`` and ``descendants`` counts, the descendants' total ``value`` and the subtree height
    as ``levels``. ``edges`` must include each node's ``value``. Nodes whose chain ends in a cycle are excluded.

    When a node's ancestor is d steps away, its totals cover itself and the d - 1 levels below it. Propagating
    them to that ancestor extends the ancestor's totals to 2d levels without double counting.
    """
    # Totals keep accumulating around a cycle and could overflow. Those nodes are dropped, so a null sum is harmless.
    agg_exprs = [
        F.try_sum("size").alias("size"),
        F.try_sum("value").alias("value"),
        F.max("levels").alias("levels"),
    ]
    active, counts = materialize_and_measure(
        edges.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("size"),
            F.coalesce("value", F.lit(0)).cast("long").alias("value"),
            F.lit(0).cast("long").alias("levels"),
        ),
        nodes=F.count("*"),
    )
    contributions = []
    distance = 1
    prev_node_count = None
    while not contributions or counts["nodes"] not in (0, prev_node_count):
        contribution = active.select(
            F.col("ancestor").alias("node"),
            "size",
            "value",
            (F.col("levels") + distance).alias("levels"),
        )
        advanced = _join_ancestors(active, active).select(
            "own.node", "up.ancestor", "own.size", "own.value", "own.levels"
        )
        totals = (
            union_all([advanced, contribution])
            .groupBy("node")
            .agg(F.max("ancestor").alias("ancestor"), *agg_exprs)
        )
        contributions.append(contribution)
        distance = distance * 2
        prev_node_count = counts["nodes"]
        active, counts = materialize_and_measure(
            totals.dropna(subset="ancestor"), nodes=F.count("*")
        )
    return (
        union_all(contributions)
        .groupBy("node")
        .agg(F.count_if(F.col("levels") == 1).alias("children"), *agg_exprs)
        .withColumnRenamed("size", "descendants")
        .join(active, "node", "left_anti")
    )


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's minimum node as ``lowest``.

    A node stays active while it both has an ancestor and is an ancestor, so only cycle nodes remain in the end.
    ``lowest`` is the minimum node on the path to the ancestor, and converges once that path covers the whole cycle.
    """
    initial = edges.select(
        "node", F.col("parent").alias("ancestor"), F.col("node").alias("lowest")
    )
    active = materialize(initial)
    prev_node_count = None
    while True:
        ancestors = active.select(F.col("ancestor").alias("node")).distinct()
        active, counts = materialize_and_measure(
            _join_ancestors(active.join(ancestors, "node", "left_semi"), active).select(
                "own.node",
                "up.ancestor",
                F.least("own.lowest", "up.lowest").alias("lowest"),
                (F.col("up.lowest") < F.col("own.lowest")).alias("fell"),
            ),
            nodes=F.count("*"),
            fell=F.count_if("fell"),
        )
        if counts["nodes"] in (0, prev_node_count) and counts["fell"] == 0:
            return active.select("node", "lowest")
        prev_node_count = counts["nodes"]
