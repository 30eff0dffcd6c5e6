"""PageRank on the referral graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import union_all
from rollbook.operators.skew import join_summary
from rollbook.workspace import materialize


def compute_influence_scores(
    members: DataFrame, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank score for each member id, damping indirect referrals at each hop.

    All scores start at 1. Each iteration sets a member's score to ``1 - damping`` plus ``damping`` times the
    contributions of the members they referred. A member's score is split evenly among their known referrers.

    Unrolled, a score is a sum over the referral paths that end at the member. Iteration k adds the paths of
    length k and needs only their final edges. Most paths are short, so the active edge set shrinks quickly.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    base_score = 1 - damping
    damped_weight = damping * F.col("share")
    nodes = materialize(members.select("member_id").dropna().distinct())
    edges = materialize(
        _build_weighted_edges(members, nodes).withColumn("flow", damped_weight)
    )
    contributions = [nodes.withColumn("flow", F.lit(base_score))]
    for _ in range(iterations - 1):
        contributions.append(edges.withColumn("flow", base_score * F.col("flow")))
        inflows = edges.groupBy(F.col("member_id").alias("source")).agg(
            F.sum("flow").alias("flow")
        )
        active_edges = join_summary(edges.drop("flow"), inflows, ["source"])
        edges = materialize(
            active_edges.withColumn("flow", damped_weight * F.col("flow"))
        )
    # The longest paths are weighted by the initial score of 1 instead of the base score.
    return (
        union_all([*contributions, edges])
        .groupBy("member_id")
        .agg(F.sum("flow").alias("score"))
    )


def _build_weighted_edges(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build distinct edges from each ``source`` to its known referrer ``member_id``, weighted by ``share``."""
    referrer = F.col("referred_by")
    referrals = members.filter(
        (referrer != 0) & (referrer != F.col("member_id"))
    ).select("member_id", referrer)
    edges = join_summary(
        referrals.distinct().toDF("source", "member_id"),
        nodes,
        ["member_id"],
        "left_semi",
    )
    weights = edges.groupBy("source").agg((1 / F.count("*")).alias("share"))
    return join_summary(edges, weights, ["source"])
