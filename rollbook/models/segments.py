"""Activity segments: k-means on log-transformed post and profile view counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.schema import COUNTER_COLUMNS
from rollbook.workspace import materialize_and_measure


def _filter_valid_counters(members: DataFrame) -> DataFrame:
    return members.filter((F.col("posts") >= 0) & (F.col("members_profile_views") >= 0))


def fit_centroids(
    members: DataFrame, num_segments: int = 5, *, seed: int = 1
) -> list[tuple[float, float]]:
    """Return up to ``num_segments`` centroids as (ln(1 + posts), ln(1 + views)), from least to most active.

    Most members share a few small counts, so k-means iterates over the distinct points weighted by member
    count, and the input table is scanned only once.
    """
    point = F.array(*(F.log1p(name) for name in COUNTER_COLUMNS)).alias("point")
    points, metrics = materialize_and_measure(
        _filter_valid_counters(members)
        .groupBy(*COUNTER_COLUMNS)
        .agg(point, F.count("*").alias("members")),
        points=F.count("*"),
    )
    if metrics["points"] <= num_segments:
        centroids = [row.point for row in points.collect()]
    else:
        estimator = KMeans(
            k=num_segments, weightCol="members", seed=seed, maxIter=30, tol=1e-2
        )
        centroids = estimator.fit(
            points.withColumn("features", array_to_vector("point"))
        ).clusterCenters()
    return sorted(
        (float(log_posts), float(log_views)) for log_posts, log_views in centroids
    )


def assign_segments(
    members: DataFrame, centroids: list[tuple[float, float]]
) -> DataFrame:
    """Return the nearest centroid, and its index as ``segment``, for each member whose two counters are valid."""
    log_posts, log_views = (F.log1p(name) for name in COUNTER_COLUMNS)
    candidates = F.array(
        *(
            F.struct(
                F.hypot(log_posts - x, log_views - y), F.lit(index), F.lit(x), F.lit(y)
            )
            for index, (x, y) in enumerate(centroids)
        )
    ).cast(
        "array<struct<distance: double, segment: int, centre_posts: double, centre_views: double>>"
    )
    nearest = _filter_valid_counters(members).select(
        "member_id", F.array_min(candidates).alias("nearest")
    )
    return nearest.select("member_id", "nearest.*").drop("distance")
