"""Voting profiles: k-means clustering of communes by their vote share per block."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.core.session import run_concurrently
from tallyhall.core.storage import checkpoint, materialize
from tallyhall.models.evaluation import deterministic_sum
from tallyhall.operators.results import city_block_votes

_COMMUNES_PER_TASK = 10_000


@dataclass(frozen=True)
class Profiles:
    """``communes`` assigns each commune to a profile; ``weights`` holds each profile's mean shares."""

    communes: DataFrame
    weights: DataFrame


def learn_profiles(
    valid_votes: DataFrame,
    candidates: DataFrame,
    seed: int,
    num_profiles: int = 3,
    min_votes: int = 10,
    num_restarts: int = 5,
) -> Profiles:
    """Cluster the communes with at least ``min_votes`` votes, keeping the lowest-cost k-means run."""
    cities = city_block_votes(valid_votes, candidates).groupBy("city_code")
    cities = cities.agg(
        F.sum("votes").alias("votes"),
        F.map_from_entries(F.collect_list(F.struct("block", "votes"))).alias(
            "by_block"
        ),
    )
    cities = materialize(cities.filter(F.col("votes") >= min_votes))
    # Safe to collect: the number of blocks is bounded by the candidate list.
    observed_blocks = cities.select(F.explode(F.map_keys("by_block")).alias("block"))
    blocks = F.lit(sorted(observed_blocks.agg(F.collect_set("block")).first()[0])).cast(
        "array<string>"
    )
    shares = F.transform(
        blocks, lambda block: F.zeroifnull(F.col("by_block")[block]) / F.col("votes")
    )
    points = cities.select("city_code", "votes", shares.alias("share"))

    assignments = _assign_clusters(points, num_profiles, seed, num_restarts).withColumn(
        "block", blocks
    )
    block_shares = assignments.select(
        "city_code", "votes", "profile", F.inline(F.arrays_zip("block", "share"))
    )
    weights = block_shares.groupBy("profile", "block").agg(
        (deterministic_sum("share") / F.count("*")).alias("weight")
    )
    centroids = weights.groupBy("profile").agg(
        F.sort_array(F.collect_list(F.struct("block", "weight"))).weight.alias("mean")
    )
    diffs = F.zip_with("share", "mean", lambda share, mean: share - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    communes = assignments.join(centroids, "profile").withColumn("distance", distance)
    return Profiles(
        communes.select("city_code", "votes", "profile", "distance"), weights
    )


def _assign_clusters(
    points: DataFrame, num_clusters: int, seed: int, num_restarts: int
) -> DataFrame:
    """Add a ``profile`` column with each point's cluster."""
    num_points = points.count()
    if not num_points:
        return points.withColumn("profile", F.lit(0))
    # K-means initialization depends on partitioning and row order, so derive both from the data alone.
    partitioned = points.repartition(
        math.ceil(num_points / _COMMUNES_PER_TASK), "city_code"
    )
    vectors = partitioned.sortWithinPartitions("city_code").withColumn(
        "features", array_to_vector("share")
    )
    vectors = checkpoint(vectors)
    estimators = (
        KMeans(k=num_clusters, seed=seed + attempt, maxIter=50, predictionCol="profile")
        for attempt in range(num_restarts)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, vectors) for estimator in estimators),
    )
    # Runs that find the same clusters differ only by floating-point noise; round so the first one is chosen.
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")
