"""Cluster users by their mix of actions, such as browsing, counting or extracting data."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.messages import ACTION_KINDS
from logloom.models.clustering import assign_segments
from logloom.plans.entries import entries, all_not_null
from logloom.sources.scratch import checkpoint


@dataclass(frozen=True)
class Segmentation:
    """Each user's segment and distance to its centroid, and each segment's size and centroid."""

    users: DataFrame
    segments: DataFrame


def segment_users(
    log: DataFrame, num_segments: int = 4, min_actions: int = 20
) -> Segmentation:
    """Cluster users into ``num_segments`` segments, capped at the number of distinct profiles.

    A profile holds the fraction of a user's actions of each kind. Identical profiles are
    deduplicated before clustering and weighted by their user count.
    """
    shares = F.array(
        *(
            F.count_if(F.col("event_kind") == kind) / F.count("*")
            for kind in ACTION_KINDS
        )
    )
    users = checkpoint(
        entries(log.filter(all_not_null("user_name")), *ACTION_KINDS)
        .groupBy("user_name")
        .agg(F.count("*").alias("actions"), shares.alias("profile"))
        .filter(F.col("actions") >= min_actions)
    )
    profiles = users.groupBy("profile").agg(F.count("*").alias("users"))
    features = profiles.withColumn("features", array_to_vector("profile"))
    assignments = assign_segments(
        features, "profile", num_segments, weightCol="users"
    ).drop("features")
    assignments = _fill_empty_segments(assignments, num_segments)
    segmented_users = users.join(_with_distance(assignments), "profile")
    centroid_cols = (
        F.col("mean")[index].alias(f"{kind}_share")
        for index, kind in enumerate(ACTION_KINDS)
    )
    return Segmentation(
        segmented_users.select("user_name", "actions", "segment", "distance"),
        _compute_centroids(assignments).select("segment", "users", *centroid_cols),
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    weighted_means = (
        f"sum(profile[{index}] * users) / sum(users)"
        for index in range(len(ACTION_KINDS))
    )
    return assignments.groupBy("segment").agg(
        F.expr(f"array({', '.join(weighted_means)}) AS mean"),
        F.sum("users").alias("users"),
    )


def _with_distance(assignments: DataFrame) -> DataFrame:
    squared_diffs = "zip_with(profile, mean, (own, typical) -> pow(own - typical, 2))"
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    centroids = _compute_centroids(assignments).drop("users")
    return assignments.join(centroids, "segment").withColumn("distance", distance)


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the profile farthest from its centroid.

    Profiles are only taken from segments that have more than one.
    """
    while True:
        sizes = dict(assignments.groupBy("segment").count().collect())
        empty_segments = set(range(min(num_segments, sum(sizes.values())))) - set(sizes)
        if not empty_segments:
            return assignments
        can_reassign = F.col("segment").isin(
            [segment for segment, size in sizes.items() if size > 1]
        )
        candidates = (
            _with_distance(assignments)
            .filter(can_reassign)
            .orderBy(F.desc("distance"), "profile")
        )
        is_farthest = F.col("profile") == F.lit(candidates.first().profile)
        segment = F.when(is_farthest, min(empty_segments)).otherwise(F.col("segment"))
        assignments = assignments.withColumn("segment", segment)
