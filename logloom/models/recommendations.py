"""Recommend concepts that similar users have queried.

Users are clustered by concept usage, and concepts are ranked within each segment by how many of
its users have queried them. For a user with n concepts, the top k new ones are always within the
first n + k of that ranking. The cost therefore scales with the number of user-concept interactions
rather than with the cross product of users and concepts.
"""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.models.clustering import assign_segments
from logloom.models.evaluation import EvaluationResult, before
from logloom.operators.ranking import top_n_per_group
from logloom.plans.cohorts import get_concept_usage
from logloom.plans.entries import all_not_null
from logloom.sources.scratch import write_scratch

_NUM_USER_SEGMENTS = 32
_HASH_BUCKETS = 2**13


def recommend_concepts(
    log: DataFrame, test_from: date, top_k: int = 10
) -> EvaluationResult:
    """Recommend ``top_k`` new concepts to each user, based on queries before ``test_from``.

    A hit is a recommended concept that the user queries on or after that date. The baseline
    recommends the concepts with the most users overall.
    """
    interactions, _ = write_scratch(
        get_concept_usage(log.filter(all_not_null("user_name", "logged_at")))
        .groupBy("user_name", "concept_id")
        .agg(F.bool_or(before(test_from)).alias("is_known"))
    )
    train_set = interactions.filter("is_known")
    test_set = interactions.filter("NOT is_known")

    # Each user's list is bounded by the size of the concept catalog.
    user_concepts = train_set.groupBy("user_name").agg(
        F.collect_list("concept_id").alias("concepts")
    )
    hashing_tf = HashingTF(
        numFeatures=_HASH_BUCKETS, inputCol="concepts", outputCol="features"
    )
    segmented = assign_segments(
        hashing_tf.transform(user_concepts),
        "user_name",
        _NUM_USER_SEGMENTS,
        distanceMeasure="cosine",
    )
    users, stats = write_scratch(
        segmented.select("user_name", "segment", F.size("concepts").alias("used"))
    )

    popularity = train_set.groupBy("concept_id").agg(
        (F.count("*") / stats["rows"]).alias("score")
    )
    scores = _compute_segment_scores(users, train_set, popularity)
    recommended, _ = write_scratch(
        _recommend_top_concepts(users, scores, train_set, top_k)
    )
    single_segment = {"segment": F.lit(0)}
    baseline = _recommend_top_concepts(
        users.withColumns(single_segment),
        popularity.withColumns(single_segment),
        train_set,
        top_k,
    )

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(
            test_set, ["user_name", "concept_id"], "semi"
        ).count()

    return EvaluationResult(
        recommended,
        {"hits": count_hits(recommended), "baseline_hits": count_hits(baseline)},
    )


def _compute_segment_scores(
    users: DataFrame, interactions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Score each concept by the smoothed fraction of each segment's users who have queried it.

    Smoothing adds one average pseudo-user to every segment, so that all concepts get a score.
    """
    votes = interactions.join(users, "user_name").selectExpr(
        "segment", "concept_id", "1D AS score"
    )
    prior = popularity.withColumn(
        "segment", F.explode(F.lit(list(range(_NUM_USER_SEGMENTS))))
    )
    segment_sizes = users.groupBy("segment").agg((F.count("*") + 1).alias("voters"))
    return (
        votes.unionByName(prior)
        .groupBy("segment", "concept_id")
        .agg(F.sum(F.col("score").cast("decimal(18,15)")).cast("double").alias("votes"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "concept_id", "votes / voters AS score")
    )


def _recommend_top_concepts(
    users: DataFrame, scores: DataFrame, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unused concepts, ranked by their segment's scores."""
    # Each window partition is bounded: one row per concept in the catalog.
    rank_window = Window.partitionBy("segment").orderBy(F.desc("score"), "concept_id")
    ranking = scores.withColumn("rank", F.row_number().over(rank_window))
    candidates = (
        users.withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("used") + top_k)))
        .join(ranking, ["segment", "rank"])
        .join(interactions, ["user_name", "concept_id"], "anti")
    )
    top_concepts = top_n_per_group(candidates, ["user_name"], ["rank"], top_k)
    return top_concepts.select("user_name", "place", "concept_id", "score")
