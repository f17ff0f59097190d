"""Usage metrics for each concept and each subtree of the concept tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import count_distinct_if
from logloom.functions.json import Flag, Uuid
from logloom.messages import Kind
from logloom.operators.graph import shortest_paths
from logloom.plans.cohorts import get_concept_usage, definition
from logloom.plans.entries import entries, all_not_null
from logloom.session import get_service
from logloom.sources.scratch import write_scratch


def concept_popularity(log: DataFrame, concepts: DataFrame) -> DataFrame:
    """Count how often each concept is queried, excluded and browsed.

    The result includes unused concepts and logged ids that are no longer in the concept tree.
    """
    log = log.filter(all_not_null("request_id"))
    include_flags = {"panel_in": Flag("IncludePanel")}, {
        "sub_in": Flag("IncludeSubPanel")
    }
    items = entries(
        log,
        Kind.COUNT_START,
        panels=definition(get_service(log.sparkSession), *include_flags),
    )
    for array_column in ("panels", "sub_panels", "items"):
        items = items.select("*", F.inline(array_column))
    is_excluded = ~F.col("panel_in") | ~F.col("sub_in")
    query_stats = (
        items.filter(all_not_null("resource_id") & ~F.col("embedded"))
        .groupBy(F.col("resource_id").alias("concept_id"))
        .agg(
            F.count_distinct("request_id").alias("queries"),
            F.count_distinct("user_name").alias("users"),
            count_distinct_if(is_excluded, "request_id").alias("excluding_queries"),
            F.max("logged_at").alias("last_used_at"),
        )
    )
    browse_stats = (
        entries(log, Kind.CONCEPT_CHILDREN, concept_id=Uuid("Parent"))
        .filter(all_not_null("concept_id"))
        .groupBy("concept_id")
        .agg(F.count_distinct("request_id").alias("expansions"))
    )
    count_columns = ["queries", "users", "excluding_queries", "expansions"]
    return (
        concepts.withColumn("in_tree", F.lit(True))
        .join(query_stats, "concept_id", "full")
        .join(browse_stats, "concept_id", "full")
        .fillna({"in_tree": False, **dict.fromkeys(count_columns, 0)})
        .select("concept_id", "in_tree", "concept_name", *count_columns, "last_used_at")
    )


def _expand_subtrees(concepts: DataFrame) -> DataFrame:
    """Build a (root, concept_id) closure table pairing each concept with itself and descendants."""
    edges = concepts.selectExpr("concept_id AS source", "parent_id AS target")
    edges = edges.join(concepts.selectExpr("concept_id AS target"), "target", "semi")
    ancestor_paths = shortest_paths(edges).filter("source != target")
    return ancestor_paths.selectExpr(
        "target AS root", "source AS concept_id"
    ).unionByName(concepts.selectExpr("concept_id AS root", "concept_id"))


def rollup_concept_usage(log: DataFrame, concepts: DataFrame) -> DataFrame:
    """Roll up query and user counts over each concept and its descendants."""
    subtrees = _expand_subtrees(concepts)
    root = F.col("root").alias("concept_id")
    depths = subtrees.groupBy("concept_id").agg(
        (F.count("*") - 1).cast("int").alias("ancestors")
    )
    subtree_sizes = subtrees.groupBy(root).agg(F.count("*").alias("subtree_concepts"))
    usages = get_concept_usage(log.filter(all_not_null("request_id")))
    usages, _ = write_scratch(usages.select("concept_id", "request_id", "user_name"))
    query_counts = (
        usages.join(subtrees, "concept_id")
        .groupBy("root", "request_id")
        .agg(F.bool_or(F.col("root") == F.col("concept_id")).alias("direct"))
        .groupBy(root)
        .agg(
            F.count_if("direct").alias("direct_queries"),
            F.count("*").alias("subtree_queries"),
        )
    )
    subtree_users = (
        usages.select("concept_id", "user_name").distinct().join(subtrees, "concept_id")
    )
    subtree_users = subtree_users.groupBy(root).agg(
        F.count_distinct("user_name").alias("subtree_users")
    )
    tree_stats = depths.join(subtree_sizes, "concept_id")
    return (
        tree_stats.join(query_counts, "concept_id", "left")
        .join(subtree_users, "concept_id", "left")
        .fillna(0)
    )
