"""Concept co-occurrence analysis: pairs, centrality and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.graph import page_rank
from logloom.operators.itemsets import mine_frequent_itemsets, count_item_support
from logloom.plans.cohorts import get_concept_usage
from logloom.plans.entries import all_not_null
from logloom.sources.scratch import write_scratch


def _members(log: DataFrame, basket_column: str) -> DataFrame:
    """Return the distinct concepts per ``basket_column`` value, materialized to avoid reparsing."""
    usages = get_concept_usage(log.filter(all_not_null(basket_column)))
    return write_scratch(
        usages.selectExpr(f"{basket_column} AS basket", "concept_id AS item").distinct()
    )[0]


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def concept_pairs(log: DataFrame, min_queries: int = 2) -> DataFrame:
    """Return concept pairs that co-occur in at least ``min_queries`` queries, with their lift."""
    basket_items = _members(log, "request_id")
    item_support = count_item_support(basket_items)
    support_product = F.col("queries_a").cast("double") * F.col("queries_b")
    return (
        mine_frequent_itemsets(basket_items, min_queries, max_size=2)
        .selectExpr(
            "items[0] AS concept_a", "items[1] AS concept_b", "baskets AS together"
        )
        .join(item_support.toDF("concept_a", "queries_a"), "concept_a")
        .join(item_support.toDF("concept_b", "queries_b"), "concept_b")
        .select("concept_a", "concept_b", "together", "queries_a", "queries_b")
        .withColumn(
            "lift",
            F.col("together") * float(_count_baskets(basket_items)) / support_product,
        )
    )


def compute_concept_centrality(log: DataFrame) -> DataFrame:
    """Compute each concept's PageRank in the co-occurrence graph, weighted by shared queries."""
    edges = mine_frequent_itemsets(
        _members(log, "request_id"), min_baskets=1, max_size=2
    ).selectExpr("items[0] AS source", "items[1] AS target", "baskets AS weight")
    return page_rank(edges).withColumnRenamed("node", "concept_id")


def find_frequent_concept_sets(
    log: DataFrame, min_support: float = 0.002, min_sessions: int = 3, max_size: int = 4
) -> DataFrame:
    """Mine frequent concept itemsets across sessions, as candidates for predefined cohorts."""
    basket_items = _members(log, "session_id")
    session_count = _count_baskets(basket_items)
    min_support_count = max(
        min_sessions, math.ceil(Fraction(str(min_support)) * session_count)
    )
    return mine_frequent_itemsets(basket_items, min_support_count, max_size).select(
        F.array_join("items", ",").alias("concept_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("sessions"),
        (F.col("baskets") / session_count).alias("support"),
    )
