"""Concept and cohort definition report jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from logloom.concepts import definitions, demand, together
from logloom.schema import USAGE_LOG
from logloom.sources.tables import read_table, usage_log


def concept_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each concept is queried, excluded and browsed."""
    concepts = read_table(spark, data_dir, "concepts")
    return demand.concept_popularity(usage_log(spark, data_dir), concepts)


def concept_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage over each subtree of the concept tree."""
    concepts = read_table(spark, data_dir, "concepts")
    return demand.rollup_concept_usage(usage_log(spark, data_dir), concepts)


def concept_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of concepts queried together."""
    return together.concept_pairs(usage_log(spark, data_dir))


def concept_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each concept's centrality in the co-occurrence graph."""
    return together.compute_concept_centrality(usage_log(spark, data_dir))


def frequent_concept_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four concepts that frequently co-occur in sessions."""
    return together.find_frequent_concept_sets(usage_log(spark, data_dir))


def cohort_query_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and features of each cohort definition."""
    return definitions.complexity(usage_log(spark, data_dir))


def cohort_query_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the concepts added and removed between consecutive count queries in a session."""
    return definitions.compute_query_refinements(usage_log(spark, data_dir))


def saved_query_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved query's transitive dependencies, to show what a delete would break."""
    return definitions.saved_query_dependencies(usage_log(spark, data_dir))


def deleted_queries_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find count queries on either server that reference a saved query after it was deleted."""
    main_log, analyst_log = (
        read_table(spark, data_dir, name).selectExpr(*USAGE_LOG, f"'{name}' AS origin")
        for name in ("usage_log", "analyst_log")
    )
    return definitions.deleted_queries_in_use(main_log.union(analyst_log), "origin")
