"""Complexity, refinements and dependencies of cohort definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Each, Uuid
from logloom.messages import Kind
from logloom.operators.graph import shortest_paths
from logloom.operators.ordered import with_running_values, as_of_join
from logloom.plans import cohorts
from logloom.plans.entries import entries, all_not_null
from logloom.plans.saved_queries import get_deletions, saves
from logloom.session import get_service


def complexity(log: DataFrame) -> DataFrame:
    """Compute size and feature usage metrics for each logged definition. Requires no shuffle."""
    panels = cohorts.definition_metrics_field(get_service(log.sparkSession))
    count_queries = entries(log, Kind.COUNT_START, readable_only=True, panels=panels)
    metrics = (
        column.alias(name) for name, column in cohorts.definition_metrics().items()
    )
    return count_queries.select("entry_id", "request_id", "user_name", *metrics)


def compute_query_refinements(log: DataFrame) -> DataFrame:
    """Return the concepts each count query added and removed since its session's previous one."""
    valid_entries = log.filter(all_not_null("session_id", "logged_at"))
    count_queries = entries(
        valid_entries,
        Kind.COUNT_START,
        readable_only=True,
        panels=_get_panels_field(log),
    )
    query_struct = F.struct(
        "entry_id", "request_id", cohorts.extract_concept_ids().alias("concepts")
    )
    deduplicated = count_queries.groupBy("session_id", "logged_at").agg(
        F.min(query_struct).alias("kept")
    )
    lagged_queries = with_running_values(
        deduplicated.select(
            "session_id", "logged_at", "kept.request_id", "kept.concepts"
        ),
        ["session_id"],
        ["logged_at"],
        sums={"step_no": F.lit(1)},
        previous={"before": F.col("concepts")},
    )
    previous_concepts = F.coalesce("before", F.array())
    return lagged_queries.select(
        "session_id",
        F.col("step_no").cast("int"),
        "request_id",
        "logged_at",
        F.array_except("concepts", previous_concepts).alias("added"),
        F.array_except(previous_concepts, "concepts").alias("removed"),
        F.size(F.array_intersect("concepts", previous_concepts)).alias("kept"),
    )


def saved_query_dependencies(log: DataFrame) -> DataFrame:
    """Return each saved query's transitive dependencies with their shortest-path distance."""
    count_queries = entries(
        log, Kind.COUNT_START, source=Uuid("QueryId"), panels=_get_panels_field(log)
    )
    edges = count_queries.filter(all_not_null("source")).select(
        "source", F.explode(cohorts.extract_embedded_query_ids()).alias("target")
    )
    return shortest_paths(edges).toDF("query_id", "depends_on", "distance")


def deleted_queries_in_use(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each reference from a count query to a deleted saved query, with deletion details.

    A query is considered deleted from just after a delete until its next successful save.
    ``extra_columns`` names additional log columns to pass through.
    """
    count_queries = entries(
        log.filter(all_not_null("logged_at")),
        Kind.COUNT_START,
        panels=_get_panels_field(log),
    )
    query_id = F.explode(cohorts.extract_embedded_query_ids()).alias("query_id")
    query_refs = count_queries.select(
        *extra_columns,
        "entry_id",
        query_id,
        "logged_at",
        "user_name",
        "session_id",
        "request_id",
    )
    with_deletions = as_of_join(
        query_refs, get_deletions(log), "query_id", "deletion", same_time=False
    )
    save_events = saves(log).select("query_id", "entry_id", "logged_at")
    return (
        as_of_join(
            with_deletions.filter(all_not_null("deletion")),
            save_events,
            "query_id",
            "revival",
        )
        .filter("(revival.logged_at > deletion.logged_at) IS NOT TRUE")
        .selectExpr(
            *query_refs.columns,
            "deletion.logged_at AS deleted_at",
            "deletion.user_name AS deleted_by",
            "deletion.force",
        )
    )


def _get_panels_field(log: DataFrame) -> Each:
    return cohorts.definition(get_service(log.sparkSession))
