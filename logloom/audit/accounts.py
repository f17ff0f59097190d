"""Account audits: denied access, inactive users and possible session sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.times import day_of
from logloom.messages import Kind
from logloom.operators.graph import connected_components
from logloom.operators.joins import skew_join
from logloom.operators.ordered import with_running_values
from logloom.plans.access import refusals
from logloom.plans.entries import count_requests, entries, all_not_null
from logloom.sources.scratch import write_scratch

_ACTIVITY_EVENT_KINDS = {
    "searches": Kind.HINTS_SEARCH,
    "count_queries": Kind.COUNT_START,
    "dataset_queries": Kind.DATASET_START,
    "demographics_queries": Kind.DEMOGRAPHICS_START,
    "saves": Kind.SAVE_START,
    "exports": Kind.REDCAP_EXPORT,
}


def summarize_denied_users(log: DataFrame) -> DataFrame:
    """Return each denied user's denial counts, time range and first login after the first denial."""
    denial_stats = (
        refusals(log)
        .distinct()
        .groupBy("refused_user")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct(day_of("logged_at")).alias("refusal_days"),
            *time_span("first_refused_at", "last_refused_at"),
        )
    )
    logins = entries(log, Kind.LOGIN).selectExpr(
        "lower(user_name) AS refused_user", "logged_at"
    )
    first_login_after_denial = (
        skew_join(logins, denial_stats, "refused_user")
        .filter(F.col("logged_at") > F.col("first_refused_at"))
        .groupBy("refused_user")
        .agg(F.min("logged_at").alias("admitted_at"))
    )
    return denial_stats.join(first_login_after_denial, "refused_user", "left")


def summarize_user_activity(log: DataFrame) -> DataFrame:
    """Summarize feature usage and idle days per user, matching names case-insensitively.

    Idle days are counted up to the last day on which any user was active.
    """
    log = log.filter(all_not_null("user_name", "logged_at")).withColumn(
        "user_key", F.lower("user_name")
    )
    user_stats = log.groupBy("user_key").agg(
        *time_span("first_seen", "last_seen"),
        F.count_distinct(day_of("logged_at")).alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
    )
    latest_date = log.select(F.max(day_of("logged_at"))).scalar()
    return (
        user_stats.join(
            count_requests(log, "user_key", _ACTIVITY_EVENT_KINDS), "user_key", "left"
        )
        .fillna(0, list(_ACTIVITY_EVENT_KINDS))
        .withColumn("idle_days", F.datediff(latest_date, day_of("last_seen")))
    )


def overlapping_sessions(log: DataFrame) -> DataFrame:
    """Return each session's time range and how many of the user's other sessions overlap it.

    The count is the number of other sessions started by its end, minus those that ended before its
    start. A single sweep-line pass over start and end events gives both, avoiding a self-join.
    """
    session_keys = ["user_name", "session_id"]
    sessions = (
        log.filter(all_not_null(*session_keys, "logged_at"))
        .groupBy(*session_keys)
        .agg(
            *time_span("started_at", "ended_at"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("connection_id").alias("connections"),
        )
    )
    # Starts sort before ends at the same timestamp, so sessions that share only a boundary overlap.
    boundaries = sessions.selectExpr(
        "*", "stack(2, started_at, 0, ended_at, 1) AS (instant, is_end)"
    )
    is_end = F.col("is_end")
    running_counts = with_running_values(
        boundaries,
        ["user_name"],
        ["instant", "is_end", "session_id"],
        sums={"begun": 1 - is_end, "ended": is_end},
    )
    signed_count = F.when(is_end == 1, F.col("begun")).otherwise(-F.col("ended"))
    return running_counts.groupBy(*sessions.columns).agg(
        (F.sum(signed_count) - 1).alias("overlap_count")
    )


def group_linked_sessions(log: DataFrame) -> DataFrame:
    """Assign each session to a connected component of sessions linked by shared connection ids."""
    session_connections, _ = write_scratch(
        log.filter(all_not_null("session_id"))
        .select("session_id", "connection_id", "user_name")
        .distinct()
    )
    # Linking a connection's sessions to one hub session gives the same components as all pairs.
    valid_connections = session_connections.filter(all_not_null("connection_id"))
    hubs = valid_connections.groupBy("connection_id").agg(
        F.min("session_id").alias("target")
    )
    edges = skew_join(valid_connections, hubs, "connection_id")
    edges = edges.selectExpr("session_id AS source", "target")

    components = connected_components(edges).withColumnRenamed("node", "session_id")
    group_members, _ = write_scratch(
        session_connections.join(components, "session_id", "left").selectExpr(
            "session_id",
            "lower(user_name) AS user_key",
            "coalesce(component, session_id) AS label",
        )
    )
    group_stats = group_members.groupBy("label").agg(
        F.min("session_id").alias("group_id"),
        F.count_distinct("session_id").alias("group_sessions"),
        F.count_distinct("user_key").alias("group_users"),
    )
    sessions = group_members.select("session_id", "label").distinct()
    return skew_join(sessions, group_stats, "label").drop("label")
