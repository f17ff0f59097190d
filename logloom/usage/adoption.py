"""Active user and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import day_of, week_of
from logloom.messages import Kind
from logloom.plans.entries import count_requests, entries, all_not_null

_ROLLING_DAYS = 28

_DAILY_REQUESTS = {
    "logins": Kind.LOGIN,
    "refusals": Kind.UNAUTHORIZED,
    "count_queries": Kind.COUNT_START,
    "dataset_queries": Kind.DATASET_START,
    "exports": Kind.REDCAP_EXPORT,
}


def daily_summary(log: DataFrame) -> DataFrame:
    """Return exact daily user, session and request counts, zero-filling days with no activity."""
    log = log.filter(all_not_null("logged_at")).withColumn(
        "log_date", day_of("logged_at")
    )
    date_range = log.agg(F.sequence(F.min("log_date"), F.max("log_date")).alias("days"))
    sessions = log.groupBy("log_date").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    return (
        date_range.select(F.explode("days").alias("log_date"))
        .join(_count_active_users(log), "log_date", "left")
        .join(sessions, "log_date", "left")
        .join(count_requests(log, "log_date", _DAILY_REQUESTS), "log_date", "left")
        .fillna(0)
    )


def _count_active_users(log: DataFrame) -> DataFrame:
    """Count active users for each day and for the rolling window ending on that day.

    Each day a user is active starts an interval that lasts until their next active day, capped at
    28 days. A user's intervals never overlap, so summing them avoids a distinct count per window.
    """
    active_days = (
        log.filter(all_not_null("user_name")).select("user_name", "log_date").distinct()
    )
    next_active_day = F.lead("log_date").over(
        Window.partitionBy("user_name").orderBy("log_date")
    )
    interval_days = F.least(
        F.datediff(next_active_day, "log_date"), F.lit(_ROLLING_DAYS)
    )
    interval_counts = (
        active_days.withColumn("covered", interval_days)
        .groupBy("log_date", "covered")
        .count()
    )
    return (
        interval_counts.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
        )
        .groupBy(F.date_add("log_date", "days_on").alias("log_date"))
        .agg(
            F.sum(F.when(F.col("days_on") == 0, F.col("count"))).alias("users"),
            F.sum("count").alias("users_28d"),
        )
    )


def weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly login retention, grouping users into cohorts by their first login week."""
    user_weeks = (
        entries(log.filter(all_not_null("user_name", "logged_at")), Kind.LOGIN)
        .select(
            F.lower("user_name").alias("user_key"), week_of("logged_at").alias("week")
        )
        .distinct()
    )
    # In both windows, each partition has at most one row per week.
    first_week = F.min("week").over(Window.partitionBy("user_key"))
    starting_users = F.max("active_users").over(Window.partitionBy("first_week"))
    week_offset = (F.datediff("week", "first_week") / 7).cast("int")
    return (
        user_weeks.withColumn("first_week", first_week)
        .groupBy("first_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "first_week",
            "week_offset",
            starting_users.alias("starting_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("starting_users"))
    )
