"""Warehouse query concurrency and API traffic metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.text import UUID_PATTERN
from logloom.functions.times import (
    MILLIS_PER_HOUR,
    elapsed_millis,
    epoch_millis,
    from_epoch_hours,
)
from logloom.operators.ordered import with_running_values
from logloom.operators.ranking import exact_percentiles
from logloom.plans.entries import all_not_null
from logloom.plans.runs import timed_runs
from logloom.sources.scratch import checkpoint


def _to_epoch_hour(millis: Column) -> Column:
    return F.floor(millis / MILLIS_PER_HOUR)


def compute_peak_concurrency(log_df: DataFrame) -> DataFrame:
    """Compute the active run count, peak concurrency and total busy time per hour.

    Uses a sweep line: each run emits +1 at its start and -1 at its end. Each hour is seeded with
    the runs carried over from earlier hours, so hours can be processed independently.
    """
    runs_df = timed_runs(log_df).filter(F.col("duration_ms") > 0)
    start_ms = epoch_millis(F.col("began_at"))
    end_ms = start_ms + F.col("duration_ms")
    intervals_df = checkpoint(
        runs_df.select(
            start_ms.alias("began"),
            end_ms.alias("ended"),
            _to_epoch_hour(start_ms).alias("first_hour"),
            _to_epoch_hour(end_ms - 1).alias("last_hour"),
        )
    )
    events_df = intervals_df.selectExpr(
        "stack(2, first_hour, began, 1L, last_hour, ended, -1L) AS (hour, instant, change)"
    )
    carryover_df = (
        intervals_df.filter("first_hour < last_hour")
        .groupBy("first_hour", "last_hour")
        .agg(F.count("*").alias("change"))
        .selectExpr("explode(sequence(first_hour + 1, last_hour)) AS hour", "change")
        .withColumn("instant", F.col("hour") * MILLIS_PER_HOUR)
    )
    deltas_df = (
        events_df.unionByName(carryover_df)
        .groupBy("hour", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.greatest("change", F.lit(0))).alias("begun"),
        )
    )
    concurrency_df = with_running_values(
        deltas_df, ["hour"], ["instant"], sums={"active": F.col("change")}
    )
    ms_to_hour_end = (F.col("hour") + 1) * MILLIS_PER_HOUR - F.col("instant")
    return concurrency_df.groupBy(
        from_epoch_hours(F.col("hour")).alias("hour_start")
    ).agg(
        F.sum("begun").alias("runs"),
        F.max("active").alias("peak"),
        F.sum(F.col("change") * ms_to_hour_end).alias("busy_ms"),
    )


def _normalize_route(path_col: str) -> Column:
    """Lowercase a request path, strip its query string and trailing slashes, and mask IDs."""
    base_path = F.rtrim(F.lower(F.substring_index(path_col, "?", 1)), F.lit("/"))
    return F.regexp_replace(
        base_path, rf"(?<![^/])(?:{UUID_PATTERN}|\d+)(?![^/])", "{id}"
    )


def endpoint_traffic(log_df: DataFrame) -> DataFrame:
    """Compute call, user and failed call counts and median call duration per route.

    A call's duration is the time between its first and last log entries.
    """
    # A call's entries usually share a path and user, so pre-aggregate before normalizing routes.
    preaggregated_df = checkpoint(
        log_df.filter(all_not_null("request_path", "request_id", "logged_at"))
        .groupBy("request_id", "request_path", "user_name")
        .agg(
            *time_span("first_at", "last_at"),
            F.bool_or(F.lower("log_level").isin("error", "fatal")).alias("failed"),
        )
        .withColumn("route", _normalize_route("request_path"))
        .drop("request_path")
    )
    calls_df = preaggregated_df.groupBy("route", "request_id").agg(
        elapsed_millis(F.min("first_at"), F.max("last_at")).alias("span_ms"),
        F.bool_or("failed").alias("failed"),
    )
    totals_df = calls_df.groupBy("route").agg(
        F.count("*").alias("calls"), F.count_if("failed").alias("error_calls")
    )
    user_counts_df = preaggregated_df.groupBy("route").agg(
        F.count_distinct("user_name").alias("users")
    )
    medians_df = exact_percentiles(
        calls_df, ["route"], "span_ms", {"median_span_ms": 50}
    )
    return (
        totals_df.join(user_counts_df, "route")
        .join(medians_df, "route")
        .select("route", "calls", "users", "error_calls", "median_span_ms")
    )
