"""Status and latency of warehouse query runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.json import Text, with_json_fields
from logloom.functions.times import day_of, elapsed_millis, week_of
from logloom.messages import COUNT, END_ROLES, Kind
from logloom.operators.ranking import exact_percentiles, top_n_per_group
from logloom.plans.entries import entries, all_not_null
from logloom.plans.runs import min_logged_at, has_role, get_request_messages, timed_runs
from logloom.sources.scratch import checkpoint, write_scratch


def query_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per started query, with its status and duration.

    The status is ``failed``, ``completed`` or ``unfinished``. Unlike in the views, duplicate
    messages do not cause row fan-out and the duration is in milliseconds.
    """
    runs_df = (
        get_request_messages(log_df)
        .withColumn(
            "failure_json", F.when(has_role("failure"), F.col("properties_json"))
        )
        .groupBy("request_id", "family")
        .agg(
            earliest_entry("user_name", "session_id", where=has_role("start")).alias(
                "start"
            ),
            earliest_entry("failure_json", where=has_role("failure")).alias("failure"),
            min_logged_at("detail").alias("compiled_at"),
            min_logged_at(*END_ROLES).alias("ended_at"),
            F.bool_or(has_role("completion")).alias("completed"),
        )
        .filter(all_not_null("start"))
        .select("*", "failure.failure_json")
    )
    status = F.when(all_not_null("failure"), "failed").when(
        F.col("completed"), "completed"
    )
    return with_json_fields(runs_df, "failure_json", {"error": Text("Error")}).select(
        "family",
        "request_id",
        "start.user_name",
        "start.session_id",
        F.col("start.logged_at").alias("started_at"),
        "compiled_at",
        "ended_at",
        status.otherwise("unfinished").alias("status"),
        "error",
        elapsed_millis(F.col("compiled_at"), F.col("ended_at")).alias("duration_ms"),
    )


def compute_daily_latency(log_df: DataFrame) -> DataFrame:
    """Compute timed run count, failure rate and exact latency percentiles per family and day."""
    group_cols = ["family", "log_date"]
    runs_df = timed_runs(log_df).withColumn("log_date", day_of("began_at"))
    runs_df = checkpoint(runs_df.select(*group_cols, "duration_ms", "failed"))
    totals_df = runs_df.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        (F.count_if("failed") / F.count("*")).alias("failure_rate"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return totals_df.join(
        exact_percentiles(runs_df, group_cols, "duration_ms", percentiles), group_cols
    )


def estimate_latency_quantiles(
    log_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per family using sketches with a 0.01% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        timed_runs(log_df)
        .groupBy("family")
        .agg(
            F.count("*").alias("runs"),
            F.percentile_approx("duration_ms", quantiles, 10_000).alias("duration_ms"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    exploded_df = quantiles_df.select(
        "family", "runs", F.inline(F.arrays_zip("percentile", "duration_ms"))
    )
    return exploded_df.select("family", "percentile", "runs", "duration_ms")


def slowest_count_queries(log_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest count queries per week, looking up SQL only for those rows."""
    runs_df = timed_runs(log_df, [COUNT], ["entry_id"]).withColumn(
        "week_start", week_of("began_at")
    )
    order_by = [F.desc("duration_ms"), "request_id"]
    slowest_df, _ = write_scratch(
        top_n_per_group(runs_df, ["week_start"], order_by, top_n)
    )
    details_df = (
        entries(log_df, Kind.COUNT_SQL).drop("request_id").join(slowest_df, "entry_id")
    )
    return with_json_fields(
        details_df, "properties_json", {"sql_statement": Text("Sql")}
    ).select(
        "week_start",
        "place",
        "request_id",
        "user_name",
        "duration_ms",
        "failed",
        "sql_statement",
    )
