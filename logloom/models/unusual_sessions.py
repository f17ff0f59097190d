"""Rank sessions by anomaly score.

The model is one histogram per session feature (the ``trait`` column). A feature's ``surprise`` is
the negative log of the fraction of sessions at least as extreme, and a session's score is the sum
over its features (based on Li et al. 2022, outlier detection with empirical distribution
functions). It needs no labels or thresholds, and reports which features drove each score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.json import Int
from logloom.functions.times import elapsed_millis
from logloom.messages import ACTION_KINDS, FAILURE_KINDS, Kind
from logloom.operators.ordered import with_row_number
from logloom.plans.entries import count_requests, entries, all_not_null

_REQUEST_COUNTS = {f"{kind}_requests": kind for kind in (*ACTION_KINDS, *FAILURE_KINDS)}

# Numeric features are anomalous when high; categorical features are anomalous when rare.
_NUMERIC_FEATURES = (
    *_REQUEST_COUNTS,
    "records_fetched",
    "minutes",
    "connections",
    "user_names",
)
_CATEGORICAL_FEATURES = ("start_hour", "on_weekend")

_MAX_REASONS = 3


def extract_session_features(log: DataFrame) -> DataFrame:
    """Return each session's user, time span and features. Duplicate entries have no effect."""
    log = log.filter(all_not_null("session_id", "logged_at"))
    sessions = log.groupBy("session_id").agg(
        F.min("user_name").alias("user_name"),
        *time_span("started_at", "ended_at"),
        F.count_distinct("connection_id").alias("connections"),
        F.count_distinct(F.lower("user_name")).alias("user_names"),
    )
    record_counts = (
        entries(log, Kind.DATASET_COMPLETE, records=Int("Records"))
        .groupBy("session_id", "request_id")
        .agg(F.max(F.greatest("records", F.lit(0))).alias("records"))
        .groupBy("session_id")
        .agg(F.sum("records").alias("records_fetched"))
    )
    time_features = {
        "minutes": F.floor(
            elapsed_millis(F.col("started_at"), F.col("ended_at")) / 60_000
        ),
        "start_hour": F.hour("started_at"),
        "on_weekend": (F.weekday("started_at") >= 5).cast("int"),
    }
    return (
        sessions.join(
            count_requests(log, "session_id", _REQUEST_COUNTS), "session_id", "left"
        )
        .join(record_counts, "session_id", "left")
        .fillna(0)
        .withColumns(time_features)
    )


def _bin_features(features: DataFrame) -> DataFrame:
    """Unpivot and bin the features. Numeric values get four bins per doubling, 256 at most."""
    stack_rows = [
        f"'{name}', bigint({name}), floor(4 * log2(1 + {name}))"
        for name in _NUMERIC_FEATURES
    ]
    stack_rows += [
        f"'{name}', bigint({name}), bigint({name})" for name in _CATEGORICAL_FEATURES
    ]
    return features.selectExpr(
        "*", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (trait, value, bin)"
    )


def fit_histogram_model(features: DataFrame) -> DataFrame:
    """Fit the model, returning (trait, bin, sessions, surprise) for every non-empty bin."""
    histogram = (
        _bin_features(features)
        .groupBy("trait", "bin")
        .agg(F.count("*").alias("sessions"))
    )
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("sessions").over(feature_window.orderBy(F.desc("bin")))
    inverse_frequency = F.when(
        F.col("trait").isin(*_CATEGORICAL_FEATURES),
        F.max("sessions").over(feature_window) / F.col("sessions"),
    ).otherwise(F.sum("sessions").over(feature_window) / tail_count)
    return histogram.withColumn(
        "surprise", F.ln(inverse_frequency).cast("decimal(9,6)")
    )


def rank_sessions(features: DataFrame, model: DataFrame) -> DataFrame:
    """Rank the sessions ``model`` was fitted on by descending score, with the top reasons."""
    session_cols = ["session_id", "user_name", "started_at", "ended_at"]
    reason = F.struct("surprise", F.concat_ws("=", "trait", "value").alias("text"))
    sorted_reasons = F.sort_array(
        F.collect_list(F.when(F.col("surprise") > 0, reason)), asc=False
    )
    scored = (
        _bin_features(features)
        .join(model, ["trait", "bin"])
        .groupBy(*session_cols)
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            F.slice(sorted_reasons["text"], 1, _MAX_REASONS).alias("reasons"),
        )
        .withColumn("normality", -F.col("score"))
    )
    ranked = with_row_number(scored, [], ["normality", "session_id"], "place")
    return ranked.select(*session_cols, "place", "score", "reasons")
