"""Model jobs that read from a data folder and write their artifacts and metrics to ``output``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.models import (
    error_patterns,
    load_forecast,
    query_outcomes,
    recommendations,
    unusual_sessions,
    user_segments,
)
from logloom.models.evaluation import new_run_folder
from logloom.sources.results import publish
from logloom.sources.scratch import checkpoint
from logloom.sources.tables import usage_log

# Default train/test split dates: models train on earlier days and are tested on the rest.
TEST_START_DATE = date(2024, 10, 1)
FORECAST_START_DATE = date(2024, 10, 14)


def predict_query_runtime(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train a model to predict a count query's runtime from its cohort definition."""
    folder = new_run_folder(spark, output, "query_runtime")
    log = usage_log(spark, data_dir)
    return query_outcomes.train_runtime(log, test_from, f"{folder}/model").report(
        folder
    )


def predict_query_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train a model to predict which cohort definitions are likely to fail on the warehouse."""
    folder = new_run_folder(spark, output, "query_failure")
    log = usage_log(spark, data_dir)
    return query_outcomes.train_failure(log, test_from, f"{folder}/model").report(
        folder
    )


def recommend_concepts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Recommend ten new concepts to each user, based on what similar users have queried."""
    folder = new_run_folder(spark, output, "recommendations")
    log = usage_log(spark, data_dir)
    suggestions = recommendations.recommend_concepts(log, test_from).report(folder)
    return publish(suggestions, f"{folder}/suggestions")


def cluster_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into four segments by their distribution of actions."""
    segmentation = user_segments.segment_users(usage_log(spark, data_dir))
    publish(segmentation.segments, output, "user_segments")
    return segmentation.users


def forecast_daily_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: date = FORECAST_START_DATE,
) -> DataFrame:
    """Forecast the number of requests per day for two weeks."""
    forecast = load_forecast.forecast_load(usage_log(spark, data_dir), start_date)
    return forecast.report(new_run_folder(spark, output, "load_forecast"))


def score_unusual_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model of normal sessions and rank anomalous ones for security review."""
    features = checkpoint(
        unusual_sessions.extract_session_features(usage_log(spark, data_dir))
    )
    model = publish(
        unusual_sessions.fit_histogram_model(features), output, "normal_sessions"
    )
    return unusual_sessions.rank_sessions(features, model)


def mine_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring patterns and their variable fields from error messages and stack traces."""
    return error_patterns.mine_error_patterns(usage_log(spark, data_dir))
