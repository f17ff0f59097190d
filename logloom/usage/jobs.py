"""Jobs that build usage reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.results import publish
from logloom.sources.tables import usage_log
from logloom.usage import adoption, datasets, journeys, searches, sketches


def daily_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, sessions, logins, queries and exports per day, with rolling 28-day users."""
    return adoption.daily_summary(usage_log(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back in each week after that of their first login."""
    return adoption.weekly_retention(usage_log(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct users, sessions and requests per period."""
    daily_sketches = sketches.daily_sketches(usage_log(spark, data_dir))
    return sketches.estimate_period_counts(
        publish(daily_sketches, output, "daily_sketches")
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage: login, search, count, fetch and export."""
    return journeys.session_funnel(usage_log(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive user actions."""
    return journeys.action_transitions(usage_log(spark, data_dir))


def dataset_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage, failures and records per dataset, with subtotals and a grand total."""
    return datasets.dataset_rollup(usage_log(spark, data_dir))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each term is searched, returns no results or leads to a count query."""
    return searches.summarise_search_terms(usage_log(spark, data_dir))


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent search terms without counting every distinct term."""
    return searches.estimate_frequent_terms(usage_log(spark, data_dir))
