"""Jobs that build the service health reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logloom.health import errors, runs, traffic, warehouse_sql
from logloom.sources.tables import usage_log


def query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warehouse query run, with its status and duration."""
    return runs.query_runs(usage_log(spark, data_dir))


def query_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, failure rate and exact latency percentiles per query family and day."""
    return runs.compute_daily_latency(usage_log(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per query family over the full history."""
    return runs.estimate_latency_quantiles(usage_log(spark, data_dir))


def slowest_count_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest cohort count queries per week, with their user and SQL."""
    return runs.slowest_count_queries(usage_log(spark, data_dir))


def peak_query_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak query concurrency and total busy time per hour."""
    return traffic.compute_peak_concurrency(usage_log(spark, data_dir))


def endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call, user and error counts and median duration per API route."""
    return traffic.endpoint_traffic(usage_log(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message, with IDs, names and numbers masked."""
    return errors.error_signatures(usage_log(spark, data_dir))


def sql_shape_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warehouse execution time per normalized count query."""
    return warehouse_sql.summarize_query_pattern_costs(usage_log(spark, data_dir))


def sql_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users for each warehouse table read by the logged SQL."""
    return warehouse_sql.summarize_table_usage(usage_log(spark, data_dir))
