"""Profiling jobs that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.ingest.jobs import LISTING_DATE
from logloom.profiling import (
    completeness,
    integrity,
    properties,
    schema_catalog,
    templates,
)
from logloom.sources.tables import read_table, usage_log


def preview_template_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest raw entries for each message template."""
    return templates.preview_entries(usage_log(spark, data_dir))


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which templates match no view, nearly match a view, or never occur."""
    message_kinds_df = read_table(spark, data_dir, "message_kinds")
    return templates.template_coverage(usage_log(spark, data_dir), message_kinds_df)


def flatten_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten log properties into searchable rows of key, type and value."""
    return properties.flatten_properties(usage_log(spark, data_dir))


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each log entry as a human-readable message."""
    return properties.render_messages(usage_log(spark, data_dir))


def property_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog each template's JSON paths and types for view design and schema drift detection."""
    return schema_catalog.property_schema_catalog(usage_log(spark, data_dir))


def request_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests with missing or duplicate messages."""
    return integrity.check_request_integrity(usage_log(spark, data_dir))


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, IDs and flags that cannot be cast to their declared type."""
    return integrity.unconvertible_values(usage_log(spark, data_dir))


def lifted_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promoted column's completeness and consistency with the JSON properties."""
    return completeness.lifted_column_quality(usage_log(spark, data_dir))


def missing_log_files(
    spark: SparkSession, data_dir: str, today: date = LISTING_DATE
) -> DataFrame:
    """Find the days on which a server has no log file in the source, remote or archive folder."""
    source_df, remote_df, archived_df = (
        read_table(spark, data_dir, name).select("file_name")
        for name in ("source_files", "remote_files", "archived_files")
    )
    return completeness.find_missing_days(
        source_df.union(remote_df).union(archived_df), today
    )
