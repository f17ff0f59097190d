"""Audit report jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from logloom.audit import accounts, column_lineage, data_access, trail
from logloom.sources.results import publish
from logloom.sources.tables import usage_log


def user_audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one ordered timeline per user of everything they did."""
    user_actions = trail.audit_trail(usage_log(spark, data_dir))
    return publish(user_actions, output, "audit_trail")


def sample_whole_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of sessions, with all their entries."""
    return trail.sample_sessions(usage_log(spark, data_dir))


def identified_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each data fetch and export against the attestation in effect."""
    return data_access.audit_identified_access(usage_log(spark, data_dir))


def export_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each export back to its cohort and the datasets fetched for it."""
    return data_access.export_provenance(usage_log(spark, data_dir))


def small_cohort_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive counts whose small difference could re-identify patients."""
    return data_access.small_cohort_differences(usage_log(spark, data_dir))


def data_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the records fetched per user and day, flagging days far above the user's baseline."""
    return data_access.detect_volume_outliers(usage_log(spark, data_dir))


def refused_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each user was denied access, and whether they later logged in."""
    return accounts.summarize_denied_users(usage_log(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature usage and idle days per user."""
    return accounts.summarize_user_activity(usage_log(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session, count the same user's other sessions that overlap it."""
    return accounts.overlapping_sessions(usage_log(spark, data_dir))


def linked_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions that are linked by shared connections."""
    return accounts.group_linked_sessions(usage_log(spark, data_dir))


def sql_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse columns that each user's queries read or filtered on."""
    return column_lineage.build_column_lineage(usage_log(spark, data_dir))
