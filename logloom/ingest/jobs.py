"""Ingest jobs that read log files and shipped log lines from the tables in a data directory."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logloom.ingest import framing, lines, selection
from logloom.ingest.records import REJECTED, has_status, parse_records
from logloom.ingest.usage_table import UsageTable
from logloom.schema import USAGE_LOG
from logloom.sources.results import publish
from logloom.sources.scratch import new_output_folder
from logloom.sources.tables import read_table, usage_log

# Default date on which the folder listings were taken.
LISTING_DATE = date(2024, 11, 10)


def plan_file_selection(
    spark: SparkSession, data_dir: str, today: date = LISTING_DATE
) -> DataFrame:
    """Return whether each local and remote file would load on ``today``, or its skip reason."""
    source, remote, archived = (
        read_table(spark, data_dir, name).select("file_name")
        for name in ("source_files", "remote_files", "archived_files")
    )
    return selection.plan_selection(source, remote, archived, today)


def frame_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all source files into numbered records."""
    return framing.frame_records(read_table(spark, data_dir, "source_files"))


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all source records and write the rejected ones with their rejection reason."""
    rejected = parse_records(frame_records(spark, data_dir)).filter(
        has_status(REJECTED)
    )
    quarantine_df = rejected.select("file_name", "record_no", "reason", "record_text")
    return publish(quarantine_df, output, "quarantine")


def localize_timestamps(
    spark: SparkSession, data_dir: str, zone: str = "America/Chicago"
) -> DataFrame:
    """Convert the shipped lines' timestamps from any UTC offset to the site's local time."""
    return lines.localize_line_timestamps(
        read_table(spark, data_dir, "log_lines"), zone
    )


def ingest_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the shipped lines into the usage table in ``output``, and return its entries."""
    table = _get_usage_table(spark, output)
    lines.load_lines(read_table(spark, data_dir, "log_lines"), table)
    lineage_columns = ["line_id", "file_name", "int(record_no) AS line_no"]
    return table.entries().selectExpr(*lineage_columns, *USAGE_LOG)


def merge_lines_into_usage_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the usage table to ``output`` and merge the shipped lines into that copy."""
    table = _get_usage_table(spark, output)
    table.append(usage_log(spark, data_dir))
    return lines.merge_lines(read_table(spark, data_dir, "log_lines"), table)


def _get_usage_table(spark: SparkSession, output: str | None) -> UsageTable:
    """Get or create the usage table in a folder, with a unique name derived from the path."""
    folder = output or new_output_folder(spark, "usage_table")
    name = f"usage_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    return UsageTable(spark, name).create(folder)
