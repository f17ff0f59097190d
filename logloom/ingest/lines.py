"""Load logs that are shipped line by line, one record per line."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import day_of, parse_utc_offset_minutes
from logloom.ingest.records import (
    LOADED,
    REJECTED,
    status_counts,
    has_status,
    parse_records,
    prepare_records,
)
from logloom.ingest.usage_table import UsageTable, collect_log_dates
from logloom.messages import IGNORED_TEMPLATES
from logloom.operators.joins import skew_join
from logloom.sources.scratch import cached, checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineLoadReport:
    """Distinct line counts by status. ``copied`` counts the loaded lines that were new."""

    rejected: int
    ignored: int
    loaded: int
    copied: int


def deduplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by line_id and rename their columns to match the record schema."""
    column_mapping = {"line_no": "record_no", "line_text": "record_text"}
    return raw_lines.dropDuplicates(["line_id"]).withColumnsRenamed(column_mapping)


def load_lines(
    raw_lines: DataFrame,
    table: UsageTable,
    ignored: Collection[str] = IGNORED_TEMPLATES,
) -> LineLoadReport:
    """Append valid lines to ``table`` and quarantine rejected ones. Idempotent."""
    table.open()
    with cached(
        prepare_records(deduplicate_lines(raw_lines), ["line_id"], ignored)
    ) as records:
        copied = table.append(records.filter(has_status(LOADED)))
        table.quarantine(records.filter(has_status(REJECTED)))
        report = LineLoadReport(
            **records.agg(*status_counts()).first().asDict(), copied=copied
        )
    logger.info("%s", report)
    return report


def merge_lines(
    raw_lines: DataFrame,
    table: UsageTable,
    ignored: Collection[str] = IGNORED_TEMPLATES,
) -> DataFrame:
    """Insert the lines that are not already in ``table`` under any entry_id.

    Returns each loadable line's outcome: ``present`` if an entry with the same timestamp, template
    and request id exists, otherwise ``inserted``. Incoming lines are not compared with each other,
    so rerunning an interrupted merge gives the same final state as an uninterrupted one.
    """
    table.open()
    event_key = F.struct("logged_at", "message_template", "request_id").alias("event")
    with cached(
        prepare_records(deduplicate_lines(raw_lines), ["line_id"], ignored)
    ) as records:
        lines = records.filter(has_status(LOADED))
        existing = table.entries_on(collect_log_dates(lines))
        other_entries = existing.join(lines.select("entry_id"), "entry_id", "anti")
        existing_events = other_entries.select(
            event_key, F.lit(True).alias("seen")
        ).distinct()
        existing_ids = existing.selectExpr("entry_id", "true AS merged")
        joined = lines.select("line_id", "entry_id", event_key).join(
            existing_ids, "entry_id", "left"
        )
        outcomes = checkpoint(
            skew_join(joined, existing_events, "event", "left").selectExpr(
                "line_id",
                "event.*",
                "if(merged OR seen, 'present', 'inserted') AS outcome",
            )
        )
        new_lines = lines.join(
            outcomes.filter("outcome = 'inserted'"), "line_id", "semi"
        )
        # Lines with an existing entry_id are ``present``, so no further deduplication is needed.
        table.append(new_lines, may_repeat=False)
        table.quarantine(records.filter(has_status(REJECTED)))
    return outcomes


def localize_line_timestamps(raw_lines: DataFrame, zone: str) -> DataFrame:
    """Convert each valid line's timestamp to local time in ``zone``.

    Timestamps without a UTC offset are assumed to be local already.
    """
    valid = parse_records(deduplicate_lines(raw_lines), zone=zone).filter(
        ~has_status(REJECTED)
    )
    return valid.select(
        "line_id",
        "timestamp_text",
        parse_utc_offset_minutes("timestamp_text").alias("offset_minutes"),
        F.col("logged_at").alias("local_at"),
        day_of("logged_at").alias("local_date"),
    )
