"""Retention policy: archive old entries to a cold table, keeping each request in one table."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import day_of
from logloom.ingest.usage_table import UsageTable
from logloom.operators.joins import skew_join
from logloom.plans.entries import all_not_null
from logloom.sources.scratch import write_scratch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiryReport:
    """Counts of entries moved to the cold table and retained in the live table."""

    moved: int
    kept: int


def with_retention_timestamp(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``unit_last_at``: the request's latest timestamp in ``log``, or else the entry's own."""
    request_ends = log.filter(all_not_null("request_id")).groupBy("request_id")
    request_ends = request_ends.agg(F.max("logged_at").alias("unit_last_at"))
    joined = skew_join(entries, request_ends, "request_id", "left")
    return joined.withColumn("unit_last_at", F.coalesce("unit_last_at", "logged_at"))


def expire_entries(
    live: UsageTable, cold: UsageTable, today: date, days: int
) -> ExpiryReport:
    """Archive requests and standalone entries that ended over ``days`` days before ``today``.

    Entries with no retention timestamp are retained. The cold table is written before entries are
    removed from the live table, so an interrupted run is safe to retry. Only request ids and
    timestamps are read from later partitions. Files of rewritten partitions are moved, not
    deleted; see ``sources.daily_table``.
    """
    cutoff = today - timedelta(days)
    log = live.settle().entries()
    may_expire = F.col("log_date").isNull() | (F.col("log_date") < cutoff)
    is_expired = F.coalesce(day_of("unit_last_at") < cutoff, F.lit(False))
    candidates, stats = write_scratch(
        with_retention_timestamp(log.filter(may_expire), log),
        moved=F.count_if(is_expired),
    )
    if stats["moved"]:
        cold.open().append(candidates.filter(is_expired))
        live.replace(candidates.filter(~is_expired), may_expire)
    report = ExpiryReport(stats["moved"], live.entries().count())
    logger.info("%s", report)
    return report
