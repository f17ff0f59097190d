"""Rewrite the usage table to partition it for faster views or to deduplicate reloaded entries."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.times import day_of
from logloom.messages import OTHER_KIND
from logloom.schema import USAGE_LOG
from logloom.session import temporary_settings
from logloom.sources.daily_table import overwrite_daily_partitions
from logloom.sources.scratch import write_scratch

logger = logging.getLogger(__name__)

# Target uncompressed partition size for each deduplication task.
SLICE_BYTES = 128 * 2**20

# Staged partitions are small files. Spark would otherwise pack more into a task than it can sort.
_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "1g"}


def partition_log(log: DataFrame, message_kinds: DataFrame, folder: str) -> DataFrame:
    """Write the log to a Parquet table in ``folder``, partitioned by day and kind, and return it.

    Partition pruning lets views and reports read only the kinds they need. Daily partitions are
    overwritten only if they have changed, and only after their entries have been validated.
    """
    log = log.select(*USAGE_LOG)
    labelled = log.join(message_kinds, "message_template", "left").select(
        *USAGE_LOG,
        day_of("logged_at").alias("log_date"),
        F.coalesce("event_kind", F.lit(OTHER_KIND)).alias("event_kind"),
    )
    if (actual := _compute_checksum(labelled)) != (expected := _compute_checksum(log)):
        raise RuntimeError(
            f"Entries would be lost or doubled: read {expected}, got {actual}"
        )
    return overwrite_daily_partitions(labelled, folder, ["event_kind"])


def _compute_checksum(log: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of the entry ids."""
    return tuple(
        log.agg(F.count("*"), F.sum(F.xxhash64("entry_id").cast("decimal(20)"))).first()
    )


def summarise_partitions(partitioned: DataFrame) -> DataFrame:
    """Return the entry count, request count and time range of each partition."""
    return partitioned.groupBy("event_kind", "log_date").agg(
        F.count("*").alias("entries"),
        F.count_distinct("request_id").alias("requests"),
        *time_span("first_logged_at", "last_logged_at"),
    )


def deduplicate_entries(
    log: DataFrame, partition_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Deduplicate entries that differ only in entry_id, keeping the lowest and counting ``copies``.

    Duplicates share a timestamp, so range partitioning by time colocates them. Each partition, of
    about ``partition_bytes``, sorts in memory, spans few days and compresses well. Rows with skewed
    timestamps that would overflow a partition are instead pre-aggregated before the shuffle and
    hash partitioned by content.
    """
    total_bytes, skewed_hashes = _profile_timestamp_skew(log, partition_bytes)
    num_partitions = max(
        log.sparkSession.sparkContext.defaultParallelism,
        total_bytes // partition_bytes + 1,
    )
    is_skewed = F.xxhash64("logged_at").isin(skewed_hashes)
    partitioned = (
        log.select(*USAGE_LOG)
        .filter(~is_skewed)
        .repartitionByRange(num_partitions, "logged_at")
    )
    return _merge_duplicates(partitioned).union(
        _merge_duplicates(log.filter(is_skewed))
    )


def _profile_timestamp_skew(
    log: DataFrame, partition_bytes: int
) -> tuple[int, list[int]]:
    """Return the estimated log size and hashes of timestamps whose rows exceed ``partition_bytes``.

    The number of hashes is bounded by the number of partitions.
    """
    string_cols = [name for name, sql_type in USAGE_LOG.items() if sql_type == "string"]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols),
        F.lit(8 * len(USAGE_LOG)),
    )
    timestamp_sizes = log.groupBy("logged_at").agg(F.sum(row_bytes).alias("size"))
    skewed_hash = F.when(F.col("size") > partition_bytes, F.xxhash64("logged_at"))
    return tuple(
        timestamp_sizes.agg(
            F.zeroifnull(F.sum("size")), F.collect_list(skewed_hash)
        ).first()
    )


def _merge_duplicates(log: DataFrame) -> DataFrame:
    key_cols = [name for name in USAGE_LOG if name != "entry_id"]
    deduplicated = log.groupBy(*key_cols).agg(
        F.min("entry_id").alias("entry_id"), F.count("*").alias("n")
    )
    return deduplicated.select(*USAGE_LOG, F.col("n").alias("copies"))


def write_deduplicated_log(log: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write the deduplicated log to ``folder``; return the table and the number of rows removed."""
    deduplicated = deduplicate_entries(log).withColumn("log_date", day_of("logged_at"))
    staged, stats = write_scratch(deduplicated, entries=F.sum("copies"))
    with temporary_settings(log.sparkSession, _TASK_PER_FILE_CONF):
        table = overwrite_daily_partitions(staged, folder, rebalance=False)
    removed_count = (stats["entries"] or 0) - stats["rows"]
    logger.info("Removed %d reloaded entries", removed_count)
    return table.drop("log_date"), removed_count
