"""Overwrite daily partitions of a plain Parquet table partitioned by log_date.

Unchanged partitions are skipped, so a rerun writes nothing. Changed partitions are staged,
validated, and then swapped in by renaming their folders. Nothing is ever deleted: the previous
version of a partition moves to ``_rewrites/<id>/old`` in the table's folder, which readers
ignore. Retention of these backups is up to the table owner.
"""

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.paths import StoragePath

logger = logging.getLogger(__name__)

_DATE_COLUMN = "log_date"


def overwrite_daily_partitions(
    df: DataFrame,
    folder: str,
    subpartition_cols: Sequence[str] = (),
    predicate: Column | None = None,
    *,
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df``, which may derive from it, and read it back.

    ``subpartition_cols`` lists additional partition columns. ``predicate`` is an optional filter
    on log_date that all rows must satisfy; partitions outside it are neither read nor modified.
    If ``df`` is already clustered by day, disable ``rebalance`` to write without a shuffle.
    """
    spark = df.sparkSession
    table = StoragePath(spark, folder)
    if unexpected := [
        name
        for name in table.names()
        if not name.startswith((f"{_DATE_COLUMN}=", "_", "."))
    ]:
        raise ValueError(f"{table} is not a table by day: it holds {unexpected[0]}")
    table.make_folder()
    recover_pending_swaps(spark, folder)

    def read(path: StoragePath) -> DataFrame:
        return spark.read.schema(df.schema).parquet(str(path)).select(*df.columns)

    expected = _compute_daily_checksums(df)
    existing = _compute_daily_checksums(
        read(table) if predicate is None else read(table).filter(predicate)
    )
    changed = {
        day: checksum
        for day, checksum in expected.items()
        if checksum != existing.get(day)
    }
    stale_days = [
        day for day, checksum in existing.items() if checksum != expected.get(day)
    ]
    if changed or stale_days:
        staging_dir = table / f"_rewrites/{uuid.uuid4().hex}"
        changed_df = df.filter(is_in_days(F.col(_DATE_COLUMN), changed))
        if rebalance:
            # Write small partitions as a single file and split large ones across tasks.
            changed_df = changed_df.hint("rebalance", _DATE_COLUMN, *subpartition_cols)
        changed_df.write.partitionBy(_DATE_COLUMN, *subpartition_cols).parquet(
            str(staging_dir / "new")
        )
        if _compute_daily_checksums(read(staging_dir / "new")) != changed:
            raise RuntimeError(
                f"Entries were lost or doubled on their way to {staging_dir}"
            )
        incoming = list(map(_partition_folder_name, changed))
        present = set(table.names())
        outgoing = sorted(
            present.intersection([*incoming, *map(_partition_folder_name, stale_days)])
        )
        (staging_dir / "draft").create(json.dumps([outgoing, incoming]))
        (staging_dir / "draft").rename(staging_dir / "pending")
        recover_pending_swaps(spark, folder)
    return read(table)


def recover_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Complete any pending or interrupted partition swaps."""
    table = StoragePath(spark, folder)
    for staging_dir in (
        table / f"_rewrites/{name}" for name in (table / "_rewrites").names()
    ):
        if not (staging_dir / "pending").exists():
            continue
        outgoing, incoming = json.loads((staging_dir / "pending").read_text())
        backup_dir = staging_dir / "old"
        new_dir = staging_dir / "new"
        backup_dir.make_folder()
        for name in set(outgoing) - set(backup_dir.names()):
            (table / name).rename(backup_dir / name)
        for name in set(incoming) & set(new_dir.names()):
            (new_dir / name).rename(table / name)
        (staging_dir / "pending").rename(staging_dir / "finished")
        if outgoing:
            logger.info(
                "The earlier versions of %d days lie in %s", len(outgoing), backup_dir
            )


def is_in_days(day: Column, days: Collection[date | None]) -> Column:
    """Check whether ``day`` is in ``days``, where None matches entries without a timestamp."""
    is_listed = day.isin([value for value in days if value])
    return is_listed | day.isNull() if None in days else is_listed


def _compute_daily_checksums(df: DataFrame) -> dict[date | None, tuple]:
    """Return each day's row count and order-independent checksum. Collects only one row per day."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    checksums_df = df.groupBy(_DATE_COLUMN).agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20)"))
    )
    return {day: tuple(checksum) for day, *checksum in checksums_df.collect()}


def _partition_folder_name(day: date | None) -> str:
    return f"{_DATE_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}"
