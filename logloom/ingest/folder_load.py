"""Scheduled load: append a folder's completed log files to the usage table, then archive them.

A load is idempotent and can be rerun after a failure at any point. Each file is marked as started,
its entries and rejected records are written, it is marked as loaded, and only then is it archived.
Record ids are deterministic, so records from a previously started file are deduplicated against
the table. All other files are appended without scanning it, so cost scales with the new data.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from logloom.ingest import selection
from logloom.ingest.framing import RANGE_BYTES, read_records
from logloom.ingest.records import (
    LOADED,
    REJECTED,
    status_counts,
    has_status,
    prepare_records,
)
from logloom.ingest.usage_table import UsageTable
from logloom.messages import IGNORED_TEMPLATES
from logloom.session import configure
from logloom.sources import folders
from logloom.sources.paths import StoragePath
from logloom.sources.scratch import cached, checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a folder load.

    Attributes:
        source: The folder that the service writes its logs to.
        table: The target usage table, which must exist.
        archive: Destination for loaded files. A bare name means a subfolder of ``source``.
        today: The day whose files are still being written. Defaults to the current date.
        ignore_current: Whether to defer that day's files to a later load.
        no_archive: Leave loaded files in place. They are reread only if their size changes.
        ignored_templates: Templates to skip, as a list or a comma-separated string.
        specific_file: Load only this file from ``source``, regardless of its name or load history.
        copy_all: A remote folder whose new log files are all copied to ``source`` first.
        copy_latest: A remote folder whose latest new log file is copied to ``source`` first.
        files_per_batch: Number of files written and archived per batch.
        range_bytes: Size of the byte range that one task reads from a file.
        zone: Time zone of logged_at. Timestamps without an offset are assumed to be in this zone.
        line_mode: Treat each line as one record, which allows its keys to appear in any order.
    """

    source: str
    table: str = "usage_log"
    archive: str = "archive"
    today: date | None = None
    ignore_current: bool = True
    no_archive: bool = False
    ignored_templates: Collection[str] | str = IGNORED_TEMPLATES
    specific_file: str | None = None
    copy_all: str | None = None
    copy_latest: str | None = None
    files_per_batch: int = 20_000
    range_bytes: int = RANGE_BYTES
    zone: str = "UTC"
    line_mode: bool = False

    @property
    def archive_folder(self) -> str:
        return self.archive if "/" in self.archive else f"{self.source}/{self.archive}"

    @property
    def current_day(self) -> date:
        return self.today or date.today()

    @property
    def day_to_skip(self) -> date | None:
        return self.current_day if self.ignore_current else None

    @property
    def ignored(self) -> list[str]:
        templates = self.ignored_templates
        return templates.split(",") if isinstance(templates, str) else list(templates)


@dataclass
class LoadReport:
    """Summary of a load. Per-file counts are in the table's ``loaded_files`` under ``load_id``."""

    load_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    files_read: int = 0
    entries_copied: int = 0
    files_not_fetched: int = 0
    files_not_read: int = 0
    files_not_archived: int = 0

    @property
    def has_failures(self) -> bool:
        return bool(
            self.files_not_fetched or self.files_not_read or self.files_not_archived
        )

    def __str__(self) -> str:
        summary = f"Copied {self.entries_copied} entries from {self.files_read} files."
        if self.has_failures:
            summary += f" Not fetched: {self.files_not_fetched}. Not read: {self.files_not_read}."
            summary += f" Not archived: {self.files_not_archived}."
        return summary


class FolderLoad:
    """A single load run. The constructor raises if the source folder or the table is missing."""

    def __init__(self, spark: SparkSession, options: LoadOptions):
        self.spark = configure(spark)
        self.options = options
        self.report = LoadReport()
        self._source = StoragePath(spark, options.source)
        self._archive = StoragePath(spark, options.archive_folder)
        for folder in filter(
            None, (options.source, options.copy_all, options.copy_latest)
        ):
            if not StoragePath(spark, folder).is_folder():
                raise FileNotFoundError(f"The folder {folder} does not exist")
        if str(self._archive) == str(self._source):
            raise ValueError("The archive must not be the source folder itself")
        if not options.no_archive and not self._archive.shares_file_system(
            self._source
        ):
            raise ValueError(
                "The archive must lie on the file system of the source folder"
            )
        self.table = UsageTable(spark, options.table).open()

    def run(self, only: DataFrame | None = None) -> LoadReport:
        """Load all eligible files, optionally restricted to the file_name values in ``only``."""
        if not self.options.no_archive:
            self._archive.make_folder()
        files = self._choose_files(self._fetch_remote_files(), only)
        for batch in _iter_file_batches(files, self.options.files_per_batch):
            stored = [file for file in batch if file.is_stored]
            for is_begun in (True, False):
                if pending := [
                    f for f in batch if not f.is_stored and f.is_begun == is_begun
                ]:
                    stored += self.store(pending)
            if stored and not self.options.no_archive:
                self.archive(stored)
        if (
            self.options.specific_file
            and not self.report.files_read + self.report.files_not_read
        ):
            logger.warning(
                "The file %s is not in %s", self.options.specific_file, self._source
            )
        logger.info("%s", self.report)
        return self.report

    def store(self, files: Sequence[Row]) -> list[Row]:
        """Append the files' entries, quarantine rejected records and mark the files as loaded.

        Returns the stored files. Unreadable files are reported and left for a later load.
        """
        options = self.options
        may_repeat = any(file.is_begun for file in files)
        raw_df = read_records(
            self.spark,
            self._source,
            {file.file_name: file.size for file in files},
            line_mode=options.line_mode,
            range_bytes=options.range_bytes,
        )
        parsed = prepare_records(
            raw_df, ("file_name", "record_no"), options.ignored, options.zone
        )
        listing = self._as_frame(files).withColumn(
            "load_id", F.lit(self.report.load_id)
        )
        failure = F.when(F.isnotnull("read_error"), F.struct("file_name", "read_error"))
        with cached(parsed) as records:
            file_stats = _count_records_per_file(listing, records)
            counts, failures = _checkpoint_with_metric(
                file_stats, F.collect_list(failure)
            )
            unreadable = self._report_unreadable(failures)
            is_readable = ~F.col("file_name").isin(*unreadable)
            records = records.filter(is_readable)
            if files := [file for file in files if file.file_name not in unreadable]:
                self.table.note_begun(listing.filter(is_readable))
                loaded, rejected = (
                    records.filter(has_status(s)) for s in (LOADED, REJECTED)
                )
                self.report.entries_copied += self.table.append(loaded, may_repeat)
                self.table.quarantine(rejected, may_repeat)
                self.table.note_loaded(counts.filter(is_readable))
        self.report.files_read += len(files)
        return files

    def archive(self, files: Sequence[Row]) -> None:
        """Move stored files from the source folder to the archive."""
        move_results = folders.move_files(
            self._as_frame(files), self._source, self._archive
        )
        self.report.files_not_archived += _log_errors(move_results, "archived")

    def _fetch_remote_files(self) -> list[DataFrame]:
        """Copy new remote files to the source folder and return the results per remote folder."""
        results = []
        for folder, copy_all in (
            (self.options.copy_all, True),
            (self.options.copy_latest, False),
        ):
            if not folder:
                continue
            remote = StoragePath(self.spark, folder)
            listing = folders.list_files(self.spark, remote)
            new_files = self._qualifying(
                listing, folders.look_up_files(listing, self._source)
            )
            files_to_copy = (
                new_files if copy_all else selection.get_latest_file(new_files)
            )
            copy_results = checkpoint(
                folders.copy_files(files_to_copy, remote, self._source)
            )
            self.report.files_not_fetched += _log_errors(copy_results, "fetched")
            results.append(copy_results)
        return results

    def _choose_files(
        self, fetched: Sequence[DataFrame], only: DataFrame | None
    ) -> DataFrame:
        """Return the files to process with their size, origin and load state from earlier runs."""
        if name := self.options.specific_file:
            requested = self.spark.createDataFrame(pa.table({"file_name": [name]}))
            files = folders.look_up_files(requested, self._source)
        elif only is not None:
            files = self._qualifying(
                checkpoint(folders.look_up_files(only, self._source))
            )
        else:
            files = self._qualifying(folders.list_files(self.spark, self._source))

        files = files.join(self.table.stored_sizes(files), "file_name", "left")
        is_stored = F.array_contains("stored_sizes", F.col("size")) & F.lit(not name)
        files = files.withColumns(
            {"is_begun": F.isnotnull("stored_sizes"), "is_stored": is_stored}
        )
        if fetched:
            remote = reduce(DataFrame.union, fetched).selectExpr(
                "file_name", "'remote' AS origin"
            )
            files = files.join(remote.distinct(), "file_name", "left")
            return files.fillna({"origin": "source"})
        return files.withColumn("origin", F.lit("source"))

    def _qualifying(
        self, listing: DataFrame, local: DataFrame | None = None
    ) -> DataFrame:
        archived = folders.look_up_files(listing, self._archive)
        decisions = selection.with_load_decision(
            listing, archived, self.options.day_to_skip, local
        )
        return selection.filter_files_to_load(decisions)

    def _report_unreadable(self, failures: Sequence[Row]) -> set[str]:
        errors = dict(failures)
        for name, error in errors.items():
            logger.warning("%s could not be read: %s", name, error)
        self.report.files_not_read += len(errors)
        return set(errors)

    def _as_frame(self, files: Sequence[Row]) -> DataFrame:
        columns = {
            name: [file[name] for file in files]
            for name in ("file_name", "size", "origin")
        }
        return self.spark.createDataFrame(pa.table(columns))


def _checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it with the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def _iter_file_batches(files: DataFrame, batch_size: int) -> Iterator[tuple[Row, ...]]:
    """Snapshot the listing before any file is loaded and iterate over it in batches."""
    snapshot, count = _checkpoint_with_metric(files, F.count("*"))
    # Coalesce: toLocalIterator runs a job per partition, and even a small listing has one per core.
    return batched(
        snapshot.coalesce(count // batch_size + 1).toLocalIterator(), batch_size
    )


def _count_records_per_file(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row of counts per file. Unreadable files may have one per ``read_error``."""
    loaded_timestamp = F.when(has_status(LOADED), F.col("logged_at"))
    counts = records.groupBy("file_name", "read_error").agg(
        F.count("*").alias("records"),
        *status_counts(),
        F.min(loaded_timestamp).alias("first_logged_at"),
        F.max(loaded_timestamp).alias("last_logged_at"),
    )
    return files.join(counts, "file_name", "left").fillna(0)


def _log_errors(results: DataFrame, action: str) -> int:
    error_count = 0
    for file in (
        results.filter(F.col("error").isNotNull()).hint("rebalance").toLocalIterator()
    ):
        logger.warning("%s could not be %s: %s", file.file_name, action, file.error)
        error_count += 1
    return error_count


def load_folder(spark: SparkSession, options: LoadOptions) -> LoadReport:
    """Run a single folder load and return its report."""
    return FolderLoad(spark, options).run()
