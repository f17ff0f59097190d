"""The target catalog table for loads, with its quarantine and file-tracking tables."""

from collections.abc import Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom import schema
from logloom.functions.text import quote_table_name, sql_string
from logloom.functions.times import day_of
from logloom.plans.entries import kind_label
from logloom.sources.daily_table import (
    recover_pending_swaps,
    is_in_days,
    overwrite_daily_partitions,
)
from logloom.sources.paths import StoragePath

_SOURCE_COLUMNS = {"file_name": "string", "record_no": "bigint", "line_id": "bigint"}

ENTRIES_SCHEMA: schema.Columns = {
    **schema.USAGE_LOG,
    **_SOURCE_COLUMNS,
    "part_no": "int",
    "log_date": "date",
    "event_kind": "string",
}

QUARANTINE_SCHEMA: schema.Columns = {
    "entry_id": "string",
    **_SOURCE_COLUMNS,
    "reason": "string",
    "record_text": "string",
}

LOADED_FILES_SCHEMA: schema.Columns = {
    "load_id": "string",
    "file_name": "string",
    "size": "bigint",
    "origin": "string",
    "records": "bigint",
    "rejected": "bigint",
    "ignored": "bigint",
    "loaded": "bigint",
    "first_logged_at": "timestamp_ntz",
    "last_logged_at": "timestamp_ntz",
}


class MissingTableError(LookupError):
    """The usage table has not been created."""


class UsageTable:
    """The table ``name`` and its companion tables ``<name>_quarantine`` and ``<name>_files``.

    Any table with the 14 usage columns is supported. Tables created here also store each entry's
    source file and position, and are partitioned by log_date and event_kind. Only one job may
    write to a table at a time.
    """

    def __init__(self, spark: SparkSession, name: str = "usage_log"):
        self.spark = spark
        self.name = name
        self._quarantine = f"{name}_quarantine"
        self._files = f"{name}_files"

    def create(self, location: str | None = None) -> "UsageTable":
        """Create any missing tables under ``location``, or in the warehouse by default.

        Existing data at ``location`` is registered with the new tables.
        """
        root = StoragePath(self.spark, location) if location else None
        is_new = not self.exists()
        self._declare(self.name, ENTRIES_SCHEMA, root and root / "usage_log.parquet")
        self._declare(
            self._quarantine, QUARANTINE_SCHEMA, root and root / "quarantine.parquet"
        )
        self._declare(
            self._files, LOADED_FILES_SCHEMA, root and root / "loaded_files.parquet"
        )
        if root and is_new:
            self.spark.catalog.recoverPartitions(quote_table_name(self.name))
        return self

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(quote_table_name(self.name))

    def require(self) -> None:
        """Raise if the table is missing or does not match the usage schema."""
        if not self.exists():
            raise MissingTableError(f"The table {self.name} does not exist")
        schema.check_columns(self.entries(), schema.USAGE_LOG, self.name)

    def open(self) -> "UsageTable":
        """Prepare the tables for a load and refresh them to pick up external writes."""
        self.require()
        self._declare(self._quarantine, QUARANTINE_SCHEMA)
        self._declare(self._files, LOADED_FILES_SCHEMA)
        for name in (self.name, self._quarantine, self._files):
            self.spark.catalog.refreshTable(quote_table_name(name))
        return self

    def entries(self) -> DataFrame:
        return self.spark.table(quote_table_name(self.name))

    def entries_on(self, days: Collection[date | None]) -> DataFrame:
        """Return the entries logged on the given days, using partition pruning where possible."""
        entries = self.entries()
        day = (
            F.col("log_date") if "log_date" in entries.columns else day_of("logged_at")
        )
        return entries.filter(is_in_days(day, days))

    def quarantined(self) -> DataFrame:
        return self.spark.table(quote_table_name(self._quarantine))

    def loaded_files(self) -> DataFrame:
        return self.spark.table(quote_table_name(self._files)).filter(
            "records IS NOT NULL"
        )

    def stored_sizes(self, files: DataFrame) -> DataFrame:
        """Return previously started ``files`` with the ``stored_sizes`` of completed loads."""
        history = self.spark.table(quote_table_name(self._files)).join(
            files, "file_name", "semi"
        )
        sizes = F.collect_set(F.when(F.isnotnull("records"), F.col("size")))
        return history.groupBy("file_name").agg(sizes.alias("stored_sizes"))

    def append(self, entries: DataFrame, may_repeat: bool = True) -> int:
        """Append entries and return the number written. If ``may_repeat``, skip existing ids."""
        if may_repeat and self._may_hold_entries():
            existing_ids = self.entries_on(collect_log_dates(entries)).select(
                "entry_id"
            )
            entries = entries.join(existing_ids, "entry_id", "anti")
        partition_columns = {
            "log_date": day_of("logged_at"),
            "event_kind": kind_label(),
        }
        observation = Observation()
        rebalanced = entries.withColumns(partition_columns).hint(
            "rebalance", *partition_columns
        )
        self._insert(
            self.name, rebalanced.observe(observation, F.count("*").alias("entries"))
        )
        return observation.get["entries"]

    def replace(self, entries: DataFrame, scope: Column) -> None:
        """Overwrite the partitions matching ``scope``, a log_date predicate, with ``entries``."""
        df = entries.select(*self.entries().columns)
        overwrite_daily_partitions(df, self._location(), ["event_kind"], scope)
        self.settle()

    def settle(self) -> "UsageTable":
        """Complete any interrupted ``replace`` and sync the catalog's partition metadata."""
        schema.check_columns(self.open().entries(), ENTRIES_SCHEMA, self.name)
        recover_pending_swaps(self.spark, self._location())
        self.spark.sql(f"REPAIR TABLE {quote_table_name(self.name)} SYNC PARTITIONS")
        return self

    def quarantine(self, records: DataFrame, may_repeat: bool = True) -> None:
        """Quarantine rejected records for later repair. If ``may_repeat``, skip existing ids."""
        if may_repeat:
            min_name, max_name = records.agg(
                F.min("file_name"), F.max("file_name")
            ).first()
            # Names are date-prefixed, so Parquet min/max statistics prune most of the quarantine.
            existing = self.quarantined().filter(
                F.col("file_name").between(min_name, max_name)
            )
            records = records.join(existing.select("entry_id"), "entry_id", "anti")
        self._insert(self._quarantine, records.hint("rebalance", "file_name"))

    def note_begun(self, files: DataFrame) -> None:
        """Mark files as started, without counts. From now on they may be partially written."""
        self._insert(self._files, files.coalesce(1))

    def note_loaded(self, files: DataFrame) -> None:
        """Mark files as fully loaded."""
        self._insert(self._files, files.coalesce(1))

    def _may_hold_entries(self) -> bool:
        """Return False if catalog metadata shows the table is empty. No file is listed or read."""
        try:
            return not self.spark.sql(
                f"SHOW PARTITIONS {quote_table_name(self.name)}"
            ).isEmpty()
        except AnalysisException:
            # The table is not partitioned, or the catalog does not track its partitions.
            return True

    def _location(self) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(self.name)}"
        ).collect()
        return next(
            row.data_type for row in reversed(details) if row.col_name == "Location"
        )

    def _declare(
        self, name: str, columns: schema.Columns, location: StoragePath | None = None
    ) -> None:
        statement = f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({schema.to_ddl(columns)})"
        statement += " USING parquet"
        if "log_date" in columns:
            statement += " PARTITIONED BY (log_date, event_kind)"
        if location:
            location.make_folder()
            statement += f" LOCATION {sql_string(str(location))}"
        self.spark.sql(statement)

    def _insert(self, name: str, df: DataFrame) -> None:
        """Append by column name. Table columns missing from ``df`` are set to null."""
        table = quote_table_name(name)
        select_exprs = [
            column if column in df.columns else f"NULL AS {quote_table_name(column)}"
            for column in self.spark.table(table).columns
        ]
        df.selectExpr(*select_exprs).write.insertInto(table)


def collect_log_dates(entries: DataFrame) -> list[date | None]:
    """Collect the distinct log dates, including None if any timestamp is null.

    There is at most one row per calendar day, so the result is safe to collect to the driver.
    """
    return [day for [day] in entries.select(day_of("logged_at")).distinct().collect()]
