"""Versioned Parquet result tables that support overwrites and upserts with concurrent readers.

Each write goes to a new versioned folder and becomes visible only once its commit marker exists.
A failed write therefore has no effect, and no files are ever overwritten or deleted::

    0000000001-full-<id>/     full snapshot
    0000000002-changes-<id>/  delta with the new rows of changed keys
    _published/<folder name>  one commit marker per completed write

Only one writer per table is supported at a time.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.joins import skew_join
from logloom.sources.paths import StoragePath
from logloom.sources.scratch import new_output_folder

_FULL, _CHANGES = "full", "changes"


class ResultTable:
    """A versioned table stored in ``folder``. ``key`` lists the upsert key columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        max_changes: int = 50,
    ):
        self.spark = spark
        self.key = list(key)
        self._folder = StoragePath(spark, folder)
        self._markers = self._folder / "_published"
        self._max_changes = max_changes

    def exists(self) -> bool:
        return bool(self._markers.names())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new full snapshot and read it back."""
        return self._write(rows, _FULL)

    def upsert(self, rows: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Replace all rows for the keys in ``rows`` and delete keys found only in ``touched``.

        The operation is idempotent and writes only a delta. After ``max_changes`` upserts the
        table is compacted into a full snapshot to keep reads cheap. Returns the keys written.
        """
        delta_df = rows.withColumn("_removed", F.lit(False))
        if touched is not None:
            tombstones_df = touched.select(*self.key, F.lit(True).alias("_removed"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df = self._write(
            delta_df.withColumn("_version", F.lit(self._next_version())), _CHANGES
        )
        _, delta_dirs = self._current()
        if len(delta_dirs) >= self._max_changes:
            self.replace(self.read())
        return written_df.select(*self.key)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``only`` on the key columns it has."""
        snapshot_dirs, delta_dirs = self._current()
        if not snapshot_dirs and not delta_dirs:
            raise FileNotFoundError(f"No table has been written to {self._folder}")
        if not delta_dirs:
            return self._scan(snapshot_dirs, only)
        delta_df = self._scan(delta_dirs, only)
        df = delta_df.filter(~F.col("_removed")).drop("_removed")
        if snapshot_dirs:
            df = df.unionByName(
                self._scan(snapshot_dirs, only).withColumn("_version", F.lit(0))
            )
        latest_versions_df = delta_df.groupBy(F.struct(*self.key).alias("_key")).agg(
            F.max("_version").alias("_newest")
        )
        is_superseded = [
            F.struct(*self.key) == F.col("_key"),
            F.col("_version") < F.col("_newest"),
        ]
        return skew_join(df, latest_versions_df, is_superseded, "anti").drop("_version")

    def obsolete_folders(self) -> list[str]:
        """List committed folders that new readers no longer need, for a retention job to delete."""
        snapshot_dirs, delta_dirs = self._current()
        active_dirs = {*snapshot_dirs, *delta_dirs}
        return [
            f"{self._folder}/{name}"
            for name in self._markers.names()
            if name not in active_dirs
        ]

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot folder, if any, and the delta folders committed after it."""
        names = self._markers.names()
        snapshot_dirs = [name for name in names if name.split("-")[1] == _FULL][-1:]
        return snapshot_dirs, [
            name for name in names if not snapshot_dirs or name > snapshot_dirs[0]
        ]

    def _next_version(self) -> int:
        return 1 + max(
            (int(name.split("-")[0]) for name in self._markers.names()), default=0
        )

    def _scan(self, names: list[str], only: DataFrame | None = None) -> DataFrame:
        schema_json = json.loads(
            (self._folder / f"{names[-1]}/_schema.json").read_text()
        )
        reader = self.spark.read.schema(StructType.fromJson(schema_json))
        df = reader.parquet(*(f"{self._folder}/{name}" for name in names))
        return df if only is None else df.join(only.distinct(), only.columns, "semi")

    def _write(self, rows: DataFrame, write_type: str) -> DataFrame:
        name = f"{self._next_version():010d}-{write_type}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder}/{name}")
        (self._folder / f"{name}/_schema.json").create(rows.schema.json())
        (self._markers / name).create()
        return self._scan([name])


def publish(rows: DataFrame, folder: str | None, prefix: str = "result") -> DataFrame:
    """Write ``rows`` as the table in ``folder`` (or a new folder if unset) and read them back."""
    spark = rows.sparkSession
    return ResultTable(spark, folder or new_output_folder(spark, prefix)).replace(rows)
