"""Persist the rows processed by an incremental job so they can be joined with later batches.

A journal is an append-only Parquet folder. A batch may be appended again after a crash, so readers
must tolerate duplicates; ``filter_by_keys`` deduplicates by entry_id.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.operators.joins import skew_join
from logloom.sources.paths import StoragePath


@dataclass(frozen=True)
class Journal:
    """An append-only journal in ``folder``, partitioned by the ``partition`` column."""

    folder: str
    partition: str

    def append(self, df: DataFrame) -> None:
        rebalanced_df = df.hint("rebalance", self.partition)
        rebalanced_df.write.mode("append").partitionBy(self.partition).parquet(
            self.folder
        )

    def read(
        self, schema_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read with the schema of ``schema_df``, listing only ``partitions`` if they are given."""
        spark = schema_df.sparkSession
        paths = [self.folder]
        if partitions is not None:
            requested_dirs = {f"{self.partition}={value}" for value in partitions}
            existing_dirs = requested_dirs.intersection(
                StoragePath(spark, self.folder).names()
            )
            paths = [f"{self.folder}/{name}" for name in sorted(existing_dirs)]
        reader = spark.read.schema(schema_df.schema).option("basePath", self.folder)
        return (
            reader.parquet(*paths).select(*schema_df.columns)
            if paths
            else schema_df.limit(0)
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the journal rows that match a row of ``keys_df``, deduplicated by entry_id."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "semi").dropDuplicates(
        ["entry_id"]
    )
