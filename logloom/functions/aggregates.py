"""Aggregates over log entries. All use map-side aggregation, so skewed keys stay cheap."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def earliest_entry(*columns: str, where: Column | None = None) -> Column:
    """Return the group's earliest entry as a struct of logged_at, entry_id and ``columns``.

    Entries are ordered by timestamp, nulls last, and then by entry_id. Only entries matching
    ``where`` are considered; the result is null if none match.
    """
    is_timestamp_null = F.col("logged_at").isNull().alias("untimed")
    entry = F.struct(is_timestamp_null, "logged_at", "entry_id", *columns)
    return F.min(entry if where is None else F.when(where, entry))


def latest_entry(*columns: str, where: Column) -> Column:
    """Return a struct of logged_at, entry_id and ``columns`` for the latest matching entry."""
    return F.max(F.when(where, F.struct("logged_at", "entry_id", *columns)))


def count_distinct_if(condition: Column, column: str) -> Column:
    """Count the distinct non-null values in the rows matching ``condition``."""
    return F.count_distinct(F.when(condition, F.col(column)))


def time_span(min_alias: str, max_alias: str) -> list[Column]:
    """Return the minimum and maximum logged_at with the given aliases."""
    return [F.min("logged_at").alias(min_alias), F.max("logged_at").alias(max_alias)]
