"""Completeness and consistency checks for the stored log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.json import Struct, Text, with_json_fields
from logloom.functions.text import blank_to_null
from logloom.schema import PROMOTED_KEYS

# <prefix>-<day>-<server>.log, with a number before the extension once a day's file has rolled over.
_LOG_NAME_PATTERN = r"-(\d{8})-(.+?)(?:_\d+)?\.log\z"


def find_missing_days(file_listing: DataFrame, today: date) -> DataFrame:
    """Return the date ranges with no log file, from each server's first file through yesterday.

    An audit only covers the days whose logs exist. A server that has stopped logging has a gap
    that ends yesterday. Files that do not match the log name pattern are ignored.
    """
    day = F.try_to_date(F.regexp_extract("file_name", _LOG_NAME_PATTERN, 1), "yyyyMMdd")
    server = F.regexp_extract("file_name", _LOG_NAME_PATTERN, 2)
    server_days = (
        file_listing.select(server.alias("server"), day.alias("day"))
        .dropna()
        .distinct()
    )
    next_log_day = F.lead("day").over(Window.partitionBy("server").orderBy("day"))
    gap_end_exclusive = F.least(next_log_day, F.lit(today))
    return server_days.select(
        "server",
        F.date_add("day", 1).alias("first_missing"),
        F.date_sub(gap_end_exclusive, 1).alias("last_missing"),
        (F.datediff(gap_end_exclusive, "day") - 1).alias("days"),
    ).filter(F.col("days") > 0)


def lifted_column_quality(log: DataFrame) -> DataFrame:
    """Count each promoted column's non-null values and JSON mismatches across parseable entries.

    Views and reports rely on these columns, so they omit an entry with a missing request_id or
    user_name even if its JSON properties still contain the value.
    """
    promoted_fields = Struct(
        **{column: Text(key) for column, key in PROMOTED_KEYS.items()}
    )
    comparisons = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("stored_value"),
            blank_to_null(F.col("logged")[column]).alias("logged_value"),
        )
        for column in PROMOTED_KEYS
    )
    is_mismatch = ~F.col("stored_value").eqNullSafe(F.col("logged_value"))
    return (
        with_json_fields(
            log, "properties_json", {"logged": promoted_fields}, readable_only=True
        )
        .select(F.inline(F.array(*comparisons)))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("entries"),
            F.count("stored_value").alias("filled"),
            F.count_if(is_mismatch).alias("mismatches"),
        )
    )
