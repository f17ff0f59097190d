"""Profile the log's message templates and their coverage by views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.json import IsObject, with_json_fields
from logloom.functions.text import strip
from logloom.operators.ranking import top_n_per_group


def preview_entries(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest raw entries for each template, as a starting point for writing a view."""
    order_by = [F.desc_nulls_last("logged_at"), "entry_id"]
    return top_n_per_group(log, ["message_template"], order_by, limit).select(
        "entry_id",
        "message_template",
        "place",
        "logged_at",
        "log_level",
        "properties_json",
    )


def template_coverage(log: DataFrame, message_kinds_df: DataFrame) -> DataFrame:
    """Return every logged or expected template with its event kind and entry count.

    Views match templates exactly, so they miss entries whose template differs only in case or
    surrounding whitespace. near_kind is the kind such a template would match once normalized.
    """
    template_stats_df = (
        with_json_fields(log, "properties_json", {"readable": IsObject()})
        .groupBy("message_template")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            *time_span("first_seen", "last_seen"),
        )
    )
    normalized_key = F.lower(strip("message_template")).alias("loose")
    lookup_df = message_kinds_df.groupBy(normalized_key).agg(
        F.min("event_kind").alias("near_kind")
    )
    return (
        template_stats_df.join(message_kinds_df, "message_template", "full")
        .select("*", normalized_key)
        .join(lookup_df, "loose", "left")
        .selectExpr(
            "message_template",
            "event_kind",
            "if(event_kind IS NULL, near_kind, NULL) AS near_kind",
            "coalesce(entries, 0) AS entries",
            "coalesce(unreadable, 0) AS unreadable",
            "first_seen",
            "last_seen",
        )
    )
