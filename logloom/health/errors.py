"""Failures grouped by normalized error message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.json import Text
from logloom.functions.text import UUID_PATTERN, squeeze
from logloom.messages import FAILURE_KINDS
from logloom.plans.entries import entries

# Tokens that vary between failures with the same root cause. Masks are applied in this order.
_MASKS = {UUID_PATTERN: "<id>", r"'[^']*'": "<text>", r"\d+": "<n>"}


def signature(error: Column | str) -> Column:
    """Return an error's first line with UUIDs, quoted text and numbers masked, or ``<none>``."""
    masked = F.regexp_extract(error, r"\A[^\r\n]*", 0)
    for pattern, mask in _MASKS.items():
        masked = F.regexp_replace(masked, pattern, mask)
    return F.coalesce(F.nullif(squeeze(masked), F.lit("")), F.lit("<none>"))


def error_signatures(log_df: DataFrame) -> DataFrame:
    """Count entries, requests and users per failure kind and signature, with first/last seen."""
    failures_df = entries(log_df, *FAILURE_KINDS, error=Text("Error"))
    return (
        failures_df.withColumn("signature", signature("error"))
        .groupBy("event_kind", "signature")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("user_name").alias("users"),
            *time_span("first_seen", "last_seen"),
        )
    )
