"""Save and delete events for saved queries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Flag, Int, Text, Uuid
from logloom.functions.text import UUID_PATTERN
from logloom.messages import Kind
from logloom.operators.joins import skew_join
from logloom.plans.entries import entries, all_not_null, get_request_ids
from logloom.session import get_service

PAYLOAD_FIELDS = {
    "query_id": Uuid("Query"),
    "version": Int("Payload.Ver"),
    "name": Text("Payload.Name"),
    "category": Text("Payload.Category"),
}


def get_save_attempts(log: DataFrame) -> DataFrame:
    """Return timestamped save attempts with the query's id, version, name and category."""
    attempts = entries(log, Kind.SAVE_PAYLOAD, **PAYLOAD_FIELDS).filter(
        all_not_null("logged_at", "query_id")
    )
    return attempts.select(
        "entry_id", "logged_at", "request_id", "user_name", *PAYLOAD_FIELDS
    )


def get_save_failures(log: DataFrame) -> DataFrame:
    """Return timestamped save failures, which invalidate the save attempts of the same request."""
    failures = entries(log, Kind.SAVE_FAILED).filter(
        all_not_null("logged_at", "request_id")
    )
    return failures.select("entry_id", "logged_at", "request_id")


def saves(log: DataFrame) -> DataFrame:
    """Return the save attempts whose request has no save failure."""
    return skew_join(
        get_save_attempts(log),
        get_request_ids(get_save_failures(log)),
        "request_id",
        "anti",
    )


def get_deletions(log: DataFrame) -> DataFrame:
    """Return timestamped query deletions, with query_id parsed from the URN."""
    prefix = re.escape(get_service(log.sparkSession).query_urn)
    query_id = F.lower(F.regexp_extract("urn", rf"\A{prefix}({UUID_PATTERN}):", 1))
    timestamped = log.filter(all_not_null("logged_at"))
    return (
        entries(timestamped, Kind.QUERY_DELETE, urn=Text("Query"), force=Flag("Force"))
        .select(
            "entry_id", "logged_at", "user_name", "force", query_id.alias("query_id")
        )
        .filter(F.col("query_id") != "")
    )
