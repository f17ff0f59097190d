"""Reconstruct requests from their messages in one scan and one aggregation."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.times import elapsed_millis
from logloom.messages import END_ROLES, QUERY_FAMILIES, ROLES, RequestFamily
from logloom.plans.entries import entries, all_not_null


def get_request_messages(
    log: DataFrame,
    families: Sequence[RequestFamily] = QUERY_FAMILIES,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Return entries that have a request id, labelled with their ``family`` and ``role``.

    A failure message shared by two families produces one row for each.
    """
    structs_by_kind = defaultdict(list)
    for family in families:
        for role, kind in family.roles.items():
            if role in roles:
                structs_by_kind[kind].append(
                    f"struct('{family.name}' AS family, '{role}' AS role)"
                )
    cases = " ".join(
        f"WHEN '{kind}' THEN array({', '.join(structs)})"
        for kind, structs in structs_by_kind.items()
    )
    messages = entries(log, *structs_by_kind).filter(all_not_null("request_id"))
    return messages.selectExpr("*", f"inline(CASE event_kind {cases} END)")


def has_role(*roles: str) -> Column:
    """Check whether a row from ``get_request_messages`` has one of the given roles."""
    return F.col("role").isin(*roles)


def min_logged_at(*roles: str) -> Column:
    """Return an aggregate for the earliest logged_at among a request's messages in these roles."""
    return F.min(F.when(has_role(*roles), F.col("logged_at")))


def timed_runs(
    log: DataFrame,
    families: Sequence[RequestFamily] = QUERY_FAMILIES,
    of_detail: Sequence[str] = (),
) -> DataFrame:
    """Return one row per family and request with a known warehouse execution time.

    duration_ms is measured from the earliest detail message (began_at) to the earliest end message.
    Runs with a negative duration are dropped. ``failed`` is true if any failure was logged.
    ``of_detail`` lists extra columns to take from the earliest detail message.
    """
    messages = get_request_messages(
        log.filter(all_not_null("logged_at")), families, ("detail", *END_ROLES)
    )
    extra_cols = [name for name in of_detail if name != "entry_id"]
    runs = messages.groupBy("request_id", "family").agg(
        min_logged_at("detail").alias("began_at"),
        elapsed_millis(min_logged_at("detail"), min_logged_at(*END_ROLES)).alias(
            "duration_ms"
        ),
        F.bool_or(has_role("failure")).alias("failed"),
        earliest_entry(*extra_cols, where=has_role("detail")).alias("detail"),
    )
    detail_cols = {name: F.col("detail")[name] for name in of_detail}
    return (
        runs.filter(F.col("duration_ms") >= 0).withColumns(detail_cols).drop("detail")
    )
