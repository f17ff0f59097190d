"""Search term analytics for the concept catalog."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.json import Size, Text
from logloom.functions.text import squeeze
from logloom.messages import Kind
from logloom.operators.ordered import as_of_join
from logloom.plans.entries import entries, flag_requests, all_not_null


def _normalise_term() -> Column:
    return squeeze(F.lower("terms")).alias("term")


def summarise_search_terms(log: DataFrame, follow_up_minutes: int = 5) -> DataFrame:
    """Count searches per term: in total, with no results, and soon followed by a count query."""
    searches = (
        entries(
            log.filter(all_not_null("request_id")),
            Kind.HINTS_SEARCH,
            terms=Text("Terms"),
        )
        .groupBy("request_id")
        .agg(earliest_entry("user_name", "session_id", "terms").alias("first"))
        .select("request_id", "first.*")
        .select("request_id", "user_name", "session_id", "logged_at", _normalise_term())
        .filter(F.col("term") != "")
    )
    non_empty_results = entries(log, Kind.HINTS_FOUND, hints=Size("Hints")).filter(
        F.col("hints") > 0
    )
    searches = flag_requests(searches, non_empty_results, "answered")
    count_queries = entries(log, Kind.COUNT_START).select(
        "session_id", "logged_at", "entry_id"
    )
    searches = as_of_join(
        searches, count_queries, "session_id", "next", forward=True, same_time=False
    )

    deadline = F.col("logged_at") + F.make_dt_interval(mins=F.lit(follow_up_minutes))
    return searches.groupBy("term").agg(
        F.count("*").alias("searches"),
        F.count_distinct("user_name").alias("users"),
        F.count_if(~F.col("answered")).alias("empty_searches"),
        F.count_if(F.col("next.logged_at") <= deadline).alias("followed_searches"),
    )


def estimate_frequent_terms(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate counts for the terms that make up at least ``min_share`` of all searches.

    Each task keeps one fixed-size frequent-items sketch, and only the sketches are shuffled.
    With m counters, the error is at most 3.5 / m of the total, here a quarter of ``min_share``.
    Every term at or above ``min_share`` is therefore reported, and none below half of it.
    """
    num_counters = math.ceil(14 / min_share)
    terms = entries(log, Kind.HINTS_SEARCH, terms=Text("Terms")).select(
        _normalise_term()
    )
    top_terms = terms.filter(F.col("term") != "").selectExpr(
        f"approx_top_k(term, {num_counters}, {num_counters}) AS top",
        "count(*) AS total_searches",
    )
    return top_terms.selectExpr(
        "inline(top) AS (term, estimated_searches)", "total_searches"
    ).filter(F.col("estimated_searches") >= 0.75 * min_share * F.col("total_searches"))
