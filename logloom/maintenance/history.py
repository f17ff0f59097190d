"""The version history of saved queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.times import epoch_micros
from logloom.operators.ordered import with_running_values
from logloom.plans.saved_queries import get_deletions, saves


def saved_query_history(log: DataFrame) -> DataFrame:
    """Return one row per query and version, with its validity interval (SCD Type 2).

    A version is valid from its first successful save until the next version or the first delete
    at or after that save, whichever comes first. Deletes take precedence on ties.
    """
    versions = (
        saves(log)
        .filter(F.col("version").isNotNull())
        .groupBy("query_id", "version")
        .agg(earliest_entry("name", "category", "user_name").alias("first"))
        .select("query_id", "version", "first.*")
    )
    timeline = versions.unionByName(get_deletions(log), allowMissingColumns=True)

    # In reverse time order, the preceding version or delete is the chronologically next one.
    logged_at = F.col("logged_at")
    is_version = F.col("version").isNotNull()
    descending_keys = {
        "tick": -epoch_micros(logged_at),
        "turn": -F.col("version").cast("bigint"),
    }
    with_next_events = with_running_values(
        timeline.withColumns(descending_keys),
        ["query_id"],
        [*descending_keys, "entry_id"],
        previous={
            "replaced_at": F.when(is_version, logged_at),
            "deleted_at": F.when(~is_version, logged_at),
        },
    )
    valid_to = F.least("replaced_at", "deleted_at")
    ended_by = F.when(valid_to == F.col("deleted_at"), "delete").when(
        valid_to.isNotNull(), "new_version"
    )
    return with_next_events.filter(is_version).select(
        "query_id",
        "version",
        "name",
        "category",
        F.col("user_name").alias("saved_by"),
        logged_at.alias("valid_from"),
        valid_to.alias("valid_to"),
        ended_by.alias("ended_by"),
    )
