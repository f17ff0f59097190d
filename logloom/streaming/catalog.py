"""Streaming catalog of saved queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import latest_entry
from logloom.operators.joins import skew_join
from logloom.plans.entries import all_not_null
from logloom.plans.saved_queries import (
    get_deletions,
    get_save_attempts,
    get_save_failures,
)
from logloom.sources.journal import Journal
from logloom.sources.scratch import cached
from logloom.streaming.monitor import Monitor


class SavedQueryCatalog(Monitor):
    """Track the latest successful save of each query and whether it has since been deleted.

    A late-arriving failure invalidates its save and restores the previous one, so all events are
    retained and each batch recomputes the affected queries. Events are written to two journals,
    partitioned by a hash of query_id and request_id, so a batch reads only the buckets it needs.
    """

    key = ("query_id",)
    buckets = 16

    def changes(self, stream: DataFrame) -> DataFrame:
        events = get_save_attempts(stream).withColumn("event", F.lit("save"))
        for event_type, df in (
            ("failure", get_save_failures(stream)),
            ("delete", get_deletions(stream)),
        ):
            tagged_df = df.withColumn("event", F.lit(event_type))
            events = events.unionByName(tagged_df, allowMissingColumns=True)
        return events

    def store(self, batch: DataFrame) -> None:
        with cached(batch) as new_events:
            for key in ("query_id", "request_id"):
                bucketed_df = new_events.filter(all_not_null(key)).withColumn(
                    "bucket", self._bucket(key)
                )
                self._journal(key).append(bucketed_df)
            failed_saves = _filter_events(
                self._events_sharing(
                    "request_id", _filter_events(new_events, "failure")
                ),
                "save",
            )
            with cached(
                self._events_sharing("query_id", new_events.unionByName(failed_saves))
            ) as events:
                failures = _filter_events(
                    self._events_sharing("request_id", events), "failure"
                )
                self.table.upsert(
                    _build_catalog(events, failures),
                    events.select("query_id").distinct(),
                )

    def _events_sharing(self, key: str, events: DataFrame) -> DataFrame:
        """Return all journal events that match a row of ``events`` on ``key``."""
        keys = events.filter(all_not_null(key)).select(key)
        buckets = keys.agg(F.collect_set(self._bucket(key))).first()[0]
        stored_events = self._journal(key).read(events, buckets)
        return skew_join(stored_events, keys.distinct(), key, "semi")

    def _journal(self, key: str) -> Journal:
        return Journal(f"{self.folder}/events_by_{key}", "bucket")

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets))


def _filter_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event") == event_type)


def _build_catalog(events: DataFrame, failures: DataFrame) -> DataFrame:
    """Build catalog rows from each query's full event history. Duplicate events have no effect."""
    is_save = F.col("event") == "save"
    return (
        skew_join(
            events, failures.select("request_id").distinct(), "request_id", "anti"
        )
        .groupBy("query_id")
        .agg(
            latest_entry(
                "version", "name", "category", "user_name", where=is_save
            ).alias("save"),
            F.max(F.when(~is_save, F.col("logged_at"))).alias("deleted_at"),
        )
        .filter(all_not_null("save"))
        .selectExpr(
            "query_id",
            "save.version",
            "save.name",
            "save.category",
            "save.user_name AS saved_by",
            "save.logged_at AS saved_at",
            "(deleted_at >= save.logged_at) IS TRUE AS deleted",
        )
    )
