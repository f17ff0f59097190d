"""Windowed activity monitors: log level counts, bursts of access denials, and user visits."""

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.times import day_of
from logloom.messages import Kind
from logloom.plans.access import refusals
from logloom.plans.entries import is_kind, all_not_null
from logloom.sources.journal import Journal
from logloom.sources.scratch import cached
from logloom.streaming.monitor import Monitor


class LevelCounts(Monitor):
    """Count entries per hour, component and log level."""

    key = ("window_start", "source_context", "level_name")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        level = F.lower("log_level").alias("level_name")
        return (
            stream_df.groupBy(F.window("logged_at", "1 hour"), "source_context", level)
            .agg(
                F.count("*").alias("entries"),
                F.max("logged_at").alias("last_logged_at"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )


class RefusalAlerts(Monitor):
    """Flag users denied access at least 5 times in a 10-minute window sliding every 5 minutes."""

    key = ("refused_user", "window_start")
    min_attempts = 5

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Deduplicate so that a denial ingested twice counts as one attempt.
        attempts_df = refusals(stream_df).dropDuplicates()
        return (
            attempts_df.groupBy(
                "refused_user", F.window("logged_at", "10 minutes", "5 minutes")
            )
            .agg(F.count("*").alias("attempts"), *time_span("first_at", "last_at"))
            .filter(F.col("attempts") >= self.min_attempts)
            .withColumn("window", F.col("window.start"))
            .withColumnRenamed("window", "window_start")
        )


class UserVisits(Monitor):
    """Sessionize each user's activity into visits, split by gaps of more than 30 minutes.

    The stream pre-aggregates entries per user into 30-minute tumbling windows (slots), which cannot
    span two visits. This limits skew to 48 slots per user per day, whereas a session window would
    send all of a user's entries to one task. Slots are stored in a journal partitioned by day.
    Each micro-batch recomputes only the visits that contain one of its slots, so a late entry can
    merge two visits. It reads the partitions around those slots, and expands the range only while
    a visit could extend into unread days.
    """

    key = ("user_name", "first_slot")
    max_pause = "30 minutes"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("user_name"))
            .groupBy("user_name", F.window("logged_at", self.max_pause))
            .agg(
                *time_span("first_at", "last_at"),
                F.count("*").alias("entries"),
                F.count_if(is_kind(Kind.COUNT_START)).alias("count_starts"),
                F.count_if(is_kind(Kind.REDCAP_EXPORT)).alias("exports"),
            )
            .selectExpr("window.start AS slot", "* EXCEPT (window)")
            .withColumn("day", day_of("slot"))
        )

    def store(self, batch_df: DataFrame) -> None:
        journal = Journal(f"{self.folder}/slots", "day")
        with cached(batch_df) as changed_df:
            journal.append(changed_df)
            days = self._days_around(changed_df, F.col("first_at"), F.col("last_at"))
            for attempt in count():
                with cached(
                    self._visits(journal.read(changed_df, days), changed_df)
                ) as visits_df:
                    unread_days = (
                        self._days_around(
                            visits_df, visits_df.visit_start, visits_df.visit_end
                        )
                        - days
                    )
                    if not unread_days:
                        affected_keys_df = visits_df.selectExpr(
                            "user_name", "explode(slots) AS first_slot"
                        )
                        self.table.upsert(visits_df.drop("slots"), affected_keys_df)
                        return
                day_offsets = range(1 - 2**attempt, 2**attempt)
                days |= {
                    day + timedelta(offset)
                    for day in unread_days
                    for offset in day_offsets
                }

    def read(self) -> DataFrame:
        return super().read().drop("first_slot")

    def _days_around(self, intervals_df: DataFrame, start: Column, end: Column) -> set:
        """Return the dates of each interval's bounds, padded by the inactivity gap."""
        max_gap = F.expr(f"INTERVAL {self.max_pause}")
        bounds_df = intervals_df.select(
            F.explode(F.array(start - max_gap, end + max_gap)).alias("edge")
        )
        return set(bounds_df.agg(F.collect_set(day_of("edge"))).first()[0])

    def _visits(self, journal_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        """Recompute the visits that contain a changed slot.

        Slot aggregates are monotonic, so min/max across versions gives each slot's latest state.
        """
        count_cols = ("entries", "count_starts", "exports")
        slots_df = (
            journal_df.join(
                changed_df.select("user_name").distinct(), "user_name", "semi"
            )
            .unionByName(
                changed_df.withColumn("changed", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("user_name", "slot")
            .agg(
                F.min("first_at").alias("first_at"),
                *(
                    F.max(name).alias(name)
                    for name in ("last_at", "changed", *count_cols)
                ),
            )
        )
        user_window = Window.partitionBy("user_name").orderBy("slot")
        gap = F.col("first_at") - F.lag("last_at").over(user_window)
        return (
            slots_df.withColumn("returns", gap > F.expr(f"INTERVAL {self.max_pause}"))
            .withColumn("visit_no", F.count_if("returns").over(user_window))
            .groupBy("user_name", "visit_no")
            .agg(
                F.min("first_at").alias("visit_start"),
                F.max("last_at").alias("visit_end"),
                *(F.sum(name).alias(name) for name in count_cols),
                F.min("slot").alias("first_slot"),
                F.collect_list("slot").alias("slots"),
                F.max("changed").alias("changed"),
            )
            .filter("changed")
            .drop("visit_no", "changed")
        )
