"""Streaming monitors that track the request lifecycle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.json import Case, Int, Text
from logloom.functions.times import (
    MILLIS_PER_HOUR,
    day_of,
    elapsed_millis,
    epoch_millis,
)
from logloom.messages import COUNT, END_ROLES, Kind
from logloom.operators.joins import skew_join
from logloom.plans.entries import entries, all_not_null
from logloom.plans.runs import min_logged_at, has_role, get_request_messages
from logloom.sources.journal import Journal, filter_by_keys
from logloom.sources.scratch import cached
from logloom.streaming.monitor import Monitor


class StalledRequests(Monitor):
    """Alert on queries that neither completed nor failed within ten seconds of starting.

    An alert is retracted if a late-arriving end event shows that the deadline was met.
    """

    key = ("family", "request_id")
    deadline = "INTERVAL 10 seconds"

    def changes(self, stream: DataFrame) -> DataFrame:
        messages = get_request_messages(
            stream.filter(all_not_null("logged_at")), roles=("start", *END_ROLES)
        )
        return (
            messages.groupBy(*self.key)
            .agg(
                earliest_entry("user_name", where=has_role("start")).alias("start"),
                min_logged_at(*END_ROLES).alias("ended_at"),
            )
            .filter(all_not_null("start"))
            .selectExpr(
                *self.key,
                "start.user_name",
                "start.logged_at AS started_at",
                "ended_at",
            )
        )

    def store(self, batch: DataFrame) -> None:
        ended_at = F.col("ended_at")
        state = F.when(ended_at.isNull(), "never_ended").when(
            ended_at > self._due(), "ended_late"
        )
        with cached(batch.withColumn("state", state)) as requests:
            self.table.upsert(requests.filter(all_not_null("state")), touched=requests)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the alerts. If ``now`` (UTC) is given, exclude requests not yet overdue."""
        alerts = super().read()
        if now is None:
            return alerts
        return alerts.filter(self._due() < F.lit(now.isoformat()).cast("timestamp_ntz"))

    def _due(self) -> Column:
        return F.col("started_at") + F.expr(self.deadline)


class FinishedCountQueries(Monitor):
    """Join each count query's start to the SQL and end messages logged within an hour of it.

    A stream-stream join without a watermark would keep every SQL statement in state indefinitely,
    so messages are written to a journal partitioned by day instead. Matches are at most an hour
    apart, so a batch reads only the partitions around its own entries, however late they arrive.
    Joining on request and hour bucket prevents a row explosion when an id is reused over time.
    """

    key = ("start_entry_id", "sql_entry_id", "end_entry_id")
    horizon = "INTERVAL 1 hour"

    def changes(self, stream: DataFrame) -> DataFrame:
        fields = {
            "sql_statement": Case("event_kind", {Kind.COUNT_SQL: Text("Sql")}),
            "patient_count": Case(
                "event_kind", {Kind.COUNT_COMPLETE: Int("Cohort.Count")}
            ),
            "error": Case("event_kind", {Kind.COUNT_FAILED: Text("Error")}),
        }
        valid_df = stream.filter(all_not_null("request_id", "logged_at"))
        return (
            entries(valid_df, *COUNT.roles.values(), **fields)
            .select(
                "entry_id",
                "event_kind",
                "request_id",
                "user_name",
                "logged_at",
                *fields,
            )
            .withColumn("day", day_of("logged_at"))
            .withColumn(
                "hour", F.floor(epoch_millis(F.col("logged_at")) / MILLIS_PER_HOUR)
            )
        )

    def store(self, batch: DataFrame) -> None:
        with cached(batch) as new_messages:
            journal = Journal(f"{self.folder}/messages", "day")
            journal.append(new_messages)
            bounds_expr = f"explode(array(logged_at - {self.horizon}, logged_at + {self.horizon})) AS at"
            days = (
                new_messages.selectExpr(bounds_expr)
                .agg(F.collect_set(day_of("at")))
                .first()[0]
            )
            affected_keys = new_messages.selectExpr(
                "request_id", "explode(sequence(hour - 1, hour + 1)) hour"
            )
            with cached(
                filter_by_keys(journal.read(new_messages, days), affected_keys)
            ) as messages:
                self.table.upsert(self._combine(messages))

    def _combine(self, messages: DataFrame) -> DataFrame:
        def get_role_messages(role: str, *kinds: Kind) -> DataFrame:
            """Return the messages of ``kinds``, with one row per candidate start hour."""
            start_hours = "array(hour)" if role == "start" else "array(hour - 1, hour)"
            filtered_df = messages.filter(F.col("event_kind").isin(*kinds))
            return filtered_df.selectExpr(
                "request_id", f"explode({start_hours}) begun", f"struct(*) {role}"
            )

        def is_within_horizon(role: str) -> str:
            return f"{role}.logged_at BETWEEN start.logged_at AND start.logged_at + {self.horizon}"

        join_keys = ["request_id", "begun"]
        starts_with_sql = get_role_messages("start", Kind.COUNT_START).join(
            get_role_messages("detail", Kind.COUNT_SQL), join_keys
        )
        end_messages = get_role_messages(
            "ending", Kind.COUNT_COMPLETE, Kind.COUNT_FAILED
        )
        return (
            skew_join(
                end_messages,
                starts_with_sql.filter(is_within_horizon("detail")),
                join_keys,
            )
            .filter(is_within_horizon("ending"))
            .withColumn(
                "duration_ms",
                elapsed_millis(F.col("detail.logged_at"), F.col("ending.logged_at")),
            )
            .selectExpr(
                "start.entry_id AS start_entry_id",
                "detail.entry_id AS sql_entry_id",
                "ending.entry_id AS end_entry_id",
                "request_id",
                "start.user_name",
                "start.logged_at AS started_at",
                "ending.logged_at AS ended_at",
                "detail.sql_statement",
                f"ending.event_kind = '{Kind.COUNT_FAILED}' AS failed",
                "ending.patient_count",
                "ending.error",
                "duration_ms",
            )
        )
