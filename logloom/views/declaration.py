"""Declarative view definitions: the messages a view reads and a SELECT over them.

Views are defined as SQL text rather than DataFrames so that a catalog can persist them, and so
that Spark resolves the table again for every query and picks up newly loaded data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.json import ExtractionPlan, Field
from logloom.functions.text import quote_table_name, sql_string
from logloom.plans.entries import template_filter
from logloom.session import configure

# Every view starts with the user context columns and ends with the request context columns.
USER_CONTEXT_COLUMNS = ("logged_at", "user_name", "session_id")
REQUEST_CONTEXT_COLUMNS = (
    "request_id",
    "action_id",
    "action_name",
    "request_path",
    "source_context",
)


@dataclass(frozen=True)
class Message:
    """A message template and the fields to extract from its entries' properties and renderings.

    ``row_per`` optionally names an ``Each`` field to explode into one row per element, with the
    element's fields as columns.
    """

    template: str
    properties: Mapping[str, Field] = field(default_factory=dict)
    renderings: Mapping[str, Field] = field(default_factory=dict)
    readable_only: bool = True
    row_per: str | None = None

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.columns]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"These column names are taken already: {', '.join(duplicates)}"
            )

    @property
    def columns(self) -> list[str]:
        return [
            "entry_id",
            *USER_CONTEXT_COLUMNS,
            *self.properties,
            *self.renderings,
            *REQUEST_CONTEXT_COLUMNS,
        ]

    def sql(self, table: str, table_columns: Sequence[str]) -> str:
        """Build the query that selects and parses this template's entries from ``table``."""
        properties_plan = ExtractionPlan("properties_json", self.properties)
        plans = [properties_plan] if self.properties or self.readable_only else []
        if self.renderings:
            plans.append(ExtractionPlan("renderings_json", self.renderings))
        parse_sql = ", ".join(["*", *(sql for plan in plans for sql in plan.parsing)])
        generators = [
            f"LATERAL VIEW {sql}" for plan in plans for sql in plan.generators
        ]
        fields = [sql for plan in plans for sql in plan.select_list]
        query = (
            f"SELECT {', '.join(['entry_id', *USER_CONTEXT_COLUMNS, *fields, *REQUEST_CONTEXT_COLUMNS])}"
            f" FROM (SELECT {parse_sql} FROM {quote_table_name(table)}"
            f" WHERE {template_filter([self.template], table_columns)}) {' '.join(generators)}"
        )
        if self.readable_only:
            query += f" WHERE {properties_plan.document} IS NOT NULL"
        if self.row_per:
            query = f"SELECT * EXCEPT ({self.row_per}), inline({self.row_per}) FROM ({query})"
        return query


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def sql(self, table_columns: Sequence[str]) -> str:
        """Build the date range predicate, which prunes partitions on a date-partitioned table."""
        if "log_date" in table_columns:
            return f"log_date BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        end = self.last + timedelta(1)
        return f"logged_at >= TIMESTAMP_NTZ '{self.first}' AND logged_at < TIMESTAMP_NTZ '{end}'"


@dataclass(frozen=True)
class View:
    """A named query in which each item of ``messages`` is available as a CTE named by its key.

    The first message provides the row timestamp, and any others are joined to it on request_id.
    """

    name: str
    purpose: str
    messages: Mapping[str, Message]
    select: str

    def sql(
        self, table: str, table_columns: Sequence[str], days: Days | None = None
    ) -> str:
        """Build the view's full query over ``table``, optionally restricted to ``days``.

        The date filter applies only to the first message. The others may have been logged at any
        time, so they are semi-joined to its requests before their JSON is parsed.
        """
        ctes = {"_all": f"TABLE {quote_table_name(table)}"}
        primary_table = related_table = "_all"
        if days:
            primary_filter = template_filter(
                [next(iter(self.messages.values())).template], table_columns
            )
            primary_table = "_dated"
            related_table = "_related"
            ctes[primary_table] = (
                f"SELECT * FROM _all WHERE {primary_filter} AND {days.sql(table_columns)}"
            )
            ctes[related_table] = (
                "SELECT * FROM _all SEMI JOIN _dated USING (request_id)"
            )
        cte_sql = ", ".join(f"{name} AS ({query})" for name, query in ctes.items())
        return f"WITH {cte_sql} SELECT * FROM ({self._query(primary_table, related_table, table_columns)})"

    def over(self, log: DataFrame, days: Days | None = None) -> DataFrame:
        """Apply the view's query to a DataFrame of log entries."""
        query = (
            self.sql("entries", log.columns, days).replace("{", "{{").replace("}", "}}")
        )
        # Spark uncaches a DataFrame passed to sql(), so pass a projection instead.
        return configure(log.sparkSession).sql(
            f"WITH entries AS (TABLE {{log}}) SELECT * FROM ({query})",
            log=log.select("*"),
        )

    def create(
        self,
        spark: SparkSession,
        table: str,
        *,
        database: str | None = None,
        days: Days | None = None,
    ) -> None:
        """Create or replace the view: persistent in ``database`` if given, otherwise temporary."""
        if database is None:
            target = f"TEMPORARY VIEW {quote_table_name(self.name)}"
        else:
            target = f"VIEW {quote_table_name(database)}.{quote_table_name(self.name)}"
        query = self.sql(table, spark.table(quote_table_name(table)).columns, days)
        comment = sql_string(self.purpose)
        configure(spark).sql(f"CREATE OR REPLACE {target} COMMENT {comment} AS {query}")

    def _query(
        self, primary_table: str, related_table: str, table_columns: Sequence[str]
    ) -> str:
        message_queries = self._message_queries(
            primary_table, related_table, table_columns
        )
        cte_sql = ", ".join(
            f"{name} AS ({query})" for name, query in message_queries.items()
        )
        return f"WITH {cte_sql} {self.select}"

    def _message_queries(
        self, primary_table: str, related_table: str, table_columns: Sequence[str]
    ) -> dict[str, str]:
        """Build message queries: the first reads ``primary_table``, the rest ``related_table``."""
        return {
            name: message.sql(related_table if index else primary_table, table_columns)
            for index, (name, message) in enumerate(self.messages.items())
        }


def message_view(name: str, message: Message, purpose: str = "") -> View:
    """Define a view with one row per entry of ``message``: its id, context and declared fields."""
    return View(name, purpose, {"message": message}, "SELECT * FROM message")


def select_with_context(source: str, *columns: str) -> str:
    """Build a SELECT clause with ``columns`` between the context columns of table ``source``."""
    user_columns, request_columns = (
        [f"{source}.{name}" for name in names]
        for names in (USER_CONTEXT_COLUMNS, REQUEST_CONTEXT_COLUMNS)
    )
    return f"SELECT {', '.join([*user_columns, *columns, *request_columns])}"
