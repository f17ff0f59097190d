"""Register the usage log table and its views for SQL users."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logloom import schema
from logloom.functions.text import sql_identifier, quote_table_name, sql_string
from logloom.messages import Service
from logloom.session import get_service
from logloom.views import criteria, events, requests
from logloom.views.declaration import Days, View


def standard_views(service: Service = Service()) -> list[View]:
    """Return the eleven standard views over the logs of ``service``."""
    return [
        requests.COUNT_QUERY,
        requests.DATASET_QUERY,
        requests.DEMOGRAPHICS_QUERY,
        criteria.COUNT_QUERY_DETAIL,
        events.CONCEPT_CHILDREN,
        events.CONCEPT_SEARCH,
        events.LOGIN,
        events.build_unauthorized_login_view(service),
        requests.QUERY_SAVE,
        events.build_query_delete_view(service),
        events.EXPORT_REDCAP,
    ]


def attach_usage_log(spark: SparkSession, path: str, name: str = "usage_log") -> str:
    """Validate the Parquet schema at ``path`` and register the data as the temp view ``name``.

    Spark caches the file listing, so ``name`` reflects its own inserts but only picks up external
    writes after ``REFRESH TABLE``. The returned view, ``<name>_current``, lists the directory on
    every query, so views built on it include all appended entries, however they were written.
    """
    schema.check_columns(spark.read.parquet(path), schema.USAGE_LOG, path)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_table_name(name)} ({schema.to_ddl(schema.USAGE_LOG)})"
        f" USING parquet OPTIONS (path {sql_string(path)})"
    )
    current_view = f"{name}_current"
    source = f"parquet.{sql_identifier(path)}"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_table_name(current_view)} AS TABLE {source}"
    )
    return current_view


def create_views(
    spark: SparkSession,
    table: str = "usage_log",
    views: Iterable[View] | None = None,
    *,
    database: str | None = None,
    days: Days | None = None,
) -> list[str]:
    """Create or replace views over ``table`` and return their names.

    Views are persisted in ``database`` if given; otherwise they are session-scoped.
    ``views`` defaults to the standard views for the session's service.
    """
    schema.check_columns(spark.table(quote_table_name(table)), schema.USAGE_LOG, table)
    views = standard_views(get_service(spark)) if views is None else list(views)
    for view in views:
        view.create(spark, table, database=database, days=days)
    return [view.name for view in views]


def summarise_views(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return one row per view with its row count, distinct user count and time range."""
    summary_queries = (f"""
        SELECT {sql_string(name)} AS view_name, count(*) AS row_count,
               count(DISTINCT user_name) AS users,
               min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
        FROM {quote_table_name(name)}
        """ for name in names)
    return spark.sql("UNION ALL".join(summary_queries))
