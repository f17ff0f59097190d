"""Jobs that register and query views over the usage table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.json import Flag, Int, Text
from logloom.session import get_service
from logloom.sources.tables import table_path, usage_log
from logloom.views import criteria, events, registry, requests
from logloom.views.declaration import Message, message_view

REQUEST_SERVED = message_view(
    "v_request_served",
    Message(
        "Request served. Status:{Status} Elapsed:{Elapsed:N0}",
        properties={
            "status": Int("Status"),
            "elapsed_ms": Int("Elapsed"),
            "cache_hit": Flag("Cache.Hit"),
        },
        renderings={"elapsed_text": Text("Elapsed[0].Rendering")},
    ),
    purpose="Each served request with its status, time taken and use of the cache.",
)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the usage table and its eleven views for SQL, and return a summary of each view."""
    table = registry.attach_usage_log(spark, table_path(data_dir, "usage_log"))
    return registry.summarise_views(spark, registry.create_views(spark, table))


def custom_message_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a custom view of served requests with their status and duration."""
    table = registry.attach_usage_log(spark, table_path(data_dir, "usage_log"))
    REQUEST_SERVED.create(spark, table)
    return spark.table(REQUEST_SERVED.name)


def v_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort count queries with their user, SQL, patient count, duration and error."""
    return requests.COUNT_QUERY.over(usage_log(spark, data_dir))


def v_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset fetches with their user, SQL, date range, counts, duration and error."""
    return requests.DATASET_QUERY.over(usage_log(spark, data_dir))


def v_demographics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics fetches with their user, counts, duration and error."""
    return requests.DEMOGRAPHICS_QUERY.over(usage_log(spark, data_dir))


def v_count_query_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per criterion of each cohort count query."""
    return criteria.COUNT_QUERY_DETAIL.over(usage_log(spark, data_dir))


def v_concept_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts that users expanded in the concept tree."""
    return events.CONCEPT_CHILDREN.over(usage_log(spark, data_dir))


def v_concept_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches with their terms and the number of hints found."""
    return events.CONCEPT_SEARCH.over(usage_log(spark, data_dir))


def v_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins with their session type and approval document."""
    return events.LOGIN.over(usage_log(spark, data_dir))


def v_unauthorized_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unauthorized login attempts with the rejected user name."""
    return events.build_unauthorized_login_view(get_service(spark)).over(
        usage_log(spark, data_dir)
    )


def v_query_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query save attempts with their name, version and outcome."""
    return requests.QUERY_SAVE.over(usage_log(spark, data_dir))


def v_query_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved query deletions."""
    return events.build_query_delete_view(get_service(spark)).over(
        usage_log(spark, data_dir)
    )


def v_export_redcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports to a REDCap study database."""
    return events.EXPORT_REDCAP.over(usage_log(spark, data_dir))
