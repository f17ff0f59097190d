"""Usage metrics per dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.functions.json import Case, Each, Int, Text
from logloom.messages import Kind
from logloom.plans.entries import entries, is_kind, all_not_null

_CONTEXTS = Each(
    "Context", category=Text("DatasetQuery.Category"), name=Text("DatasetQuery.Name")
)


def dataset_rollup(log: DataFrame) -> DataFrame:
    """Roll up fetches, users, failures and records by dataset, by category and overall.

    ``grain`` distinguishes subtotals from groups whose category or name was logged as null. Each
    request counts as one fetch, even if its messages were loaded more than once.
    """
    messages = entries(
        log.filter(all_not_null("request_id")),
        Kind.DATASET_COMPILED,
        Kind.DATASET_COMPLETE,
        Kind.DATASET_FAILED,
        contexts=Case("event_kind", {Kind.DATASET_COMPILED: _CONTEXTS}),
        records=Case("event_kind", {Kind.DATASET_COMPLETE: Int("Records")}),
    ).withColumn("dataset", F.get("contexts", 0))
    fetches = (
        messages.groupBy("request_id")
        .agg(
            earliest_entry("user_name", "dataset", where=all_not_null("dataset")).alias(
                "first"
            ),
            F.bool_or(is_kind(Kind.DATASET_FAILED)).alias("failed"),
            F.coalesce(F.max("records"), F.lit(0)).alias("records"),
        )
        .filter(all_not_null("first"))
        .select("first.dataset.*", "first.user_name", "failed", "records")
    )
    grain = F.lit(["dataset", "category", "total"])[
        F.grouping("category") + F.grouping("name")
    ]
    totals = fetches.rollup("category", "name").agg(
        grain.alias("grain"),
        F.count("*").alias("fetches"),
        F.count_distinct("user_name").alias("users"),
        F.count_if("failed").alias("failed_fetches"),
        F.sum("records").alias("records"),
    )
    return totals.select("grain", *totals.drop("grain").columns)
