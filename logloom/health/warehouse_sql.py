"""Execution cost and warehouse table usage of the logged SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Text, with_json_fields
from logloom.messages import COUNT
from logloom.plans.entries import all_not_null
from logloom.plans.runs import timed_runs
from logloom.plans.statements import (
    normalise_statement,
    extract_statements,
    mask_quoted_literals,
)

# Warehouse tables are always schema-qualified; an unqualified name refers to a CTE.
_TABLE_REFERENCE_PATTERN = r"(?i)(?<!\w)(?:from|join)[ \t\r\n]+(\w+(?:\.\w+)+)"


def summarize_query_pattern_costs(log_df: DataFrame) -> DataFrame:
    """Aggregate count query runs and durations by normalized SQL (literals removed)."""
    runs_df = timed_runs(log_df, [COUNT], ["properties_json"])
    return (
        with_json_fields(runs_df, "properties_json", {"statement": Text("Sql")})
        .filter(all_not_null("statement"))
        .groupBy(normalise_statement("statement").alias("sql_shape"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def summarize_table_usage(log_df: DataFrame) -> DataFrame:
    """Compute request and user counts and last access time per warehouse table and query family."""
    table_names = F.regexp_extract_all(
        mask_quoted_literals("statement"), F.lit(_TABLE_REFERENCE_PATTERN), 1
    )
    return (
        extract_statements(log_df)
        .withColumn("table_name", F.explode(F.array_distinct(table_names)))
        .groupBy(F.lower("table_name").alias("table_name"), "family")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("user_name").alias("users"),
            F.max("logged_at").alias("last_used_at"),
        )
    )
