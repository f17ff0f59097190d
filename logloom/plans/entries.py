"""Select entries from the usage table by kind and parse their typed properties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Field, with_json_fields
from logloom.functions.text import to_sql_list, sql_string
from logloom.messages import KIND_BY_TEMPLATE, OTHER_KIND, TEMPLATES, Kind
from logloom.operators.joins import skew_join
from logloom.session import get_service


def template_filter(templates: Sequence[str], table_columns: Sequence[str]) -> str:
    """Build a SQL predicate that selects entries by exact template.

    On a table partitioned by event_kind, it also enables partition pruning.
    """
    condition = f"message_template IN ({to_sql_list(templates)})"
    kinds = [KIND_BY_TEMPLATE.get(template) for template in templates]
    if "event_kind" in table_columns and all(kinds):
        condition += f" AND event_kind IN ({to_sql_list(kinds)})"
    return condition


def kind_label(templates: Mapping[Kind, str] = TEMPLATES) -> Column:
    """Map an entry's message template to its kind, defaulting to ``other``."""
    cases = " ".join(
        f"WHEN {sql_string(template)} THEN '{kind}'"
        for kind, template in templates.items()
    )
    return F.expr(f"CASE message_template {cases} ELSE '{OTHER_KIND}' END")


def entries(
    log: DataFrame, *kinds: Kind, readable_only: bool = False, **properties: Field
) -> DataFrame:
    """Return entries of the given kinds, with their event_kind and the parsed ``properties``."""
    templates = TEMPLATES | {
        Kind.UNAUTHORIZED: get_service(log.sparkSession).refusal_template
    }
    templates = {kind: templates[kind] for kind in kinds}
    selected = log.filter(template_filter(list(templates.values()), log.columns))
    selected = selected.withColumn("event_kind", kind_label(templates))
    if not properties and not readable_only:
        return selected
    return with_json_fields(
        selected, "properties_json", properties, readable_only=readable_only
    )


def is_kind(*kinds: Kind) -> Column:
    """Check whether an entry has one of the given kinds."""
    return F.expr(template_filter([TEMPLATES[kind] for kind in kinds], ()))


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def get_request_ids(messages: DataFrame) -> DataFrame:
    """Return the distinct non-null request ids in ``messages``."""
    return messages.filter(all_not_null("request_id")).select("request_id").distinct()


def flag_requests(df: DataFrame, messages: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's request_id is in ``messages``."""
    flags = get_request_ids(messages).withColumn(flag_col, F.lit(True))
    return skew_join(df, flags, "request_id", "left").fillna({flag_col: False})


def count_requests(log: DataFrame, key: str, kinds: Mapping[str, Kind]) -> DataFrame:
    """Count distinct requests per ``key``, with one named column for each kind."""
    messages = entries(log, *kinds.values()).filter(all_not_null("request_id"))
    requests = messages.select(key, "event_kind", "request_id").distinct()
    return requests.groupBy(key).agg(
        *(
            F.count_if(F.col("event_kind") == kind).alias(name)
            for name, kind in kinds.items()
        )
    )
