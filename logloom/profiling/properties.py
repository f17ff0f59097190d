"""Flatten free-form log properties into rows and render them into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import JsonType, Members, Size, Text, with_json_fields
from logloom.functions.text import to_sql_list
from logloom.schema import PROMOTED_KEYS

# A template placeholder. Group 1 is its name, group 2 its format specifier including the colon.
_PLACEHOLDER = r"\{@?(\w+)(:[^{}]*)?\}"
_TEMPLATE_TOKEN = r"\{\{|\}\}|" + _PLACEHOLDER + r"|[^{}]+|[{}]"


def flatten_properties(log: DataFrame) -> DataFrame:
    """Return one row per non-promoted top-level property, with its type and value."""
    not_promoted = f"key NOT IN ({to_sql_list(PROMOTED_KEYS.values())})"
    members = Members(
        only=not_promoted, json_type=JsonType(), text_value=Text(), element_count=Size()
    )
    return (
        with_json_fields(log, "properties_json", {"members": members})
        .select("entry_id", "message_template", F.explode("members"))
        .selectExpr("entry_id", "key AS property_name", "message_template", "value.*")
    )


def render_messages(log: DataFrame) -> DataFrame:
    """Render each entry's template by substituting property values for its placeholders.

    A placeholder with a format specifier uses the logger's rendering, if available. A placeholder
    whose property has no text value is left unchanged. The template is tokenized first, so
    substituted text is never parsed as a template.
    """
    values = Members(only="contains(message_template, key)", text=Text())
    log = with_json_fields(log, "properties_json", {"values": values})
    log = with_json_fields(
        log, "renderings_json", {"renderings": Members(text=Text("[0].Rendering"))}
    )

    def render_token(token: Column) -> Column:
        name = F.regexp_extract(token, _PLACEHOLDER, 1)
        rendering = F.when(token.contains(":"), F.col("renderings")[name]["text"])
        replacement = F.coalesce(rendering, F.col("values")[name]["text"], token)
        return (
            F.when(token.isin("{{", "}}"), token.substr(1, 1))
            .when(token.startswith("{") & token.endswith("}"), replacement)
            .otherwise(token)
        )

    tokens = F.regexp_extract_all("message_template", F.lit(_TEMPLATE_TOKEN), 0)
    message = F.array_join(F.transform(tokens, render_token), "")
    return log.select("entry_id", "logged_at", message.alias("message"))
