"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# Top-level properties present in nearly every message, keyed by their promoted column name.
PROMOTED_KEYS = {
    "action_id": "ActionId",
    "action_name": "ActionName",
    "connection_id": "ConnectionId",
    "request_id": "RequestId",
    "request_path": "RequestPath",
    "session_id": "SessionId",
    "source_context": "SourceContext",
    "user_name": "User",
}

USAGE_LOG: Columns = {
    "entry_id": "string",
    "logged_at": "timestamp_ntz",
    "log_level": "string",
    "message_template": "string",
    "properties_json": "string",
    "renderings_json": "string",
    **dict.fromkeys(PROMOTED_KEYS, "string"),
}

FILE_LISTING: Columns = {"file_name": "string", "modified_at": "timestamp_ntz"}

FILE_TEXTS: Columns = {**FILE_LISTING, "file_text": "string"}

LOG_LINES: Columns = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "received_at": "timestamp_ntz",
    "line_text": "string",
}

MESSAGE_KINDS: Columns = {"message_template": "string", "event_kind": "string"}

CONCEPTS: Columns = {
    "concept_id": "string",
    "parent_id": "string",
    "universal_id": "string",
    "concept_name": "string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL string, such as ``a string, b int``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def check_columns(df: DataFrame, columns: Columns, table_name: str) -> None:
    """Raise ``SchemaError`` for missing or mistyped ``columns``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in columns.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise SchemaError(
            f"{table_name} does not fit its declared schema: {'; '.join(errors)}"
        )
