"""Builders for small test logs. All names, IDs and texts in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logloom import schema
from logloom.messages import TEMPLATES

START = datetime(2024, 9, 2, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_entry_counter = count()


def uuid_of(number: int) -> str:
    return f"abcdef00-0000-0000-0000-{number:012d}"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_entry(
    kind: str | None, seconds: float | None = 0, properties=None, **overrides
) -> dict:
    """Build a log entry from a message kind or template. String properties are used verbatim."""
    properties = {} if properties is None else properties
    return {
        "entry_id": f"e{next(_entry_counter):08d}",
        "logged_at": None if seconds is None else at(seconds),
        "message_template": TEMPLATES.get(kind, kind),
        "properties_json": (
            properties if isinstance(properties, str) else json.dumps(properties)
        ),
        "request_id": "r1",
        "session_id": "s1",
        "user_name": "ann",
        **overrides,
    }


def cohort(*concepts: int, embeds: tuple[int, ...] = ()) -> dict:
    """Build count_start properties with one panel of the given concepts and embedded queries."""
    items = [{"Resource": {"Id": uuid_of(number)}} for number in concepts]
    items += [
        {"Resource": {"Id": uuid_of(n), "UniversalId": "urn:portal:query:x"}}
        for n in embeds
    ]
    return {"DTO": {"Panels": [{"SubPanels": [{"PanelItems": items}]}]}}


def record(
    template: str | None = "Hello", time: str = "2024-11-01T10:00:00Z", **properties
) -> str:
    """Return one log record serialized as JSON."""
    fields = {"Timestamp": time, "MessageTemplate": TEMPLATES.get(template, template)}
    return json.dumps({**fields, "Properties": properties})


def line(line_id: int, text: str | None, **overrides) -> dict:
    defaults = {"file_name": "feed.log", "line_no": line_id, "received_at": START}
    return {"line_id": line_id, "line_text": text, **defaults, **overrides}


def make_arrow_table(columns: schema.Columns, rows: list[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _make_df(
    spark: SparkSession, columns: schema.Columns, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schema.to_ddl(columns)
    )


def log_of(spark: SparkSession, *entries: dict) -> DataFrame:
    return _make_df(spark, schema.USAGE_LOG, list(entries))


def lines_of(spark: SparkSession, *lines: dict) -> DataFrame:
    return _make_df(spark, schema.LOG_LINES, list(lines))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows
