"""Validate records and parse them into entries, row by row and without a shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import IsObject, Json, Text, with_json_fields
from logloom.functions.text import blank_to_null
from logloom.functions.times import to_local_timestamp
from logloom.functions.variants import unwrap_numbers, wrap_numbers
from logloom.messages import IGNORED_TEMPLATES
from logloom.schema import PROMOTED_KEYS

# Record statuses, stored in the ``fate`` column.
LOADED = "loaded"
IGNORED = "ignored"
REJECTED = "rejected"

_TEXT_COLUMNS = {
    "log_level": Text("Level"),
    "message_template": Text("MessageTemplate"),
    **{column: Text(f"Properties.{key}") for column, key in PROMOTED_KEYS.items()},
}

# The record schema. Any other keys are ignored.
RECORD_FIELDS = {
    "well_formed": IsObject(),
    "timestamp_text": Text("Timestamp"),
    "has_properties": IsObject("Properties"),
    "renderings_json": Json("Renderings"),
    **_TEXT_COLUMNS,
}


def parse_records(
    records: DataFrame, ignored: Collection[str] = IGNORED_TEMPLATES, zone: str = "UTC"
) -> DataFrame:
    """Parse record_text into the entry columns, a status (``fate``) and a rejection ``reason``.

    A record is rejected as ``malformed``, ``no_properties``, ``properties_not_object`` or
    ``bad_timestamp``, whichever applies first. A valid record is ignored if its template is in
    ``ignored``, and otherwise loaded. logged_at is in ``zone``, and blank strings become null.
    """
    parsed = with_json_fields(records, "record_text", RECORD_FIELDS).withColumns(
        {
            "logged_at": to_local_timestamp(zone, "timestamp_text"),
            "properties_json": _extract_properties_json(),
            **{name: blank_to_null(F.col(name)) for name in _TEXT_COLUMNS},
        }
    )
    is_missing = F.get_json_object("record_text", "$.Properties").isNull()
    properties_error = F.when(is_missing, "no_properties").otherwise(
        "properties_not_object"
    )
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~F.col("has_properties"), properties_error)
        .when(F.col("logged_at").isNull(), "bad_timestamp")
    )
    status = (
        F.when(reason.isNotNull(), REJECTED)
        .when(F.col("message_template").isin(list(ignored)), IGNORED)
        .otherwise(LOADED)
    )
    validated = parsed.withColumns({"reason": reason, "fate": status})
    return validated.drop("well_formed", "has_properties")


def _extract_properties_json() -> Column:
    """Extract the record's Properties as compact JSON, preserving numeric literals exactly.

    get_json_object rounds long decimals, so its result is used only if it appears verbatim in the
    record. Otherwise numbers are temporarily wrapped in strings during extraction.
    """
    extracted = F.get_json_object("record_text", "$.Properties")
    lossless = unwrap_numbers(
        f"get_json_object({wrap_numbers('record_text')}, '$.Properties')"
    )
    return F.when(F.contains("record_text", extracted), extracted).otherwise(
        F.expr(lossless)
    )


def prepare_records(
    records: DataFrame,
    key_columns: Sequence[str],
    ignored: Collection[str] = IGNORED_TEMPLATES,
    zone: str = "UTC",
) -> DataFrame:
    """Parse records for writing: add an entry_id and keep record_text only for rejected rows.

    The id is a hash of ``key_columns`` and the record text, formatted as a UUID. It is
    deterministic, which is what makes every load idempotent.
    """
    digest = F.sha2(F.concat_ws("\n", *key_columns, "record_text"), 256)
    entry_id = F.regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    return parse_records(records, ignored, zone).withColumns(
        {
            "entry_id": entry_id,
            "record_text": F.when(has_status(REJECTED), F.col("record_text")),
        }
    )


def has_status(status: str) -> Column:
    return F.col("fate") == status


def status_counts() -> list[Column]:
    """Return aggregate expressions that count rejected, ignored and loaded records."""
    return [
        F.count_if(has_status(status)).alias(status)
        for status in (REJECTED, IGNORED, LOADED)
    ]
