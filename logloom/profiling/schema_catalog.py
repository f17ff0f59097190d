"""Catalog the JSON paths and types of each template, with first and last seen times."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.json import with_json_fields
from logloom.session import configure

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

# Java matches a character class much faster with a greedy quantifier than a possessive one.
_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
# A string after a colon is a value, so the lookbehind rejects it without scanning to its end.
_KEY = rf"(?<!: ?){_STRING}\s*+:"
# Each pattern resumes at its last match and skips whole strings to the next value of its type.
_UP_TO_STRING = rf'\G((?:[^"]+|{_KEY})*+){_STRING}'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]+|{_STRING})*+)[\d-][\d.eE+-]*'
_UP_TO_TRUE = rf'\G((?:[^"t]+|{_STRING})*+)true'


def skeleton(json_col: Column) -> Column:
    """Normalize valid JSON by replacing string, number and boolean values with type defaults."""
    normalized = F.regexp_replace(json_col, _UP_TO_STRING, '$1""')
    normalized = F.regexp_replace(normalized, _UP_TO_NUMBER, r"$1\0")
    booleans_normalized = F.regexp_replace(normalized, _UP_TO_TRUE, "$1false")
    return F.when(json_col.contains("true"), booleans_normalized).otherwise(normalized)


def _extract_json_paths(json_col: Column) -> Column:
    """Extract the distinct (json_path, json_type) pairs of a JSON object, excluding the root.

    This step uses a Python UDF because SQL expressions cannot recurse to arbitrary depth.
    """

    def collect_paths(json_text: str) -> list[tuple[str, str]]:
        path_types = set()
        stack = [("$", json.loads(json_text))]
        while stack:
            path, value = stack.pop()
            value_type = type(value)
            path_types.add((path, _TYPE_NAMES[value_type]))
            if value_type is dict:
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif value_type is list:
                stack += [(f"{path}[]", element) for element in value]
        path_types.remove(("$", "object"))
        return list(
            {
                (path.encode(errors="replace").decode(), name)
                for path, name in path_types
            }
        )

    @F.arrow_udf("array<struct<json_path: string, json_type: string>>")
    def collect_paths_udf(json_texts: pa.Array) -> pa.Array:
        struct_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})
        return pa.array(
            map(collect_paths, json_texts.to_pylist()), pa.list_(struct_type)
        )

    return collect_paths_udf(json_col)


def property_schema_catalog(log: DataFrame) -> DataFrame:
    """Return the entry count and time range for each template, json_path and json_type.

    Entries are pre-aggregated by ``skeleton``, so paths are extracted only once per group.
    """
    configure(log.sparkSession)
    return (
        with_json_fields(log, "properties_json", {}, readable_only=True)
        .groupBy(
            "message_template", skeleton(F.col("properties_json")).alias("skeleton")
        )
        .agg(F.count("*").alias("entries"), *time_span("first_seen", "last_seen"))
        .select("*", F.inline(_extract_json_paths(F.col("skeleton"))))
        .groupBy("message_template", "json_path", "json_type")
        .agg(
            F.sum("entries").alias("entries"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
