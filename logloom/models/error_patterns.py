"""Mine patterns from error messages and stack traces, without hand-written masks.

Lines logged by the same statement in the service's code have the same word count and the same
constant words at the same positions. A word's *support* is the number of distinct lines of that
length that contain it at that position, so constant words have high support. A word with at most
half the median support of its line is treated as a variable field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import time_span
from logloom.functions.json import Text, with_json_fields
from logloom.functions.text import squeeze
from logloom.operators.joins import skew_join
from logloom.sources.scratch import checkpoint

WILDCARD = "<*>"


def _aggregate_error_lines(log: DataFrame) -> DataFrame:
    """Return the distinct lines of the Error property, with occurrence counts and time ranges."""
    candidates = log.filter(F.col("properties_json").contains('"Error"'))
    return (
        with_json_fields(candidates, "properties_json", {"error": Text("Error")})
        .select("logged_at", F.explode(F.split("error", r"[\r\n]+")).alias("line"))
        .groupBy(squeeze("line").alias("line"))
        .agg(F.count("*").alias("occurrences"), *time_span("first_seen", "last_seen"))
        .filter(F.col("line") != "")
    )


def _with_pattern(lines: DataFrame) -> DataFrame:
    """Add each line's ``pattern`` and variable field ``values``, merging adjacent fields."""
    support_keys = ["length", "position", "word"]
    words = lines.selectExpr("line_id", "split(line, ' ') AS words").selectExpr(
        "line_id", "size(words) AS length", "posexplode(words) AS (position, word)"
    )
    word_support = words.groupBy(*support_keys).agg(F.count("*").alias("support"))
    line_support = (
        skew_join(words, word_support, support_keys)
        .groupBy("line_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word", "support"))).alias(
                "words"
            )
        )
        .withColumn(
            "typical", F.expr("sort_array(words.support)[int(size(words) / 2)]")
        )
    )
    is_constant = "2 * it.support > typical"
    masked = F.expr(
        f"array_join(transform(words, it -> if({is_constant}, it.word, '{WILDCARD}')), ' ')"
    )
    # Lines never contain a newline, so it can replace constant words as the value delimiter.
    values_sql = (
        rf"array_join(transform(words, it -> if({is_constant}, '\n', it.word)), ' ')"
    )
    return lines.join(line_support, "line_id").select(
        *lines.columns,
        F.regexp_replace(
            masked, rf"\Q{WILDCARD}\E(?: \Q{WILDCARD}\E)++", WILDCARD
        ).alias("pattern"),
        F.array_remove(
            F.transform(F.split(F.expr(values_sql), "\n"), squeeze), ""
        ).alias("values"),
    )


def mine_error_patterns(log: DataFrame) -> DataFrame:
    """Return one row per pattern, with its occurrence count, distinct line count and an example.

    For each variable field, in order, field_values holds the number of distinct values and
    field_examples holds the most frequent value.
    """
    hashed_lines = _aggregate_error_lines(log).withColumn(
        "line_id", F.sha2("line", 256)
    )
    lines = checkpoint(_with_pattern(checkpoint(hashed_lines)))
    patterns = lines.groupBy("pattern").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("variants"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.struct("occurrences", "line"))["line"].alias("example"),
    )
    field_stats = (
        lines.selectExpr(
            "pattern", "occurrences", "posexplode(values) AS (field, value)"
        )
        .groupBy("pattern", "field", "value")
        .agg(F.sum("occurrences").alias("uses"))
        .groupBy("pattern", "field")
        .agg(
            F.count("*").alias("values"),
            F.max(F.struct("uses", "value"))["value"].alias("top"),
        )
        .groupBy("pattern")
        .agg(
            F.sort_array(F.collect_list(F.struct("field", "values", "top"))).alias(
                "fields"
            )
        )
    )
    return patterns.join(field_stats, "pattern", "left").selectExpr(
        *patterns.columns,
        "coalesce(fields.values, array()) AS field_values",
        "coalesce(fields.top, array()) AS field_examples",
    )
