"""Detect data integrity problems in the log that the views would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Case, Flag, Int, Struct, Text, Uuid
from logloom.messages import FAMILIES, ROLES, Kind
from logloom.plans.entries import entries
from logloom.plans.runs import has_role, get_request_messages

# Typed fields that the views read, excluding cohort definitions.
TYPED_FIELDS = {
    Kind.COUNT_START: [Uuid("QueryId")],
    Kind.DATASET_COMPLETE: [Int("Patients"), Int("Records")],
    Kind.DEMOGRAPHICS_COMPLETE: [Int("Exported"), Int("Total")],
    Kind.SAVE_PAYLOAD: [Uuid("Query"), Int("Payload.Ver")],
    Kind.QUERY_DELETE: [Flag("Force")],
    Kind.CONCEPT_CHILDREN: [Uuid("Parent")],
}


def check_request_integrity(log: DataFrame) -> DataFrame:
    """Return requests that views drop, duplicate or misreport, with message counts and problems."""
    requests = (
        get_request_messages(log, FAMILIES)
        .groupBy("family", "request_id")
        .agg(*(F.count_if(has_role(role)).alias(f"{role}s") for role in ROLES))
    )
    starts, details, completions, failures = (F.col(f"{role}s") for role in ROLES)
    expects_completion = F.col("family").isin(
        [family.name for family in FAMILIES if family.completion]
    )
    checks = {
        "no_start": starts == 0,
        "no_detail": details == 0,
        "no_end": expects_completion & (completions + failures == 0),
        "both_ends": (completions > 0) & (failures > 0),
        "repeated": F.greatest(starts, details, completions, failures) > 1,
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    # Two families share a failure message, so a failure alone does not imply a request in either.
    is_request = starts + details + completions > 0
    return requests.withColumn("problems", problems).filter(
        is_request & (F.size("problems") > 0)
    )


def unconvertible_values(log: DataFrame) -> DataFrame:
    """Return logged values that fail type conversion, which the views would show as null."""
    json_fields, stack_rows = {}, []
    for kind, typed_fields in TYPED_FIELDS.items():
        for field in typed_fields:
            name = f"reading_{len(json_fields)}"
            json_fields[name] = Case(
                "event_kind", {kind: Struct(text=Text(field.path), typed=field)}
            )
            stack_rows.append(
                f"'{field.path}', '{type(field).__name__.lower()}',"
                f" if({name}.typed IS NULL, {name}.text, NULL)"
            )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    return (
        entries(log, *TYPED_FIELDS, **json_fields)
        .selectExpr("*", f"{stack_expr} AS (json_path, expected_type, raw_text)")
        # A count query that was never saved logs an empty id.
        .filter(
            "raw_text IS NOT NULL AND NOT (json_path = 'QueryId' AND raw_text = '')"
        )
        .select("entry_id", "json_path", "event_kind", "expected_type", "raw_text")
    )
