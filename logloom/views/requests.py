"""Views that join the log messages belonging to the same request.

These views do not deduplicate: a message that was logged or loaded twice fans out its request's
rows. A request that never finished is reported as a success. Use ``health.runs.query_runs`` for
one row per request with an accurate status.
"""

from logloom.functions.json import Each, Int, Text, Time, Uuid
from logloom.messages import TEMPLATES, Kind
from logloom.plans.saved_queries import PAYLOAD_FIELDS
from logloom.views.correlation import RequestView
from logloom.views.declaration import Message, select_with_context


def _epoch_millis_sql(timestamp_expr: str) -> str:
    return f"floor(CAST({timestamp_expr} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6)) * 1000)"


_END_TIME = "coalesce(failure.logged_at, completion.logged_at)"
_SUCCESS = "failure.error IS NULL AS success"

# Despite its name, query_execution_time_in_seconds is in tenths of a second, measured from the
# detail message to the end of the request. Downstream reports depend on that unit.
_OUTCOME_COLUMNS = (
    _SUCCESS,
    "start.logged_at AS query_start_time",
    f"{_END_TIME} AS query_end_time",
    f"CAST(({_epoch_millis_sql(_END_TIME)} - {_epoch_millis_sql('detail.logged_at')}) / 100 AS DECIMAL(18, 1))"
    " AS query_execution_time_in_seconds",
    "failure.error",
)

_ERROR_FIELDS = {"error": Text("Error")}

COUNT_QUERY = RequestView(
    "v_count_query",
    "Who ran which cohort count query, with its SQL, patient count, run time and error.",
    {
        "start": Message(TEMPLATES[Kind.COUNT_START]),
        "detail": Message(TEMPLATES[Kind.COUNT_SQL], {"sql_statement": Text("Sql")}),
        "completion": Message(
            TEMPLATES[Kind.COUNT_COMPLETE],
            {"patient_count": Text("Cohort.Count")},
            readable_only=False,
        ),
        "failure": Message(TEMPLATES[Kind.COUNT_FAILED], _ERROR_FIELDS),
    },
    select_with_context("start", "sql_statement", "patient_count", *_OUTCOME_COLUMNS),
)

_DATASET_CONTEXTS = Each(
    "Context",
    dataset_id=Uuid("DatasetId"),
    universal_id=Text("DatasetQuery.UniversalId"),
    shape=Text("Shape"),
    name=Text("DatasetQuery.Name"),
    category=Text("DatasetQuery.Category"),
    sql_statement=Text("CompiledQuery"),
    first_date=Time("Parameters[1].Value"),
    second_date=Time("Parameters[2].Value"),
)

DATASET_QUERY = RequestView(
    "v_dataset_query",
    "Who fetched which dataset, with its SQL, date range, counts, run time and error.",
    {
        "start": Message(TEMPLATES[Kind.DATASET_START], readable_only=False),
        "detail": Message(
            TEMPLATES[Kind.DATASET_COMPILED],
            {"contexts": _DATASET_CONTEXTS},
            row_per="contexts",
        ),
        "completion": Message(
            TEMPLATES[Kind.DATASET_COMPLETE],
            {"patient_count": Int("Patients"), "record_count": Int("Records")},
        ),
        "failure": Message(TEMPLATES[Kind.DATASET_FAILED], _ERROR_FIELDS),
    },
    select_with_context(
        "start",
        "dataset_id, universal_id, shape, name, category, sql_statement",
        # If only one date is given, it is the end of the range.
        "if(second_date IS NULL, NULL, first_date) AS start_date_param",
        "coalesce(second_date, first_date) AS end_date_param",
        "patient_count, record_count",
        *_OUTCOME_COLUMNS,
    ),
)

DEMOGRAPHICS_QUERY = RequestView(
    "v_demographics_query",
    "Who fetched a cohort's demographics, with exported and total counts, run time and error.",
    {
        "start": Message(TEMPLATES[Kind.DEMOGRAPHICS_START], readable_only=False),
        "detail": Message(
            TEMPLATES[Kind.DEMOGRAPHICS_COMPILED],
            {"contexts": Each("Context", shape=Text("Shape"))},
            row_per="contexts",
        ),
        "completion": Message(
            TEMPLATES[Kind.DEMOGRAPHICS_COMPLETE],
            {"exported_count": Int("Exported"), "total_aggregated_count": Int("Total")},
        ),
        "failure": Message(TEMPLATES[Kind.DATASET_FAILED], _ERROR_FIELDS),
    },
    select_with_context(
        "start", "shape", "exported_count", "total_aggregated_count", *_OUTCOME_COLUMNS
    ),
)

QUERY_SAVE = RequestView(
    "v_query_save",
    "Who saved which query, under what name and version, and whether saving failed.",
    {
        "start": Message(TEMPLATES[Kind.SAVE_START], readable_only=False),
        "detail": Message(
            TEMPLATES[Kind.SAVE_PAYLOAD],
            {**PAYLOAD_FIELDS, "universal_id": Text("Payload.UniversalId.Value")},
        ),
        "failure": Message(
            TEMPLATES[Kind.SAVE_FAILED], _ERROR_FIELDS, readable_only=False
        ),
    },
    select_with_context(
        "start", "query_id, universal_id, name, category, version", _SUCCESS, "error"
    ),
)
