"""Per-user audit trails and session sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json import Case, Text
from logloom.messages import ACTION_KINDS, FAILURE_KINDS, Kind
from logloom.operators.ordered import with_row_number
from logloom.plans.entries import entries, flag_requests, all_not_null

# The log property that holds the action's subject, by event kind.
SUBJECT_FIELDS = {
    Kind.HINTS_SEARCH: Text("Terms"),
    Kind.CONCEPT_CHILDREN: Text("Parent"),
    Kind.COUNT_START: Text("QueryId"),
    Kind.DEMOGRAPHICS_START: Text("QueryRef"),
    Kind.DATASET_START: Text("DatasetRef"),
    Kind.REDCAP_EXPORT: Text("Project"),
    Kind.SAVE_START: Text("Id"),
    Kind.QUERY_DELETE: Text("Query"),
}


def audit_trail(log: DataFrame) -> DataFrame:
    """Return each user's actions, numbered chronologically, with a subject and a failure flag."""
    valid_entries = log.filter(all_not_null("user_name", "logged_at"))
    actions = entries(
        valid_entries, *ACTION_KINDS, subject=Case("event_kind", SUBJECT_FIELDS)
    )
    detail_columns = [
        "logged_at",
        "session_id",
        "request_id",
        "event_kind",
        "subject",
        "failed",
    ]
    flagged_actions = flag_requests(actions, entries(log, *FAILURE_KINDS), "failed")
    flagged_actions = flagged_actions.select("entry_id", "user_name", *detail_columns)
    numbered_actions = with_row_number(
        flagged_actions, ["user_name"], ["logged_at", "entry_id"], "step_no"
    )
    return numbered_actions.select("entry_id", "user_name", "step_no", *detail_columns)


def sample_sessions(log: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return all entries for about one in ``num_buckets`` sessions, for a manual audit.

    Sessions are selected by a hash of their id, so reruns and later loads never change whether a
    session is sampled.
    """
    is_sampled = all_not_null("session_id") & (
        F.pmod(F.xxhash64("session_id"), F.lit(num_buckets)) == 0
    )
    return log.filter(is_sampled).select(
        "entry_id",
        "session_id",
        "user_name",
        "logged_at",
        "request_id",
        "message_template",
    )
