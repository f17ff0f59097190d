"""Views of individual browse, search, login, delete and export events."""

import re

from logloom.functions.json import Each, Flag, Size, Text, Uuid
from logloom.functions.text import sql_string
from logloom.messages import TEMPLATES, Kind, Service
from logloom.plans.access import APPROVAL_FIELDS, NO_EXPIRY, refused_user_field
from logloom.views.declaration import (
    REQUEST_CONTEXT_COLUMNS,
    Message,
    View,
    select_with_context,
)

CONCEPT_CHILDREN = View(
    "v_concept_children",
    "Which concepts users expand while browsing the concept tree.",
    {
        "expansion": Message(
            TEMPLATES[Kind.CONCEPT_CHILDREN], {"concept": Uuid("Parent")}
        )
    },
    select_with_context("expansion", "concept") + " FROM expansion",
)

# See ``operators.joins`` for why the aggregate is wrapped in ``inline``.
CONCEPT_SEARCH = View(
    "v_concept_search",
    "What users searched for and how many hints each search found.",
    {
        "search": Message(TEMPLATES[Kind.HINTS_SEARCH], {"search_term": Text("Terms")}),
        "answer": Message(TEMPLATES[Kind.HINTS_FOUND], {"hints": Size("Hints")}),
    },
    select_with_context("search", "search_term", "coalesce(hints, 0) AS hints_found")
    + """
    FROM search
    LEFT JOIN (SELECT inline(array(struct(request_id, sum(hints) AS hints)))
               FROM answer GROUP BY request_id) USING (request_id)
    """,
)

_ATTESTATIONS = Each(
    "Attestation",
    session_type=Text("SessionType"),
    doc_institution=Text("Documentation.Institution"),
    doc_title=Text("Documentation.Title"),
    **APPROVAL_FIELDS,
)

LOGIN = View(
    "v_login",
    "Who logged in, for what kind of session, and under which approval document.",
    {
        "login": Message(
            TEMPLATES[Kind.LOGIN], {"attested": _ATTESTATIONS}, row_per="attested"
        )
    },
    select_with_context(
        "login",
        "session_type, is_identified",
        f"nullif(expires, {NO_EXPIRY}) AS doc_expiration_date",
        "doc_institution, doc_title",
    )
    + " FROM login",
)

EXPORT_REDCAP = View(
    "v_export_redcap",
    "Who exported data to a study database, and when.",
    {"export": Message(TEMPLATES[Kind.REDCAP_EXPORT], readable_only=False)},
    select_with_context("export") + " FROM export",
)


def build_unauthorized_login_view(service: Service) -> View:
    fields = {"name": refused_user_field(service)}
    return View(
        "v_unauthorized_login",
        "Refused logins, with the user's name cut from the error text.",
        {"refusal": Message(service.refusal_template, fields, readable_only=False)},
        f"SELECT logged_at, name AS user_name, session_id, {', '.join(REQUEST_CONTEXT_COLUMNS)} FROM refusal",
    )


def build_query_delete_view(service: Service) -> View:
    fields = {"universal_id": Text("Query"), "force": Flag("Force")}
    # Capture the id between the URN prefix and the last colon, which precedes the host.
    query_id_pattern = sql_string(f"(?s){re.escape(service.query_urn)}(.*):")
    query_id = f"nullif(trim(regexp_extract(universal_id, {query_id_pattern}, 1)), '') AS query_id"
    return View(
        "v_query_delete",
        "Who deleted which saved query, with its id cut from the URN.",
        {"deletion": Message(TEMPLATES[Kind.QUERY_DELETE], fields)},
        select_with_context("deletion", "universal_id", query_id, "force")
        + " FROM deletion",
    )
