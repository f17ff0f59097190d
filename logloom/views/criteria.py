"""View that unnests cohort definitions into one row per criterion, without a shuffle."""

from logloom.functions.json import Field, Flag, Int, Text, Time
from logloom.messages import UNSET_DATE, TEMPLATES, Kind, Service
from logloom.plans.cohorts import definition
from logloom.views.declaration import Message, View, select_with_context


def _date_bound_fields(column: str, path: str) -> dict[str, Field]:
    return {
        column: Time(f"{path}.Date", unset=UNSET_DATE),
        f"{column}_increment": Text(f"{path}.Increment"),
        f"{column}_increment_type": Text(f"{path}.DateIncrementType"),
    }


_PANEL_FIELDS = {"panel_index": Int("Index"), "include_panel": Flag("IncludePanel")}
_DATE_FILTER_FIELDS = {
    **_date_bound_fields("date_filter_start", "DateFilter.Start"),
    **_date_bound_fields("date_filter_end", "DateFilter.End"),
}
_SUB_PANEL_FIELDS = {
    "sub_panel_index": Int("Index"),
    "include_sub_panel": Flag("IncludeSubPanel"),
    "minimum_count": Int("MinimumCount"),
}
_SEQUENCE_FIELDS = {
    "join_sequence_type": Text("JoinSequence.SequenceType"),
    "join_sequence_date_type": Text("JoinSequence.DateIncrementType"),
    "join_sequence_increment": Text("JoinSequence.Increment"),
}
_ITEM_FIELDS = {
    "panel_item_index": Int("Index"),
    "universal_id": Text("Resource.UniversalId"),
}
_NUMERIC_FILTER_FIELDS = {
    "numeric_filter_type": Text("NumericFilter.FilterType"),
    "numeric_filter_value1": Text("NumericFilter.Filter[0]"),
    "numeric_filter_value2": Text("NumericFilter.Filter[1]"),
}

# The default Service is sufficient: no column in this view depends on the service name.
_PANELS = definition(
    Service(),
    _PANEL_FIELDS | _DATE_FILTER_FIELDS,
    _SUB_PANEL_FIELDS | _SEQUENCE_FIELDS,
    _ITEM_FIELDS | _NUMERIC_FILTER_FIELDS,
)

COUNT_QUERY_DETAIL = View(
    "v_count_query_detail",
    "One row per criterion of a cohort count query, with its date, numeric and sequence settings.",
    {"start": Message(TEMPLATES[Kind.COUNT_START], {"panels": _PANELS})},
    select_with_context(
        "start",
        *_PANEL_FIELDS,
        *_SUB_PANEL_FIELDS,
        "panel_item_index, resource_id AS concept_id, universal_id",
        *_NUMERIC_FILTER_FIELDS,
        *_DATE_FILTER_FIELDS,
        *_SEQUENCE_FIELDS,
    )
    + """
    FROM start
    LATERAL VIEW inline(panels) panel
    LATERAL VIEW inline(sub_panels) sub_panel
    LATERAL VIEW inline(items) item
    """,
)
