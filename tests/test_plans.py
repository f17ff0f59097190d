"""Tests for physical plan properties that affect performance on large tables."""

import pytest
from pyspark.sql.functions import ArrowUDFType

from logloom.concepts.definitions import complexity
from logloom.health.runs import query_runs
from logloom.plans.runs import timed_runs
from logloom.profiling.properties import flatten_properties, render_messages
from logloom.profiling.schema_catalog import property_schema_catalog
from logloom.profiling.templates import preview_entries
from logloom.sources.tables import usage_log
from logloom.usage.adoption import daily_summary
from logloom.usage.journeys import session_funnel
from logloom.views import standard_views
from logloom.views.criteria import COUNT_QUERY_DETAIL
from tests.plans import explain_plan


@pytest.fixture
def log(spark, sample_data):
    return usage_log(spark, sample_data)


def find_plan_lines(prefix, df):
    return [line for line in explain_plan(df).splitlines() if line.startswith(prefix)]


@pytest.mark.parametrize("view", standard_views(), ids=lambda view: view.name)
def test_views_push_down_filters_and_avoid_python_udfs_and_cross_joins(log, view):
    view_df = view.over(log)
    filters = find_plan_lines("PushedFilters", view_df)
    assert filters and all("(message_template," in pushed for pushed in filters)
    assert not any(
        node in explain_plan(view_df) for node in ("Python", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "report", [COUNT_QUERY_DETAIL.over, complexity, flatten_properties, render_messages]
)
def test_row_level_reports_parse_json_once_without_shuffle(log, report):
    plan = explain_plan(report(log))
    assert "Exchange" not in plan
    assert plan.count("parseJson(concat([, properties_json") == 1


def test_schema_catalog_parses_each_entry_once(log):
    assert explain_plan(property_schema_catalog(log)).count("parseJson(") == 1


def test_schema_catalog_uses_scalar_arrow_udf(log):
    [udf_line] = find_plan_lines("Arguments: [walk_all(", property_schema_catalog(log))
    assert udf_line.endswith(f", {ArrowUDFType.SCALAR}")


@pytest.mark.parametrize("report", [timed_runs, daily_summary, session_funnel])
def test_reports_prune_unused_json_columns(log, report):
    assert not any(
        "_json" in columns for columns in find_plan_lines("ReadSchema", report(log))
    )


def test_query_runs_uses_one_scan_and_one_shuffle(log):
    runs_df = query_runs(log)
    assert len(find_plan_lines("ReadSchema", runs_df)) == 1
    assert len(find_plan_lines("Arguments: hashpartitioning", runs_df)) == 1


def test_preview_applies_window_group_limit_before_shuffle(log):
    assert "row_number(), 10, Partial" in explain_plan(preview_entries(log))
