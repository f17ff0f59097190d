"""Tests for view output on synthetic logs and for SQL view registration."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from logloom.functions.json import Int, Text
from logloom.ingest import UsageTable
from logloom.messages import COUNT, Kind, Service
from logloom.plans.access import refusals
from logloom.plans.saved_queries import get_deletions
from logloom.schema import SchemaError
from logloom.session import SERVICE_NAME_KEY, temporary_settings
from logloom.views import (
    Message,
    attach_usage_log,
    create_views,
    events,
    message_view,
    requests,
)
from logloom.views.criteria import COUNT_QUERY_DETAIL
from logloom.views.declaration import Days
from logloom.views.jobs import register_views
from tests.builders import START, at, make_entry, log_of, collect_sorted, uuid_of
from tests.plans import explain_plan

# Synthetic properties JSON, deliberately truncated.
MALFORMED_JSON = '{"Cohort": {"Cou'


def make_count_query(request_id, *end_messages):
    start_messages = [
        (Kind.COUNT_START, 0, {}),
        (Kind.COUNT_SQL, 1.0009, {"Sql": "SELECT 1"}),
    ]
    return [
        make_entry(*message, request_id=request_id)
        for message in (*start_messages, *end_messages)
    ]


def test_count_query_view_preserves_duplicates_and_anomalies(spark):
    completion = (Kind.COUNT_COMPLETE, 1.255, {"Cohort": {"Count": 46}})
    log_df = log_of(
        spark,
        *make_count_query(
            "both", completion, (Kind.COUNT_FAILED, 2, {"Error": "lost"})
        ),
        *make_count_query("early", (Kind.COUNT_COMPLETE, 0.745, MALFORMED_JSON)),
        *make_count_query("open", (Kind.COUNT_FAILED, 2, MALFORMED_JSON)),
        *make_count_query("twice", completion, completion),
        *make_count_query(None, completion),
        *make_count_query("no sql", completion)[::2],
    )
    columns = ["request_id", "patient_count", "success", "query_end_time"]
    assert collect_sorted(
        requests.COUNT_QUERY.over(log_df), *columns, "query_execution_time_in_seconds"
    ) == [
        ("both", "46", False, at(2), Decimal("10.0")),
        ("early", None, True, at(0.745), Decimal("-2.6")),
        ("open", None, True, None, None),
        ("twice", "46", True, at(1.255), Decimal("2.6")),
        ("twice", "46", True, at(1.255), Decimal("2.6")),
    ]


@pytest.mark.parametrize("kind", COUNT.roles.values())
def test_skewed_join_key_is_split_across_partitions_with_same_result(spark, kind):
    duplicates = [make_entry(kind, 3, request_id="hot") for _ in range(200)]
    malformed = [
        make_entry(Kind.COUNT_FAILED, 4, MALFORMED_JSON, request_id="noisy")
        for _ in range(200)
    ]
    others = [
        *make_count_query("hot"),
        *make_count_query("noisy"),
        *make_count_query("calm", (kind, 5, {})),
    ]
    log_df = log_of(spark, *duplicates, *malformed, *others)
    split_df, unsplit_df = (
        replace(requests.COUNT_QUERY, part_rows=n).over(log_df) for n in (25, 1000)
    )
    assert collect_sorted(split_df) == collect_sorted(unsplit_df)

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tasks = collect_sorted(
            split_df.selectExpr("request_id", "spark_partition_id() AS task").distinct()
        )
    assert len([task for request_id, task in tasks if request_id == "hot"]) > 1


def test_single_date_parameter_is_treated_as_end_date(spark):
    dates = [
        {"Value": text}
        for text in ("x", "2020-01-01T00:00:00-07:00", "2021-01-01T00:00:00")
    ]
    contexts = [{"Parameters": dates[:count]} for count in (1, 2, 3)]
    log_df = log_of(
        spark,
        make_entry(Kind.DATASET_START),
        make_entry(Kind.DATASET_COMPILED, 1, {"Context": contexts}),
    )
    first = datetime(2020, 1, 1)
    second = datetime(2021, 1, 1)
    actual = collect_sorted(
        requests.DATASET_QUERY.over(log_df), "start_date_param", "end_date_param"
    )
    assert actual == [(None, None), (None, first), (first, second)]


def test_criteria_preserve_numeric_literals(spark):
    item = '{"Index": "4", "NumericFilter": {"Filter": [1.50, 1e2]}}'
    panels = f'[{{"SubPanels": []}}, {{"SubPanels": {{"PanelItems": {item}}}}}]'
    log_df = log_of(
        spark, make_entry(Kind.COUNT_START, 0, f'{{"DTO": {{"Panels": {panels}}}}}')
    )
    columns = ["panel_item_index", "numeric_filter_value1", "numeric_filter_value2"]
    assert collect_sorted(COUNT_QUERY_DETAIL.over(log_df), *columns) == [
        (4, "1.50", "1e2")
    ]


def test_query_delete_view_extracts_query_id_from_urn(spark):
    prefix = "urn:portal:query:"
    ids_by_urn = {f"{prefix} A:b :h": "A:b", f"{prefix}a": None, f"{prefix}:h": None}
    log_df = log_of(
        spark, *(make_entry(Kind.QUERY_DELETE, 0, {"Query": urn}) for urn in ids_by_urn)
    )
    deleted_df = events.build_query_delete_view(Service()).over(log_df)
    assert dict(collect_sorted(deleted_df, "universal_id", "query_id")) == ids_by_urn


def test_unauthorized_login_view_extracts_user_name_from_error(spark):
    errors = [
        " DOM\\Bo  is not a Portal user.",
        "is not a Portal user.",
        "No identity was sent.",
    ]
    log_df = log_of(
        spark, *(make_entry(Kind.UNAUTHORIZED, 0, {"Error": error}) for error in errors)
    )
    unauthorized_df = events.build_unauthorized_login_view(Service()).over(log_df)
    assert collect_sorted(unauthorized_df, "user_name") == [None, "", "DOM\\Bo"]


@pytest.mark.parametrize("database", [None, "default"])
def test_create_views_is_idempotent_and_reflects_appends(spark, tmp_path, database):
    session = spark.newSession()
    table = UsageTable(session, f"viewed_{database}").create(str(tmp_path))
    for _ in range(2):
        create_views(session, table.name, database=database)
    reader_session = spark.newSession() if database else session
    for terms in ('{"Terms": "a"}', '{"Terms": "b", "Terms": "b"}'):
        table.append(log_of(session, make_entry(Kind.HINTS_SEARCH, 0, terms)))
    assert collect_sorted(
        reader_session.sql("SELECT search_term FROM v_concept_search")
    ) == ["a", "b"]


def test_attach_usage_log_rejects_schema_mismatch(spark, tmp_path):
    log_df = log_of(spark, make_entry("x")).selectExpr(
        "* EXCEPT (logged_at, user_name)", "1 AS logged_at"
    )
    log_df.write.parquet(str(tmp_path / "log"))
    with pytest.raises(SchemaError, match="logged_at should be .* user_name should be"):
        attach_usage_log(spark, str(tmp_path / "log"))


def test_message_view_supports_special_characters_in_template(spark):
    template = "It's ${Amount} in C:\\{Folder}"
    message = Message(template, {"amount": Int("Amount"), "from": Text("['a b.c']")})
    valid_entry = make_entry(template, 0, {"Amount": "5", "a b.c": "x"})
    log_df = log_of(spark, valid_entry, make_entry(template, 0, MALFORMED_JSON))
    assert collect_sorted(
        message_view("v_paid", message).over(log_df), "amount", "from"
    ) == [(5, "x")]


def test_message_rejects_field_shadowing_context_column():
    with pytest.raises(ValueError, match="user_name"):
        Message("x", {"User_Name": Text("User")})


def test_registered_views_reflect_table_inserts_and_file_appends(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "usage_log.parquet")
    export_df = log_of(session, make_entry(Kind.REDCAP_EXPORT))
    export_df.write.parquet(path)
    register_views(session, str(tmp_path))
    export_df.write.insertInto("usage_log")
    assert (
        session.table("usage_log").count()
        == session.table("v_export_redcap").count()
        == 2
    )
    export_df.write.mode("append").parquet(path)
    assert session.table("v_export_redcap").count() == 3


def test_date_range_prunes_start_partitions_but_keeps_later_end_events(spark, tmp_path):
    late_end = (Kind.COUNT_COMPLETE, 9 * 86_400, {})
    next_day = [
        make_entry(kind, 43_200, request_id="next")
        for kind in (COUNT.start, COUNT.detail)
    ]
    log_df = log_of(spark, *make_count_query("slow", late_end), *next_day)
    table = UsageTable(spark, "ranged").create(str(tmp_path))
    table.append(log_df)

    for entries_df in (log_df, table.entries()):
        result_df = requests.COUNT_QUERY.over(
            entries_df, Days(START.date(), START.date())
        )
        assert collect_sorted(result_df, "request_id", "query_end_time") == [
            ("slow", at(9 * 86_400))
        ]
    filters = [
        line
        for line in explain_plan(result_df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert len(filters) == explain_plan(result_df).count("ReadSchema")
    assert all("event_kind" in line for line in filters)
    assert {"log_date" in line for line in filters if "= count_start" in line} == {True}


def test_service_name_config_applies_to_views_and_reports(spark):
    session = spark.newSession()
    session.conf.set(SERVICE_NAME_KEY, "Harbor")
    unauthorized_template = "User is not authorized to use Harbor. Error:{Error}"
    log_df = log_of(
        session,
        make_entry(unauthorized_template, 0, {"Error": "bo is not a Harbor user."}),
        make_entry(Kind.QUERY_DELETE, 0, {"Query": f"urn:harbor:query:{uuid_of(1)}:h"}),
    )
    log_df.createTempView("usage_log")
    create_views(session)
    assert collect_sorted(session.table("v_unauthorized_login"), "user_name") == ["bo"]
    assert collect_sorted(refusals(log_df), "refused_user") == ["bo"]
    assert collect_sorted(session.table("v_query_delete"), "query_id") == [uuid_of(1)]
    assert collect_sorted(get_deletions(log_df), "query_id") == [uuid_of(1)]


def test_login_view_returns_one_row_per_attestation(spark):
    unset_expiry = "0001-01-01T00:00:00"
    expiry = "2025-01-31T23:00:00-05:00"
    attestations = [
        {
            "SessionType": 2,
            "IsIdentified": "1",
            "Documentation": {"ExpirationDate": expiry},
        },
        {
            "SessionType": "QI",
            "IsIdentified": "yes",
            "Documentation": {"ExpirationDate": unset_expiry},
        },
    ]
    logins = (
        make_entry(Kind.LOGIN, 0, {"Attestation": value})
        for value in ({}, attestations, [], None, "x")
    )
    result_df = events.LOGIN.over(
        log_of(spark, *logins, make_entry(Kind.LOGIN, 0, MALFORMED_JSON))
    )
    assert collect_sorted(
        result_df, "session_type", "is_identified", "doc_expiration_date"
    ) == [
        (None, None, None),
        ("2", True, datetime(2025, 1, 31, 23)),
        ("QI", None, None),
    ]


def test_query_save_is_marked_failed_only_with_error_message(spark):
    payload = {"Query": uuid_of(1).upper(), "Payload": {"Name": "", "Ver": "3"}}
    messages_by_request = {
        "failed": [
            (Kind.SAVE_PAYLOAD, -5, payload),
            (Kind.SAVE_FAILED, 1, {"Error": "no"}),
        ],
        "mute": [(Kind.SAVE_PAYLOAD, 1, {}), (Kind.SAVE_FAILED, 1, MALFORMED_JSON)],
        "unreadable": [(Kind.SAVE_PAYLOAD, 1, MALFORMED_JSON)],
        None: [(Kind.SAVE_PAYLOAD, 1, payload)],
    }
    entries = [
        make_entry(*message, request_id=request_id)
        for request_id, messages in messages_by_request.items()
        for message in [(Kind.SAVE_START, 0, MALFORMED_JSON), *messages]
    ]
    result_df = requests.QUERY_SAVE.over(log_of(spark, *entries))
    assert collect_sorted(
        result_df, "request_id", "query_id", "name", "version", "success"
    ) == [
        ("failed", uuid_of(1), "", 3, False),
        ("mute", None, None, None, True),
    ]


def test_demographics_duration_is_measured_from_each_compiled_context(spark):
    log_df = log_of(
        spark,
        make_entry(Kind.DEMOGRAPHICS_START, 0, MALFORMED_JSON),
        make_entry(Kind.DEMOGRAPHICS_COMPILED, 1, {"Context": [{"Shape": "a"}, {}]}),
        make_entry(Kind.DEMOGRAPHICS_COMPILED, None, {"Context": {"Shape": "untimed"}}),
        make_entry(Kind.DEMOGRAPHICS_COMPILED, 1, {"Context": "scalar"}),
        make_entry(Kind.DEMOGRAPHICS_COMPLETE, 9, {"Exported": "7", "Total": 2**31}),
        make_entry(Kind.DATASET_FAILED, 1.0159, {}),
    )
    columns = ["shape", "exported_count", "total_aggregated_count", "success"]
    result_df = requests.DEMOGRAPHICS_QUERY.over(log_df)
    assert collect_sorted(result_df, *columns, "query_execution_time_in_seconds") == [
        (None, 7, None, True, Decimal("0.2")),
        ("a", 7, None, True, Decimal("0.2")),
        ("untimed", 7, None, True, None),
    ]
