"""Report tests on small synthetic logs, with hand-computed results for ties, nulls and limits."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.job_index import get_all_jobs
from logloom.messages import TEMPLATES, Kind
from logloom.profiling.schema_catalog import skeleton
from logloom.sources.tables import TABLES
from tests.builders import (
    START,
    make_arrow_table,
    at,
    cohort,
    make_entry,
    collect_sorted,
    uuid_of,
)

SECONDS_PER_DAY = 86_400
MONDAY = START.date()
A, B, C = map(uuid_of, (1, 2, 3))


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that writes input tables, runs a named job and collects selected columns."""

    def run_report(job_name, columns, *entries, **tables):
        for table, rows in {"usage_log": list(entries), **tables}.items():
            pq.write_table(
                make_arrow_table(TABLES[table], rows), tmp_path / f"{table}.parquet"
            )
        return collect_sorted(
            get_all_jobs()[job_name](spark, str(tmp_path)), *columns.split()
        )

    return run_report


def make_timed_run(
    request_id, start_seconds, end_seconds, sql="x", end_kind=Kind.COUNT_COMPLETE
):
    sql_entry = make_entry(
        Kind.COUNT_SQL, start_seconds, {"Sql": sql}, request_id=request_id
    )
    return [sql_entry, make_entry(end_kind, end_seconds, request_id=request_id)]


def test_access_audit_uses_latest_login_as_of_access_time(report):
    def make_login(seconds, is_identified, expiration_date, **columns):
        document = {"ExpirationDate": f"{expiration_date}T00:00:00"}
        attestation = [{"IsIdentified": is_identified, "Documentation": document}, {}]
        return make_entry(Kind.LOGIN, seconds, {"Attestation": attestation}, **columns)

    logins = [make_login(10, False, "2030-01-01"), make_login(10, True, "2024-09-02")]
    logins += [
        make_login(20, True, "2024-09-01"),
        make_entry(Kind.LOGIN, 21, {"Attestation": []}),
    ]
    logins += [make_login(30, 1, "0001-01-01"), make_login(40, None, "2030-01-01")]
    logins += [make_login(0, True, "2030-01-01", session_id=None)]
    fetches = [
        make_entry(Kind.REDCAP_EXPORT, seconds) for seconds in (None, 9, 10, 22, 30, 40)
    ]
    fetches += [make_entry(Kind.DATASET_START, 50, session_id=None)]
    assert report(
        "identified_access_audit", "logged_at finding", *logins, *fetches
    ) == [
        (at(9), "no_login"),
        (at(10), "documented"),
        (at(22), "expired"),
        (at(30), "undocumented"),
        (at(40), "not_identified"),
        (at(50), "no_login"),
    ]


def test_export_provenance_lists_datasets_fetched_between_count_and_export(report):
    counts = [
        make_entry(Kind.COUNT_COMPLETE, 10, {"Cohort": {"Count": size}})
        for size in (5, 6)
    ]
    refs = {4: C, 9: C, 10: B, 15: "junk", 16: B.upper(), 20: A, 21: C}
    fetches = [
        make_entry(Kind.DATASET_START, time, {"DatasetRef": ref})
        for time, ref in refs.items()
    ]
    exports = [make_entry(Kind.REDCAP_EXPORT, seconds) for seconds in (5, 10, 20)]
    actual = report(
        "export_provenance", "cohort_size dataset_refs", *counts, *fetches, *exports
    )
    assert actual == [(None, []), (6, [A, B]), (6, [B])]


def test_flags_consecutive_counts_differing_by_one_to_nine(report):
    sizes = enumerate([100, 100, 110, "n/a", 101, 102])
    counts = [
        make_entry(Kind.COUNT_COMPLETE, time // 2, {"Cohort": {"Count": n}})
        for time, n in sizes
    ]
    actual = report("small_cohort_differences", "patient_count difference", *counts)
    assert actual == [(101, -9), (102, 1)]


def test_admitted_at_is_first_login_after_first_refusal(report):
    attempts = [
        (0, " Ann "),
        (0, "ANN"),
        (SECONDS_PER_DAY, "ann"),
        (None, "bo"),
        (0, ""),
    ]
    errors = [
        (seconds, {"Error": f"{name} is not a Portal user"})
        for seconds, name in attempts
    ]
    refusals = [make_entry(Kind.UNAUTHORIZED, *error) for error in errors]
    logins = [
        make_entry(Kind.LOGIN, seconds, user_name="aNN") for seconds in (-1, 0, 7, 8)
    ]
    columns = "refused_user attempts refusal_days admitted_at"
    assert report("refused_user_report", columns, *refusals, *logins) == [
        ("ann", 2, 2, at(7))
    ]


def test_outlier_requires_over_five_times_baseline_and_three_baseline_days(report):
    volumes = {0: 10, 1: 10, 2: 100, 28: 200, 29: 517, 31: 9999}
    fetches = [
        make_entry(
            Kind.DATASET_COMPLETE,
            day * SECONDS_PER_DAY,
            {"Records": records},
            request_id=str(day),
        )
        for day, records in [*volumes.items(), (0, 77)]
    ]
    actual = report(
        "data_volume_outliers", "records baseline_days is_outlier", *fetches
    )
    assert actual[2:] == [
        (100, 2, False),
        (200, 3, False),
        (517, 3, True),
        (9999, 2, False),
    ]


def test_session_overlap_uses_inclusive_bounds(report):
    spans = {
        "a": (0, 10),
        "b": (10, 20),
        "c": (15, 15),
        "d": (20.000001, 30),
        None: (0, 30),
    }
    entries = [
        make_entry("x", time, session_id=name)
        for name, span in spans.items()
        for time in span
    ]
    entries += [make_entry("x", 5, session_id="e", user_name="ANN")]
    actual = report("overlapping_sessions", "session_id overlap_count", *entries)
    assert dict(actual) == {"a": 1, "b": 2, "c": 1, "d": 0, "e": 0}


def test_idle_days_counts_calendar_days_to_latest_activity_of_any_user(report):
    entries = [
        make_entry(Kind.HINTS_SEARCH, 0),
        make_entry(Kind.HINTS_SEARCH, 43_199, user_name="ANN"),
    ]
    entries += [
        make_entry("x", 43_200, user_name="bo"),
        make_entry("x", 9 * SECONDS_PER_DAY, user_name=None),
    ]
    actual = report("user_activity_summary", "user_key searches idle_days", *entries)
    assert actual == [("ann", 1, 1), ("bo", 0, 0)]


def test_audit_trail_breaks_timestamp_ties_by_id(report):
    entries = [
        make_entry(Kind.HINTS_SEARCH, 0, {"Terms": ""}),
        make_entry(Kind.LOGIN, 0, request_id=None),
    ]
    entries += [
        make_entry(Kind.SAVE_FAILED, None, request_id=name) for name in ("r1", None)
    ]
    actual = report("user_audit_trail", "step_no subject failed", *entries)
    assert actual == [(1, "", True), (2, None, False)]


def test_sessions_are_grouped_transitively_ignoring_null_connections(report):
    edges = [("c", "1"), ("b", "1"), ("b", "2"), ("a", "2"), ("a", None), ("d", None)]
    entries = [
        make_entry("x", session_id=session, connection_id=conn)
        for session, conn in edges
    ]
    actual = report("linked_session_groups", "group_id group_sessions", *entries)
    assert actual == [("a", 3)] * 3 + [("d", 1)]


def test_daily_summary_uses_28_day_window_and_fills_date_gaps(report):
    entries = [
        make_entry("x", 0),
        make_entry("x", 28 * SECONDS_PER_DAY, user_name="bo"),
        make_entry("x", None),
    ]
    actual = report("daily_usage_summary", "users users_28d", *entries)
    assert actual == [(0, 1)] * 27 + [(1, 1)] * 2


def test_retention_weeks_start_on_monday(report):
    logins = [(-43_201, "ann"), (-43_200, "ANN"), (0, "ann"), (-SECONDS_PER_DAY, "bo")]
    entries = [
        make_entry(Kind.LOGIN, seconds, user_name=name) for seconds, name in logins
    ]
    first_week = MONDAY - timedelta(7)
    actual = report("weekly_retention", "first_week week_offset retention", *entries)
    assert actual == [(first_week, 0, 1.0), (first_week, 1, 0.5)]


def test_funnel_stages_require_strictly_increasing_timestamps(report):
    steps = [(Kind.LOGIN, 0), (Kind.HINTS_SEARCH, 0), (Kind.HINTS_SEARCH, 1.5)]
    steps += [(Kind.COUNT_START, 1.5), (Kind.DATASET_START, 9)]
    actual = report(
        "session_funnel",
        "stage_no sessions mean_seconds",
        *(make_entry(*s) for s in steps),
    )
    assert actual == [
        (1, 1, 0.0),
        (2, 1, 1.5),
        (3, 0, None),
        (4, 0, None),
        (5, 0, None),
    ]


def test_simultaneous_actions_are_deduplicated_and_ordered_by_name(report):
    steps = [(Kind.LOGIN, 0), (Kind.LOGIN, 0), (Kind.COUNT_START, 0), (Kind.LOGIN, 1)]
    entries = [make_entry(*step) for step in steps]
    assert report("action_transitions", "from_kind to_kind probability", *entries) == [
        ("begin", "count_start", 1.0),
        ("count_start", "login", 1.0),
        ("login", "end", 0.5),
        ("login", "login", 0.5),
    ]


def test_rollup_distinguishes_null_dataset_from_subtotal(report):
    categorized = {"Context": {"DatasetQuery": {"Category": "labs"}}}
    entries = [make_entry(Kind.DATASET_COMPILED, None, categorized)]
    entries += [make_entry(Kind.DATASET_COMPILED, 5, {"Context": {}})]
    entries += [
        make_entry(Kind.DATASET_COMPLETE, 6, {"Records": records}) for records in (3, 8)
    ]
    actual = report("dataset_usage_rollup", "grain category fetches records", *entries)
    assert actual == [(grain, None, 1, 8) for grain in ("category", "dataset", "total")]


def test_followed_searches_require_count_query_within_five_minutes(report):
    terms = {
        0: " Heart\t FAILURE",
        -0.000001: "heart failure",
        300: "heart failure",
        1: " ",
    }
    searches = [
        make_entry(Kind.HINTS_SEARCH, seconds, {"Terms": text}, request_id=str(seconds))
        for seconds, text in terms.items()
    ]
    others = [make_entry(Kind.COUNT_START, 300)]
    others += [make_entry(Kind.HINTS_FOUND, 1, {"Hints": [1]}, request_id="0")]
    columns = "term searches empty_searches followed_searches"
    assert report("search_term_report", columns, *searches, *others) == [
        ("heart failure", 3, 2, 1)
    ]


def test_concept_subtree_counts_distinct_queries(report):
    tree = [{"concept_id": A, "parent_id": uuid_of(9)}]
    tree += [{"concept_id": child, "parent_id": A} for child in (B, C)]
    entries = [
        make_entry(Kind.COUNT_START, 0, cohort(2, 3, 8), user_name=user)
        for user in ("ann", None)
    ]
    entries += [make_entry(Kind.COUNT_START, 0, cohort(1), request_id=None)]
    columns = "ancestors direct_queries subtree_queries subtree_users"
    rollup = report("concept_tree_rollup", columns, *entries, concepts=tree)
    assert rollup == [(0, 0, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1)]
    popularity = report(
        "concept_popularity", "in_tree queries", *entries, concepts=tree
    )
    assert popularity == [(False, 1), (True, 0), (True, 1), (True, 1)]


def test_concept_pairs_require_cooccurrence_in_two_queries(report):
    cohorts = [cohort(1, 2, 2), cohort(1, 2, 3), cohort(3), cohort(embeds=(1, 3))]
    entries = [
        make_entry(Kind.COUNT_START, n, props, request_id=str(n))
        for n, props in enumerate(cohorts)
    ]
    pairs = report("concept_pairs", "concept_a concept_b together lift", *entries)
    assert pairs == [(A, B, 2, 1.5)]
    steps = report("cohort_query_refinements", "step_no added removed kept", *entries)
    assert steps == [
        (1, [A, B], [], 0),
        (2, [C], [], 2),
        (3, [], [A, B], 1),
        (4, [], [C], 0),
    ]


def test_query_depends_on_itself_only_in_cycle(report):
    edges = [(A, 2), (B, 3), (C, 2)]
    entries = [
        make_entry(Kind.COUNT_START, 0, {"QueryId": q, **cohort(embeds=(n,))})
        for q, n in edges
    ]
    actual = report(
        "saved_query_dependencies", "query_id depends_on distance", *entries
    )
    assert actual == [(A, B, 1), (A, C, 2), (B, B, 2), (B, C, 1), (C, B, 1), (C, C, 2)]


def test_flags_query_use_strictly_between_delete_and_next_successful_save(report):
    urn = f"urn:portal:query:{A.upper()}:h"
    changes = [
        make_entry(Kind.QUERY_DELETE, 10, {"Query": urn}, user_name=name)
        for name in ("x", "bo")
    ]
    changes += [
        make_entry(Kind.SAVE_PAYLOAD, t, {"Query": A}, request_id=str(t))
        for t in (10, 12, 20)
    ]
    changes += [make_entry(Kind.SAVE_FAILED, 99, request_id="12")]
    uses = [
        make_entry(Kind.COUNT_START, t, cohort(embeds=(1, 1, 2)))
        for t in (10, 11, 19, 20, None)
    ]
    columns = "origin logged_at deleted_by"
    actual = report("deleted_queries_in_use", columns, *changes, analyst_log=uses)
    assert actual == [("analyst_log", at(11), "bo"), ("analyst_log", at(19), "bo")]


def test_run_fails_on_any_failure_and_duration_uses_first_end_event(report):
    entries = [
        make_entry(Kind.COUNT_START),
        *make_timed_run("r1", 1.0009, 0.9),
        make_entry(Kind.COUNT_FAILED, 5),
    ]
    assert report("query_runs", "status error duration_ms", *entries) == [
        ("failed", None, -100)
    ]
    problems = report(
        "request_integrity_report",
        "problems",
        *entries[1:],
        make_entry(Kind.SAVE_FAILED),
    )
    assert problems == [["no_start", "both_ends"]]


def test_latency_percentiles_are_not_interpolated(report):
    runs = [
        row for n in range(-1, 20) for row in make_timed_run(f"{n:02d}", 0, min(n, 18))
    ]
    actual = report("query_latency_daily", "runs p50_ms p95_ms max_ms", *runs)
    assert actual == [(20, 9000, 18_000, 18_000)]
    slowest = report("slowest_count_queries", "place request_id", *runs)
    assert (len(slowest), slowest[:3]) == (10, [(1, "18"), (2, "19"), (3, "17")])


def test_query_concurrency_uses_half_open_intervals(report):
    runs = [
        *make_timed_run("a", 0, 10),
        *make_timed_run("b", 10, 7200),
        *make_timed_run("instant", 5, 5),
    ]
    actual = report("peak_query_concurrency", "hour_start runs peak busy_ms", *runs)
    assert actual == [(at(0), 2, 1, 3_600_000), (at(3600), 1, 1, 3_600_000)]


def test_error_signatures_mask_variable_values(report):
    errors = [f" Row 12 of '{A}'  in {B}\r\nat 3", None, "\nlate"]
    entries = [make_entry(Kind.SAVE_FAILED, 0, {"Error": error}) for error in errors]
    actual = report("error_signatures", "signature entries", *entries)
    assert actual == [("<none>", 2), ("Row <n> of <text> in <id>", 1)]


def test_sql_shapes_and_table_usage_ignore_literals(report):
    first = make_timed_run(
        "a", 0, 1, "SELECT c1 FROM M.t JOIN w WHERE n = 'it''s FROM x.y' OR 1.5"
    )
    second = make_timed_run("b", 0, 2, " SELECT c1\nFROM M.t JOIN w WHERE n = '' OR 7")
    normalized_sql = "SELECT c1 FROM M.t JOIN w WHERE n = ? OR ?"
    assert report("sql_shape_costs", "sql_shape total_ms", *first, *second) == [
        (normalized_sql, 3000)
    ]
    assert report("sql_table_usage", "table_name requests", *first, *second) == [
        ("m.t", 2)
    ]


def test_routes_mask_only_whole_path_segments_as_ids(report):
    entries = [
        make_entry("x", t, request_path="/API/12/v2/?a=/1", log_level="FATAL")
        for t in (0, 3)
    ]
    entries += [make_entry("x", request_path=f"/api/{A}/v2", request_id="r2")]
    actual = report(
        "endpoint_traffic", "route calls error_calls median_span_ms", *entries
    )
    assert actual == [("/api/{id}/v2", 2, 1, 0)]


def test_template_with_different_case_is_reported_as_near_match(report):
    kinds = [{"message_template": TEMPLATES[Kind.LOGIN], "event_kind": "login"}]
    entries = [
        make_entry(f" {TEMPLATES[Kind.LOGIN].upper()}"),
        make_entry(None, 0, "[]"),
    ]
    columns = "event_kind near_kind entries unreadable"
    actual = report("template_coverage", columns, *entries, message_kinds=kinds)
    assert actual == [(None, None, 1, 1), (None, "login", 1, 0), ("login", None, 0, 0)]


def test_unconvertible_values_reports_only_failed_casts(report):
    values = (2**31, "", "12", [1], None)
    entries = [
        make_entry(Kind.DATASET_COMPLETE, 0, {"Records": value}) for value in values
    ]
    entries += [make_entry(Kind.COUNT_START, 0, {"QueryId": ""})]
    assert report("unconvertible_values", "raw_text", *entries) == ["", "2147483648"]


def test_rendering_does_not_expand_placeholders_in_substituted_values(report):
    entry = make_entry("{{A}} {@A} {B:N0} {C}", 0, {"A": "{B}", "B": 5, "C": []})
    assert report("render_messages", "message", entry) == ["{A} {B} 5 {C}"]


def test_entries_differing_only_in_values_share_json_skeleton(spark, report):
    entries = [
        make_entry("x", 0, {'a"1:true': [n, str(n) + '":', {"t": n > 0}]})
        for n in (-1.5, 7)
    ]
    json_df = spark.createDataFrame(
        [(row["properties_json"],) for row in entries], "text string"
    )
    assert json_df.select(skeleton(F.col("text"))).distinct().count() == 1
    assert report(
        "property_schema_catalog", "json_path json_type entries", *entries
    ) == [
        ('$.a"1:true', "array", 2),
        *(
            ('$.a"1:true[]', json_type, 2)
            for json_type in ("number", "object", "string")
        ),
        ('$.a"1:true[].t', "boolean", 2),
    ]


def test_json_skeleton_preserves_keys_regardless_of_formatting(spark):
    expected = {
        '{"a:":":","b: ": ": ","c"\t:  "true"}': '{"a:":"","b: ": "","c"\t:  ""}',
        r'{"\\":"\\","\":":["\":",-1.5e+3,true,null]}': r'{"\\":"","\":":["",0,false,null]}',
        '{"true":true,"-1":{"":"'
        + r"é\n" * 50_000
        + '"}}': '{"true":false,"-1":{"":""}}',
    }
    json_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(json_df.select("text", skeleton(F.col("text"))).collect()) == expected


def test_schema_catalog_skips_invalid_properties_and_keeps_valid_edge_cases(report):
    # Synthetic inputs that deliberately fail to parse as a JSON object.
    invalid = [
        "",
        '[{"b": 1}]',
        '{"b": 1',
        '{"b": 1} junk',
        '{"b": 1},{"_": 1}',
        '{"b": 01}',
    ]
    invalid += [
        '{"b": "\n"}',
        r'{"b": "\x"}',
        '{"b": ' + "1" * 1001 + "}",
        "null",
        '"{}"',
    ]
    entries = [make_entry("x", 0, text) for text in (*invalid, "{}")]
    entries += [
        make_entry("x", properties_json=None),
        make_entry("x", None, ' {"_": 1, "_": null} '),
    ]
    entries += [make_entry(None, 1, {"a": 1})] * 2 + [make_entry(None, None, {"a": 2})]
    columns = "message_template json_path json_type entries first_seen last_seen"
    assert report("property_schema_catalog", columns, *entries) == [
        (None, "$.a", "number", 3, at(1), at(1)),
        ("x", "$._", "null", 1, None, None),
    ]


def test_schema_catalog_deduplicates_colliding_json_paths(report):
    # The synthetic keys deliberately include unpaired surrogates.
    properties = {"a.b": 1, "a": {"b": 2}, "\ud800": "", "\udc00": "", "?": "", "": {}}
    actual = report(
        "property_schema_catalog", "json_path entries", make_entry("x", 0, properties)
    )
    assert actual == [("$.", 1), ("$.?", 1), ("$.a", 1), ("$.a.b", 1)]


def test_counts_mismatches_between_extracted_column_and_source_property(report):
    pairs = [("ann", "ann"), (" ", None), ("bo", None), (None, "ann")]
    entries = [
        make_entry("x", 0, {"User": logged}, user_name=stored)
        for logged, stored in pairs
    ]
    actual = report(
        "lifted_column_quality", "column_name entries filled mismatches", *entries
    )
    assert actual[-1] == ("user_name", 4, 2, 2)


def test_inactive_server_logs_are_reported_missing_through_yesterday(report):
    def make_listing(*suffixes):
        return [{"file_name": f"api-202411{suffix}"} for suffix in suffixes]

    actual = report(
        "missing_log_files",
        "server first_missing last_missing days",
        source_files=make_listing("10-gap.log", "09-fine.log", "09-silent.txt"),
        remote_files=make_listing("08-gap_002.log"),
        archived_files=make_listing("05-silent.log", "07-gap.log", "08-fine.log"),
    )
    assert actual == [
        ("gap", date(2024, 11, 9), date(2024, 11, 9), 1),
        ("silent", date(2024, 11, 6), date(2024, 11, 9), 4),
    ]
