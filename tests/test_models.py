"""Tests for the models on held-out days, synthetic patterns and minimal training data."""

import json
import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from logloom.messages import ACTION_KINDS, Kind
from logloom.models import (
    error_patterns,
    jobs,
    query_outcomes,
    unusual_sessions,
    user_segments,
)
from logloom.models.load_forecast import forecast_load
from logloom.models.recommendations import recommend_concepts
from logloom.sources.results import ResultTable
from logloom.sources.tables import usage_log
from tests.builders import cohort, make_entry, log_of, collect_sorted, uuid_of
from tests.compare import fetch_duckdb_rows

SECONDS_PER_DAY = 86_400


def read_metrics(folder):
    [path] = folder.glob("*/metrics.json")
    return json.loads(path.read_text())


def test_runtime_model_beats_median_baseline(spark, large_data, tmp_path):
    examples = fetch_duckdb_rows(
        """
        SELECT request_id, duration_ms, min(s.logged_at) < '2024-10-01'
        FROM timed_runs JOIN timed s USING (request_id)
        WHERE family = 'count' AND kind = 'count_start' GROUP BY ALL ORDER BY ALL
        """,
        large_data,
    )
    predictions = collect_sorted(
        jobs.predict_query_runtime(spark, large_data, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [
        row[:2] for row in examples if not row[2]
    ]

    actual, predicted = np.log1p([row[1:] for row in predictions]).T
    median = np.log1p(np.median([row[1] for row in examples if row[2]]))
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - median).mean()
    assert mae <= 0.8 * baseline_mae
    assert read_metrics(tmp_path) == pytest.approx(
        {"error": mae, "baseline_error": baseline_mae}, 1e-3
    )

    repartitioned_df = usage_log(spark, large_data).repartition(5)
    rerun = query_outcomes.train_runtime(
        repartitioned_df, jobs.TEST_START_DATE, str(tmp_path / "again")
    )
    assert collect_sorted(rerun.rows) == predictions


def test_failed_queries_get_higher_risk_scores(spark, large_data, tmp_path):
    examples = fetch_duckdb_rows(
        """
        SELECT request_id, bool_or(role = 'failure') FROM roles
        WHERE family = 'count' AND logged_at IS NOT NULL GROUP BY request_id
        HAVING min(logged_at) FILTER (role = 'start') >= '2024-10-01'
           AND bool_or(role IN ('completion', 'failure'))
        ORDER BY ALL
        """,
        large_data,
    )
    predictions = collect_sorted(
        jobs.predict_query_failure(spark, large_data, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == examples

    failure_scores, success_scores = (
        np.array([r[2] for r in predictions if r[1] is label])
        for label in (True, False)
    )
    auc = (1 + np.sign(failure_scores[:, None] - success_scores).mean()) / 2
    assert auc >= 0.6
    assert read_metrics(tmp_path) == pytest.approx({"roc_area": auc}, abs=0.005)

    repartitioned_df = usage_log(spark, large_data).repartition(5)
    rerun = query_outcomes.train_failure(
        repartitioned_df, jobs.TEST_START_DATE, str(tmp_path / "again")
    )
    assert collect_sorted(rerun.rows) == predictions


@pytest.mark.parametrize(
    "train", [query_outcomes.train_runtime, query_outcomes.train_failure]
)
@pytest.mark.parametrize(
    "ends", [[], [Kind.COUNT_COMPLETE], [Kind.COUNT_FAILED, Kind.COUNT_COMPLETE]]
)
def test_degenerate_training_data_yields_finite_predictions(
    spark, tmp_path, train, ends
):
    def make_query_entries(day, end_kind):
        offsets = {Kind.COUNT_START: 0, Kind.COUNT_SQL: 1, end_kind: 2 + day}
        return [
            make_entry(k, day * SECONDS_PER_DAY + t, cohort(1), request_id=f"r{day}")
            for k, t in offsets.items()
        ]

    train_entries = [
        entry
        for day, end_kind in enumerate(ends)
        for entry in make_query_entries(day, end_kind)
    ]
    log_df = log_of(spark, *train_entries, *make_query_entries(40, Kind.COUNT_COMPLETE))
    [(request_id, _, prediction)] = collect_sorted(
        train(log_df, jobs.TEST_START_DATE, str(tmp_path / "model")).rows
    )
    assert request_id == "r40" and 0 <= prediction < math.inf


def test_recommendations_beat_popularity_baseline(spark, large_data, tmp_path):
    train_users_by_concept = defaultdict(set)
    test_pairs = set()
    for user, concept, is_train in fetch_duckdb_rows(
        """
        SELECT DISTINCT user_name, concept_id, logged_at < '2024-10-01' FROM uses
        WHERE user_name IS NOT NULL AND logged_at IS NOT NULL
        """,
        large_data,
    ):
        if is_train:
            train_users_by_concept[concept].add(user)
        else:
            test_pairs.add((user, concept))
    users = set().union(*train_users_by_concept.values())
    popular_concepts = sorted(
        train_users_by_concept, key=lambda c: (-len(train_users_by_concept[c]), c)
    )
    baseline_hits = sum(
        (user, concept) in test_pairs
        for user in users
        for concept in [
            c for c in popular_concepts if user not in train_users_by_concept[c]
        ][:10]
    )

    actual = collect_sorted(jobs.recommend_concepts(spark, large_data, str(tmp_path)))
    assert [row[:2] for row in actual] == [
        (u, n) for u in sorted(users) for n in range(1, 11)
    ]
    assert all(
        train_users_by_concept[c] and user not in train_users_by_concept[c]
        for user, _, c, _ in actual
    )
    assert all(a[3] >= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])
    hits = len({(user, concept) for user, _, concept, _ in actual} & test_pairs)
    assert hits > 1.2 * baseline_hits
    assert read_metrics(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}

    repartitioned_df = usage_log(spark, large_data).repartition(5)
    assert (
        collect_sorted(recommend_concepts(repartitioned_df, jobs.TEST_START_DATE).rows)
        == actual
    )


def test_recommends_all_unused_concepts_when_few_exist(spark):
    concepts_by_user = {"ann": (1, 2, 3), "bo": (1,), "cy": (1, 2)}
    entries = [
        make_entry(Kind.COUNT_START, 0, cohort(*ids), user_name=user)
        for user, ids in concepts_by_user.items()
    ]
    recommendations_df = recommend_concepts(
        log_of(spark, *entries), jobs.TEST_START_DATE
    ).rows
    expected = [("bo", 1, uuid_of(2)), ("bo", 2, uuid_of(3)), ("cy", 1, uuid_of(3))]
    assert (
        collect_sorted(recommendations_df, "user_name", "place", "concept_id")
        == expected
    )


def test_user_segments_explain_sufficient_variance(spark, large_data, tmp_path):
    user_actions = fetch_duckdb_rows(
        """
        SELECT user_name, list(kind) FROM actions WHERE user_name IS NOT NULL
        GROUP BY user_name HAVING count(*) >= 20 ORDER BY user_name
        """,
        large_data,
    )
    profiles = np.array(
        [
            [kinds.count(kind) / len(kinds) for kind in ACTION_KINDS]
            for _, kinds in user_actions
        ]
    )
    actual = collect_sorted(
        jobs.cluster_user_profiles(spark, large_data, str(tmp_path))
    )
    assert [row[:2] for row in actual] == [
        (user, len(kinds)) for user, kinds in user_actions
    ]

    segments = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    centroids = np.array(
        [profiles[segments == segment].mean(0) for segment in range(4)]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(profiles - centroids[segments], axis=1)
    )
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(0)) ** 2).sum()
    saved_segments = np.array(collect_sorted(ResultTable(spark, str(tmp_path)).read()))
    np.testing.assert_allclose(
        saved_segments[:, 1:], np.column_stack([np.bincount(segments), centroids])
    )

    rerun_df = user_segments.segment_users(
        usage_log(spark, large_data).repartition(5)
    ).users
    assert [row[2] for row in collect_sorted(rerun_df)] == list(segments)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_segment_users_fills_empty_segments(spark, monkeypatch, profiles):
    def assign_single_segment(points_df, *args, **kwargs):
        return points_df.selectExpr("*", "0 AS segment")

    monkeypatch.setattr(user_segments, "assign_segments", assign_single_segment)
    actions = [
        make_entry(kind, user_name=f"{kind} {n}")
        for kind in ACTION_KINDS[:profiles]
        for n in (1, 2)
    ]
    users_df = user_segments.segment_users(log_of(spark, *actions), min_actions=1).users
    segments = [row[1] for row in collect_sorted(users_df, "user_name", "segment")]
    assert segments[::2] == segments[1::2]
    assert set(segments) == set(range(min(profiles, 4)))


def test_forecast_beats_mean_baseline(spark, large_data, tmp_path):
    daily_loads = fetch_duckdb_rows(
        "SELECT logged_at::DATE, count(DISTINCT request_id) FROM timed GROUP BY 1 ORDER BY 1",
        large_data,
    )
    forecast = collect_sorted(
        jobs.forecast_daily_load(spark, large_data, str(tmp_path))
    )
    assert [row[:2] for row in forecast] == [
        row for row in daily_loads if row[0] >= jobs.FORECAST_START_DATE
    ]
    mean = np.mean(
        [load for day, load in daily_loads if day < jobs.FORECAST_START_DATE]
    )
    actual, predicted = np.array([row[1:] for row in forecast]).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - mean).mean()
    assert mae <= 0.6 * baseline_mae
    assert read_metrics(tmp_path) == pytest.approx(
        {"error": mae, "baseline_error": baseline_mae}
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    weekly_pattern = [3, 1, 2, 2, 1, 0, 0]
    daily_loads = weekly_pattern * 3 + [9]
    requests = [
        make_entry("x", day * SECONDS_PER_DAY, request_id=str(i))
        for day, load in enumerate(daily_loads)
        for i in range(load)
    ]
    forecast = collect_sorted(
        forecast_load(log_of(spark, *requests), date(2024, 9, 23), 7).rows
    )
    assert [row[1] for row in forecast] == [9, 0, 0, 0, 0, 0, 0]
    assert [row[2] for row in forecast] == pytest.approx(weekly_pattern)


def test_nighttime_bulk_fetch_has_highest_anomaly_score(spark, small_slices):
    randrange = random.Random(1).randrange

    def make_fetch(session_id, seconds, record_count):
        return make_entry(
            Kind.DATASET_COMPLETE,
            seconds,
            {"Records": record_count},
            session_id=session_id,
        )

    normal_entries = [
        make_fetch(
            f"s{n}",
            randrange(4) * SECONDS_PER_DAY + randrange(7200),
            randrange(100, 900),
        )
        for n in range(60)
    ]
    log_df = log_of(
        spark,
        *normal_entries,
        make_fetch("night", 15 * 3600, 5_000_000),
        make_fetch(None, None, "n/a"),
    )
    features_df = unusual_sessions.extract_session_features(log_df)
    ranked_df = unusual_sessions.rank_sessions(
        features_df, unusual_sessions.fit_histogram_model(features_df)
    )
    actual = collect_sorted(ranked_df, "place", "session_id", "reasons", "score")
    assert actual[0][:3] == (1, "night", ["records_fetched=5000000", "start_hour=3"])
    assert [row[0] for row in actual] == list(range(1, 62))
    assert [row[3] for row in actual] == sorted(
        (row[3] for row in actual), reverse=True
    )


def test_mines_known_error_patterns(spark):
    # Synthetic error messages and stack traces.
    errors = [
        f"Table t{n % 3} is locked by job {n}\r\n  at line {n}" for n in range(12)
    ]
    errors += [
        f"Could not open {name} for reading" for name in ("a", "b", "c d", "e f", "a")
    ]
    errors += ["Out of memory", "Out  of memory", "", None, {"Code": 1}]
    log_df = log_of(
        spark, *(make_entry("Stopped", 0, {"Error": error}) for error in errors)
    )
    patterns_df = error_patterns.mine_error_patterns(log_df)
    assert collect_sorted(patterns_df, "pattern", "occurrences", "field_values") == [
        ("Could not open <*> for reading", 5, [4]),
        ("Out of memory", 2, []),
        ("Table <*> is locked by job <*>", 12, [3, 12]),
        ("at line <*>", 12, [12]),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_query_runtime,
        jobs.predict_query_failure,
        jobs.recommend_concepts,
        jobs.cluster_user_profiles,
        jobs.score_unusual_sessions,
        jobs.mine_error_patterns,
    ],
)
def test_job_returns_no_rows_for_empty_log(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_forecast_is_zero_for_empty_log(spark, empty_data):
    assert (
        collect_sorted(
            jobs.forecast_daily_load(spark, empty_data), "predicted_requests"
        )
        == [0] * 14
    )
