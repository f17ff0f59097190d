"""Test that sketches, samples and iterative scores match exact results within error bounds."""

import math

import numpy as np
import pytest

from logloom.audit.jobs import sample_whole_sessions
from logloom.audit.trail import sample_sessions
from logloom.concepts.jobs import concept_centrality
from logloom.health.jobs import approx_latency_quantiles
from logloom.messages import Kind
from logloom.sources.tables import usage_log
from logloom.usage.jobs import approx_active_users, approx_top_search_terms
from logloom.usage.searches import estimate_frequent_terms
from tests.builders import make_entry, log_of, collect_sorted
from tests.compare import fetch_duckdb_rows


@pytest.fixture(params=["large_data", "crowded_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    exact = fetch_duckdb_rows(
        """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, logged_at)::DATE), count(*),
               count(DISTINCT user_name), count(DISTINCT session_id), count(DISTINCT request_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM timed)
        GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    )
    estimated = collect_sorted(approx_active_users(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_latency_quantiles(spark, data_dir):
    query = "SELECT family, list(duration_ms) FROM timed_runs GROUP BY family"
    durations = dict(fetch_duckdb_rows(query, data_dir))
    actual = collect_sorted(approx_latency_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(durations)
    for family, percentile, run_count, duration in actual:
        values = np.array(durations[family])
        assert run_count == len(values) and duration in values
        assert 100 * (values < duration).mean() <= percentile + 0.5
        assert 100 * (values <= duration).mean() >= percentile - 0.5


def assert_frequent_terms(actual, exact_counts):
    total = sum(exact_counts.values())
    required_terms = {
        term for term, count in exact_counts.items() if count >= 0.002 * total
    }
    assert required_terms <= {row[0] for row in actual}
    for term, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[term] >= 0.001 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_top_search_terms(spark, data_dir):
    exact_counts = fetch_duckdb_rows(
        r"""
        SELECT trim(regexp_replace(lower(json_text(doc, 'Terms')), '\s+', ' ', 'g')) AS term,
               count(*)
        FROM entries WHERE kind = 'hints_search' AND term <> '' GROUP BY term
        """,
        data_dir,
    )
    assert_frequent_terms(
        collect_sorted(approx_top_search_terms(spark, data_dir)), dict(exact_counts)
    )


def test_top_search_terms_with_more_terms_than_counters(spark):
    exact_counts = {f"rare {n}": 1 for n in range(40_000)} | {
        "hot": 20_000,
        "in": 121,
        "out": 59,
    }
    terms = [term for term, count in exact_counts.items() for _ in range(count)][::-1]
    log_df = log_of(
        spark, *(make_entry(Kind.HINTS_SEARCH, 0, {"Terms": term}) for term in terms)
    )
    assert_frequent_terms(collect_sorted(estimate_frequent_terms(log_df)), exact_counts)


def test_sampling_keeps_complete_sessions_and_depends_only_on_session_id(
    spark, data_dir
):
    session_sizes = dict(
        fetch_duckdb_rows(
            "SELECT session_id, count(*) FROM usage_log GROUP BY 1", data_dir
        )
    )
    session_sizes.pop(None, None)
    sampled_sizes = dict(
        collect_sorted(
            sample_whole_sessions(spark, data_dir).groupBy("session_id").count()
        )
    )
    assert sampled_sizes.items() <= session_sizes.items()
    assert abs(len(sampled_sizes) - len(session_sizes) / 10) <= 1 + 1.5 * math.sqrt(
        len(session_sizes)
    )

    deduplicated_df = usage_log(spark, data_dir).dropDuplicates(["session_id"])
    assert collect_sorted(sample_sessions(deduplicated_df), "session_id") == sorted(
        sampled_sizes
    )


def test_concept_centrality(spark, data_dir):
    edges = fetch_duckdb_rows(
        """
        SELECT a.concept_id, b.concept_id, count(DISTINCT request_id)
        FROM uses a JOIN uses b USING (request_id) WHERE a.concept_id <> b.concept_id GROUP BY ALL
        """,
        data_dir,
    )
    concept_index = {
        concept: i for i, concept in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(concept_index), len(concept_index)))
    for source, target, query_count in edges:
        weights[concept_index[source], concept_index[target]] = query_count
    pagerank_system = np.eye(len(concept_index)) - 0.85 * weights / weights.sum(0)
    exact = np.linalg.solve(pagerank_system, np.ones(len(concept_index)))

    actual = collect_sorted(concept_centrality(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(concept_index, (weights > 0).sum(0)))
    np.testing.assert_allclose(
        [row[2] for row in actual], exact / exact.sum(), rtol=1e-3
    )
