"""Tests comparing generic operators with brute-force results on random data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators.graph import connected_components, page_rank, shortest_paths
from logloom.operators.itemsets import mine_frequent_itemsets
from logloom.operators.ordered import SLICE_ROWS_KEY, with_running_values, as_of_join
from logloom.operators.ranking import exact_percentiles
from tests.builders import make_entry, log_of, collect_sorted


@pytest.fixture(params=["1", "9", "100000"])
def any_slices(request, spark):
    spark.conf.set(SLICE_ROWS_KEY, request.param)
    yield
    spark.conf.unset(SLICE_ROWS_KEY)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_are_independent_of_slice_size(spark, any_slices, keys):
    choice = random.Random(1).choice
    key_choices = ["hot", "hot", "a", "z", None]
    value_choices = [None] * 9 + [-2, 5]
    rows = [
        (position, choice(key_choices), choice(value_choices))
        for position in range(300)
    ]
    totals, last_values, expected = Counter(), {}, []
    for position, key, value in rows:
        group = key if keys else None
        totals[group] += value or 0
        expected.append((position, totals[group], last_values.get(group)))
        if value is not None:
            last_values[group] = value

    df = spark.createDataFrame(rows, "position int, key string, value int")
    value = F.col("value")
    result_df = with_running_values(
        df, keys, ["position"], sums={"total": value}, previous={"last": value}
    )
    assert collect_sorted(result_df, "position", "total", "last") == expected


@pytest.mark.parametrize(
    ("forward", "same_time"), [(False, True), (True, False), (True, True)]
)
def test_as_of_join(spark, small_slices, forward, same_time):
    choice = random.Random(2).choice
    rows, events = (
        [
            make_entry(
                "x", choice([None, *range(9)]), session_id=choice(["a", "b", None])
            )
            for _ in range(n)
        ]
        for n in (80, 25)
    )

    def find_nearest_event_id(row):
        if None in (row["session_id"], row["logged_at"]):
            return None
        gaps = {
            event["entry_id"]: (event["logged_at"] - row["logged_at"]).total_seconds()
            for event in events
            if event["session_id"] == row["session_id"] and event["logged_at"]
        }
        candidate_ids = [
            key
            for key, gap in gaps.items()
            if ((gap > 0) == forward if gap else same_time)
        ]
        return max(candidate_ids, key=lambda key: (-abs(gaps[key]), key), default=None)

    options = {"forward": forward, "same_time": same_time}
    joined_df = as_of_join(
        log_of(spark, *rows), log_of(spark, *events), "session_id", "it", **options
    )
    assert collect_sorted(joined_df, "entry_id", "it.entry_id") == [
        (r["entry_id"], find_nearest_event_id(r)) for r in rows
    ]


def test_exact_percentiles(spark, small_slices):
    randrange = random.Random(3).randrange
    values_by_key = {
        "hot": [randrange(60) for _ in range(200)],
        "one": [7],
        "two": [1, 2],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    percentiles = {"half": 50, "most": 99, "whole": 100}
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "k string, v int"), ["k"], "v", percentiles
    )
    assert collect_sorted(result_df) == [
        (key, *np.percentile(values, list(percentiles.values()), method="inverted_cdf"))
        for key, values in values_by_key.items()
    ]


def bfs_distances(start, edges):
    """Return each reachable node's BFS distance from ``start``, using paths of at least one edge."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {target for node in frontier for target in adjacency[node]} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_shortest_paths_through_chains_cycles_and_shortcuts(spark):
    edges = [(n, n + 1) for n in range(21)]
    edges += [(3, 6), (12, 10), (30, 30), (0, 1), (40, 41), (41, 40)]
    expected = {
        (start, end, distance)
        for start, _ in edges
        for end, distance in bfs_distances(start, edges).items()
    }
    paths_df = shortest_paths(spark.createDataFrame(edges, "source int, target int"))
    assert collect_sorted(paths_df) == sorted(expected)


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    randrange = random.Random(4).randrange
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(randrange(2000, 2100), randrange(2100, 2200)) for _ in range(90)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {frozenset(bfs_distances(node, undirected_edges)) for node, _ in edges}

    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame([*edges, (5000, 5000)], "source int, target int")
    for node, component in collect_sorted(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_page_rank_is_within_tolerance_on_slowly_mixing_graph(spark):
    edges = [(n, n + 1, 1 + n % 3) for n in range(30)] + [
        (31, n, 50) for n in range(32, 90)
    ]
    edges += [(0, 31, 1), (90, 91, 2)]
    weights = np.zeros((92, 92))
    for source, target, weight in edges:
        weights[source, target] = weights[target, source] = weight
    exact_scores = np.linalg.solve(
        np.eye(92) - 0.85 * weights / weights.sum(0), np.full(92, 0.15 / 92)
    )

    ranked_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint")
    )
    _, degrees, scores = zip(*collect_sorted(ranked_df))
    assert list(degrees) == list((weights > 0).sum(0))
    np.testing.assert_allclose(scores, exact_scores, rtol=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (3, 4)])
def test_frequent_itemsets_with_large_and_duplicate_baskets(
    spark, min_baskets, max_size
):
    sample = random.Random(5).sample
    baskets = [sample(range(12), 1 + n % 6) for n in range(60)] + [
        [1, 2, 3, 50, 51]
    ] * 30
    baskets.append(range(70))
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket int, item int")
    itemsets_df = mine_frequent_itemsets(basket_items_df, min_baskets, max_size)
    assert collect_sorted(itemsets_df) == sorted(
        (list(i), n) for i, n in support_counts.items() if n >= min_baskets
    )
