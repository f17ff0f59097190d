"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import jobs
from logloom.llm.anchors import HOT_ANCHOR, Anchoring, ShardLimits, compute_shard_routes
from logloom.llm.inputs import read_corpus_table
from logloom.llm.substring_dedup import remove_repeated_passages
from logloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from logloom.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plans import explain_plan


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by enumerating every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[offset : offset + window], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1) if doc_id is not None else ():
            if first_doc_by_window[text[offset : offset + window]] < doc_id:
                removed_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return results


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(4)
    shared_text = generate_text(1, 30)
    long_text = generate_text(2, 12_000, "fr")
    texts = [
        f"{generate_text(seed, 8)} {shared_text} {generate_text(-seed, 8, 'de')}"
        for seed in range(10, 70)
    ]
    texts += [
        long_text[offset : offset + rng.randint(45, 400)]
        for offset in range(0, 60_000, 1500)
    ] + [long_text]
    texts += ["".join(rng.choices("ab", [20, 1], k=200)) for _ in range(20)]
    texts += [
        "a" * 70_000,
        "a" * 49,
        "ab" * 40,
        "ba" * 40,
        *EDGE_CASE_TEXTS,
        *[generate_text(3, 40)] * 30,
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (900, generate_text(4, 40)),
        (900, generate_text(4, 40)),
        (901, generate_text(4, 40)),
        (901, generate_text(5, 40)),
    ]
    null_id_cases = [
        (None, shared_text),
        (None, generate_text(6, 40)),
        (999, generate_text(6, 40)),
    ]
    return [*enumerate(texts, -5), *duplicate_id_rows, *null_id_cases]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40), st.integers(1, 4))
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[offset:] for offset in suffix_array]
    assert suffixes == sorted(text[offset:] for offset in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (50, ShardLimits()),
        (50, ShardLimits(64, 2, 5, 3)),
        (12, ShardLimits(block_holders=1)),
    ],
)
def test_dedup_is_exact_regardless_of_shard_limits(spark, window, limits):
    rows = make_overlapping_corpus()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        result_df = remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows)), window, limits
        )
        result_rows = result_df.select(
            "doc_id", "removed_spans", "kept_bytes", "routes"
        ).collect()
    assert {row.routes for row in result_rows} == {"mine"}
    actual = [(row[0], tuple(map(tuple, row[1])), bytes(row[2])) for row in result_rows]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))


def test_frequent_passage_is_routed_as_hot_anchor(spark):
    docs = documents(
        spark,
        [
            (seed, f"{generate_text(0, 30)} {generate_text(seed, 5)}")
            for seed in range(90)
        ],
    )
    large_corpus_anchoring = Anchoring(window=50, buckets=4, corpus_bytes=10**12)
    routes = compute_shard_routes(
        docs, large_corpus_anchoring, ShardLimits()
    ).selectExpr("inline(routes)")
    hot_anchors = (
        routes.groupBy("anchor", "shard").count().filter("count = 90").collect()
    )
    assert {row.shard for row in hot_anchors} == {HOT_ANCHOR}


def test_skewed_doc_ids_are_spread_across_partitions(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(seed % 40, 20)} {generate_text(1000 * position + seed, 20)}",
        )
        for seed in range(100)
        for position, doc_id in enumerate([None, 20, seed], 1)
    ]
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        result_df = remove_repeated_passages(documents(spark, rows))
        result_rows = result_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, 50))
    assert max(Counter((row.doc_id, row.task) for row in result_rows).values()) < 50


def test_full_text_shuffle_is_reused(spark, sample_data):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_passages(
            read_corpus_table(spark, sample_data, "documents")
        )
        result_df.collect()
    assert "ReusedExchange" in explain_plan(result_df)


def test_handles_large_repetitive_texts(spark):
    texts = [
        "a" * 2_000_000,
        "a" * 10**6 + "b",
        "so it goes. " * 200_000,
        "it goes. so " * 10**5,
    ]
    result_df = remove_repeated_passages(documents(spark, list(enumerate(texts))))
    kept_lengths = collect_by_id(result_df.selectExpr("doc_id", "length(kept_text)"))
    assert kept_lengths == {0: (2_000_000,), 1: (1,), 2: (2_400_000,), 3: (0,)}


def test_kept_text_drops_partial_utf8_characters(spark):
    docs = documents(spark, [(1, "Ġ" + "x" * 60 + "è"), (2, "aà" + "x" * 60 + "éz")])
    [row] = remove_repeated_passages(docs).filter("doc_id = 2").collect()
    assert (bytes(row.kept_bytes), row.kept_text) == (b"a\xc3\xa9z", "az")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    result_rows = remove_repeated_passages(documents(spark, rows)).collect()
    assert [row.removed_spans for row in result_rows] == [[]] * len(rows)


def test_job_matches_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_data, "documents")
    ]
    expected = {}
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 50):
        removed_length = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected[doc_id] = (
            removed_length + len(kept_bytes),
            removed_length,
            len(spans),
            digest,
        )
    assert collect_by_id(jobs.repeated_passages(spark, sample_data)) == expected
