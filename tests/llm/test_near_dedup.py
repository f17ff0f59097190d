"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from logloom.llm import jobs
from logloom.llm.hamming_trie import find_hamming_edges
from logloom.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_simhash_matches_reference():
    for text in [*EDGE_CASE_TEXTS, "A b", "É É é É", "a b c d", "go on " * 70_000]:
        assert simhash((text or "").encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(2, 10_000), (3, 10_000), (2, 150), (0, 500)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_rows):
    rng, fingerprints = random.Random(distance), {0, 1, 2**63, 2**64 - 1, 2**63 - 1}
    for cluster_size in [400, 30, 30, *[3] * 60]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed_df = spark.createDataFrame(
        [(value - 2**63,) for value in fingerprints], "fingerprint long"
    )
    edge_rows = find_hamming_edges(signed_df.coalesce(2), distance, task_rows).collect()

    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= distance
    ]
    actual_edges = [(source + 2**63, target + 2**63) for source, target in edge_rows]
    assert reference_components(fingerprints, actual_edges) == reference_components(
        fingerprints, expected_edges
    )


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(1, 20_000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text.upper()} more"),
        (3, f"{long_text.upper()} more"),
        (None, long_text),
    ]
    rows += [
        (9, None),
        (8, ""),
        (7, " "),
        (None, second_text),
        (4, third_text),
        (4, generate_text(4, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    groups = find_near_duplicate_groups(docs).collect()
    assert sorted((row.component_id or 0) for row in groups) == [
        0,
        3,
        3,
        3,
        3,
        4,
        4,
        7,
        7,
        7,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        4,
        7,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_data):
    fingerprints = {
        r["doc_id"]: reference_simhash(r["text"])
        for r in read_sample_rows(sample_data, "documents")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_components(fingerprints, edges)
    expected = {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert collect_by_id(jobs.near_duplicates(spark, sample_data)) == expected
