"""Test benchmark leak detection against a brute-force comparison of every window and item."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from logloom.llm import decontamination, jobs
from logloom.llm.decontamination import MatchRule, find_leaks, flag_contaminated
from logloom.llm.window_simhash import HammingBlocks, Tally
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plans import explain_plan

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.upper())


def hash_shingles(words: list[str], shingle_size: int) -> list[int]:
    """Hash shingles like Spark's multi-column xxhash64, where each word's hash seeds the next."""
    hashes = [42] * (len(words) - shingle_size + 1)
    for offset in range(shingle_size):
        hashes = [
            xxhash.xxh64_intdigest(w.encode(), h)
            for w, h in zip(words[offset:], hashes)
        ]
    return hashes


def fingerprint(hashes: list[int]) -> int:
    bit_counts = (
        (np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_matches(docs: list[tuple], items: list[tuple], rule: MatchRule) -> dict:
    hashes_by_item = {
        item_id: hash_shingles(tokenize_words(text), rule.shingle_words)
        for item_id, text in items
    }
    item_frequency = Counter(
        shingle for hashes in hashes_by_item.values() for shingle in set(hashes)
    )
    best_matches = {}
    for doc_id, text in docs:
        words = tokenize_words(text)
        padded_words = words + [
            f"#{pos}" for pos in range(len(words), len(words) + 100)
        ]
        hashes = hash_shingles(padded_words, rule.shingle_words)
        for item_id, item_hashes in hashes_by_item.items():
            item_shingles = set(item_hashes)
            item_weight = sum(1 / item_frequency[shingle] for shingle in item_shingles)
            for start in range(len(words)):
                window = hashes[start : start + len(item_hashes)]
                overlap_weight = sum(
                    1 / item_frequency[shingle]
                    for shingle in item_shingles.intersection(window)
                )
                similarity = round(
                    overlap_weight
                    / (item_weight + sum(s not in item_shingles for s in window)),
                    9,
                )
                if similarity < rule.min_similarity:
                    continue
                distance = (fingerprint(window) ^ fingerprint(item_hashes)).bit_count()
                best_similarity = best_matches.get((doc_id, item_id), (0, 0, 0))[2]
                if distance <= rule.hamming.radius and similarity > best_similarity:
                    best_matches[doc_id, item_id] = (start, distance, similarity)
    return best_matches


@pytest.mark.parametrize("width", [16, 32])
def test_packed_counters_match_reference_simhash(spark, width):
    hashes = np.random.default_rng(3).integers(0, 2**64, 300, np.uint64)
    hashes[20:] |= np.uint64(2**63 + 1)
    tally = Tally(width)
    df = spark.createDataFrame(
        [(hashes.view(np.int64).tolist(),)], "hashes array<long>"
    )
    df = df.selectExpr("hashes", f"{tally.running('hashes')} AS sums")
    window_expr = tally.between("sums[7]", "sums[17]", tally.head_start("10"))
    actual = df.selectExpr(tally.of_all("hashes"), window_expr).first()
    expected = [fingerprint(hashes.tolist()), fingerprint(hashes[7:17].tolist())]
    assert [value % 2**64 for value in actual] == expected


@pytest.mark.parametrize(
    "blocks", [HammingBlocks(), HammingBlocks(3, 4), HammingBlocks(7, 6)]
)
def test_fingerprints_within_hamming_radius_share_a_blocking_key(spark, blocks):
    rng, pairs = random.Random(5), []
    evenly_spaced_bits = [64 * step // blocks.radius for step in range(blocks.radius)]
    for flipped_bits in [
        evenly_spaced_bits,
        *(rng.sample(range(64), blocks.radius) for _ in range(2000)),
    ]:
        value = rng.getrandbits(64)
        pairs.append(
            (value - 2**63, (value ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
        )
    no_shared_key = f"NOT arrays_overlap({blocks.keys('a')}, {blocks.nearby_keys('b')})"
    assert spark.createDataFrame(pairs, "a long, b long").where(no_shared_key).isEmpty()


@pytest.mark.parametrize(
    ("rule", "broadcast_values"),
    [(MatchRule(), 10**6), (MatchRule(3, 0.6, HammingBlocks(9, 4)), 0)],
)
def test_near_duplicate_detection_matches_brute_force(
    spark, monkeypatch, rule, broadcast_values
):
    monkeypatch.setattr(decontamination, "_BROADCAST_VALUES", broadcast_values)
    rng = random.Random(1)
    prompt = "Answer the following question with care: "
    items = [
        (item_id, prompt * (item_id % 2) + generate_text(item_id, 8 + 9 * item_id))
        for item_id in range(8)
    ]
    docs = []
    for doc_id in range(60):
        words = rng.choice(items)[1].split()
        for _ in range(doc_id % 3):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 30, 140])) for _ in range(2)
        )
        docs.append((doc_id, f"{prefix} {' '.join(words).upper()} {suffix}"))

    leaks_df = find_leaks(
        documents(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA), rule
    )
    actual = {
        (r.key.doc_id, r.item_id): (*r[2:4], round(r.similarity, 9))
        for r in leaks_df.collect()
    }
    assert actual == brute_force_matches(docs, items, rule)
    assert sum(similarity < 1 for *_, similarity in actual.values()) > 3
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", explain_plan(leaks_df)
    )


def test_edge_case_rows(spark):
    item = f"{generate_text(1, 10)} größe {generate_text(5, 10)}"
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "two spaces")]
    contaminated = [
        (None, item.upper()),
        (7, item),
        (7, item),
        (8, f"{generate_text(2, 10**5)} {item} {item}"),
    ]
    clean = [
        (7, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs_df = with_conflicting_columns(documents(spark, contaminated + clean))
    actual = flag_contaminated(
        docs_df, with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    ).collect()
    assert Counter(
        (r.doc_id, r.contaminated, r.n_items, r.key) for r in actual
    ) == Counter(
        (row[0], rows is contaminated, 2 * (rows is contaminated), "mine")
        for rows in (contaminated, clean)
        for row in rows
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, generate_text(1, 20))])
    items_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert [
        row.contaminated for row in flag_contaminated(docs_df, items_df).collect()
    ] == [False]
    assert flag_contaminated(
        docs_df.limit(0), docs_df.withColumnRenamed("doc_id", "item_id")
    ).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample_data):
    def normalize_text(row: dict) -> str:
        return f" {' '.join(tokenize_words(row['text']))} "

    items = [normalize_text(row) for row in read_sample_rows(sample_data, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_data, "documents")
    }
    expected = {
        doc_id: (any(item in text for item in items),) for doc_id, text in texts.items()
    }
    flagged_df = jobs.benchmark_leaks(spark, sample_data)
    assert collect_by_id(flagged_df.select("doc_id", "contaminated")) == expected
