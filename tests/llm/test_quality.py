"""Test quality statistics against brute force, and robust distances on synthetic outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from logloom.llm import jobs
from logloom.llm.quality import evaluate_quality, compute_text_statistics
from logloom.llm.robust_covariance import chi_square_quantile, with_robust_distances
from logloom.sources.scratch import write_scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    )


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "a " * 5,
        "a " * 6,
        "a b c d e f a b c d e",
        "x\n \n \nx\r\nx\x1c#\nx",
    ],
)
def test_base_statistics(text):
    assert compute_text_statistics(text.encode())[:5] == reference_statistics(text)


def test_chi_square_quantile():
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.535, rel=0.01)


def test_robust_distances_resist_outlier_masking(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([50, 0], covariance, 3000)
    outliers = rng.multivariate_normal([90, -40], 100 * np.eye(2), 1200)
    rows = [("mixed", point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("alone", point) for point in outliers.tolist()] + [("mixed", None)]
    features_df, _ = write_scratch(
        spark.createDataFrame(rows, "`group` string, features array<double>")
    )
    result_rows = with_robust_distances(features_df, 2).collect()
    distances = {
        (row.group, *(row.features or ())): row.distance for row in result_rows
    }

    offsets = inliers - [50, 0]
    expected = np.sqrt(np.sum(offsets @ np.linalg.inv(covariance) * offsets, axis=1))
    np.testing.assert_allclose(
        [distances["mixed", x, y] for x, y in inliers], expected, rtol=0.1, atol=0.1
    )
    assert np.mean([distances["mixed", x, y] > 3.7 for x, y in outliers]) > 0.99
    assert np.mean([distances["alone", x, y] > 3.7 for x, y in outliers]) < 0.01
    assert distances[("mixed",)] is None


def test_quality_is_evaluated_per_group_and_handles_edge_cases(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", " | ")

    valid_rows = [(seed, generate_text(seed, 12 + 9 * seed)) for seed in range(55)]
    valid_rows += [
        (100 + seed, make_table_text(seed), "en", "tables") for seed in range(30)
    ]
    valid_rows += [
        (60, generate_text(0, 100_000)),
        *[(None, generate_text(1, 50), None, None)] * 2,
    ]
    outlier_rows = [
        (70, make_table_text(1)),
        (71, generate_text(2, 200).upper()),
        (72, " ".join(map(str, range(99)))),
    ]
    outlier_rows += [(73, generate_text(3, 200).upper(), "en", "a source of one")]
    failed_rows = [
        (80, None),
        (81, ""),
        (82, generate_text(1, 9)),
        (83, f"{generate_text(1, 20)} " * 2),
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(
            documents(spark, valid_rows + outlier_rows + failed_rows)
        )
    )

    cases = (
        (valid_rows, (False, True)),
        (outlier_rows, (False, False)),
        (failed_rows, (True, False)),
    )
    expected = Counter((row[0], *flags) for rows, flags in cases for row in rows)
    assert (
        Counter(map(tuple, result_df.select("doc_id", "base_failed", "kept").collect()))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_handles_input_without_valid_documents(spark, rows):
    result_df = evaluate_quality(documents(spark, rows))
    assert [row.kept for row in result_df.collect()] == [False] * len(rows)


def test_job_matches_brute_force(spark, sample_data):
    actual = collect_by_id(jobs.document_quality(spark, sample_data))
    for row in read_sample_rows(sample_data, "documents"):
        *statistics, base_failed, is_kept, _ = actual[row["doc_id"]]
        assert tuple(statistics) == reference_statistics(row["text"])
        assert base_failed == (
            statistics[0] < 10 or 100 * statistics[4] > 20 * statistics[0]
        )
        assert not (is_kept and (base_failed or statistics[2] > 0.1 * statistics[1]))
