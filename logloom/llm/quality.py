"""Document quality filtering with two heuristic rules and outlier detection per language and source.

Distributions differ between groups, so there are no fixed thresholds for word length, symbols or
capitals. Each document's statistics form a feature vector, which is scored against a robust
estimate of its group's mean and covariance.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    broadcast_if,
    sanitize_text,
)
from logloom.llm.robust_covariance import chi_square_quantile, with_robust_distances
from logloom.sources.scratch import write_scratch

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode().translate(None, _SYMBOLS)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 5

# (numerator, denominator, deviation of the transformed ratio that is tolerated in any group)
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_punctuation", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.12),
    ("n_repeat_words", "n_words", 0.12),
    ("n_lines", "n_words", 0.08),
)
_LOG_WORD_LENGTH_DEVIATION = 0.08

# Word count at which sampling noise doubles the variance of the statistics.
_NOISY_WORDS = 20

_MAX_BROADCAST_GROUPS = 1_000_000


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTIC_COLUMNS`` values for a UTF-8 text.

    Words are split on ASCII whitespace, and word_chars counts their code points. Blank lines are
    ignored, and a line is a duplicate if it equals an earlier one. n_repeat_words counts the words
    covered by 5-grams that occur more than once. Capitals, digits and punctuation are ASCII only.
    """

    def count_bytes(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes(string.digits.encode()),
        count_bytes(_PUNCTUATION),
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    confidence: float = 0.999,
    min_group_docs: int = 30,
) -> DataFrame:
    """Return (doc_id, lang, source, ``STATISTIC_COLUMNS``, base_failed, distance, kept) per row.

    A document fails the base rules if it has too few words or too many repeated words. The others
    get a robust ``distance`` within their (lang, source) group, scaled down for short texts, and
    are ``kept`` unless its square exceeds the chi-square quantile at ``confidence``. Groups with
    fewer than ``min_group_docs`` such documents are scored against their whole language instead.

    Texts are never truncated, and a null text has no words. A null lang or source is a regular
    grouping value. The only document in a language is never an outlier. Duplicate rows are each
    counted, and identical statistics within a group get the same result. Other columns are
    ignored, and empty input produces empty output.
    """

    def compute_batch_statistics(batches: Iterator[pa.Array]) -> Batches:
        for texts in batches:
            stats = [compute_text_statistics(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_struct_array(pa.array(stats, pa.struct(schema)))

    schema = pa.schema(dict.fromkeys(STATISTIC_COLUMNS, pa.int64()))
    docs = docs.select("doc_id", "lang", "source", "text")
    doc_stats = with_computed_columns(
        docs, sanitize_text().cast("binary"), compute_batch_statistics, schema
    ).drop("text")
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    features = _build_features()
    vectors = {
        "base_failed": base_failed,
        "features": F.when(~base_failed, F.array(*features)),
    }
    vectors, _ = write_scratch(doc_stats.withColumns(vectors))
    scored = with_robust_distances(
        _assign_reference_groups(vectors, min_group_docs), len(features)
    )

    distance = F.col("distance") * F.sqrt(n_words / (n_words + _NOISY_WORDS))
    cutoff = math.sqrt(chi_square_quantile(confidence, len(features)))
    result_columns = {
        "distance": distance,
        "kept": F.coalesce(distance <= cutoff, F.lit(False)),
    }
    return (
        scored.filter("is_own")
        .withColumns(result_columns)
        .drop("group", "is_own", "features")
    )


def _assign_reference_groups(vectors: DataFrame, min_group_docs: int) -> DataFrame:
    """Assign each row the ``group`` it is scored against, flagged with ``is_own``.

    Small sources fall back to their language group. Rows from that language's other sources are
    also copied into the group, so that it is estimated from the whole language.
    """
    source_key = F.to_json(F.struct("lang", "source", F.lit(1)))
    language_key = F.to_json(F.struct("lang"))
    keyed = vectors.withColumns(
        {"own": F.xxhash64(source_key), "language": F.xxhash64(language_key)}
    )
    group_sizes = keyed.groupBy("language", "own").agg(
        F.count("features").alias("size")
    )
    small_groups, metrics = write_scratch(
        group_sizes.filter(F.col("size").between(1, min_group_docs - 1))
    )
    for join_key, flag in (("own", "is_small"), ("language", "is_needed")):
        flags = small_groups.select(join_key, F.lit(True).alias(flag)).distinct()
        keyed = keyed.join(
            broadcast_if(metrics["rows"] <= _MAX_BROADCAST_GROUPS, flags),
            join_key,
            "left",
        )
    groups_sql = """
        CASE WHEN is_small THEN array(language)
             WHEN is_needed THEN array(own, language) ELSE array(own) END"""
    grouped = keyed.select(
        *vectors.columns, F.posexplode(F.expr(groups_sql)).alias("is_own", "group")
    )
    return write_scratch(grouped.withColumn("is_own", F.col("is_own") == 0))[0]


def _build_features() -> list[Column]:
    """Build feature columns with variance-stabilizing log and arcsine square root transforms."""
    log_word_length = (
        F.log(F.col("word_chars") / F.col("n_words")) / _LOG_WORD_LENGTH_DEVIATION
    )
    ratios = (
        F.asin(F.sqrt(F.col(numerator) / F.col(denominator))) / scale
        for numerator, denominator, scale in _RATIO_FEATURES
    )
    return [log_word_length, *ratios]


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(words, offset, None) for offset in range(_REPEAT_NGRAM_SIZE))
        )

    counts = Counter(iter_ngrams())
    if len(counts) > len(words) - _REPEAT_NGRAM_SIZE:
        return 0
    covered_words = covered_end = 0
    for start, ngram in enumerate(iter_ngrams()):
        if counts[ngram] > 1:
            covered_words += start + _REPEAT_NGRAM_SIZE - max(start, covered_end)
            covered_end = start + _REPEAT_NGRAM_SIZE
    return covered_words
