"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), and its output is written to Parquet before the next stage
reads it, so losing an executor recomputes at most part of one stage. Every stage except the last
returns the same columns as docs.

All stages treat null text as empty, process text of any length without truncation, pass extra
columns through regardless of their names, and return empty output for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import sql_identifier
from logloom.llm import language_id, piece_encoding
from logloom.llm.decontamination import flag_contaminated
from logloom.llm.frames import sanitize_text
from logloom.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    read_tokenizer,
)
from logloom.llm.near_dedup import drop_near_duplicates
from logloom.llm.substring_dedup import remove_repeated_passages
from logloom.session import build_session
from logloom.sources.results import ResultTable
from logloom.sources.scratch import write_scratch

# A text with tied predictions for both language family and language scores 0.25.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in missing ``lang`` labels.

    The model is trained on the labelled documents. If there are none, only documents with no
    letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language_id.fit_language_model(docs)
    if not model.families:
        return docs.filter(language_id.has_letter())
    predictions = language_id.identify_language(
        _prefix_passthrough_columns(docs), model
    )
    confident_docs = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        confident_docs, docs, lang=F.coalesce("given_lang", "lang_pred")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest doc_id (nulls last) per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a smaller doc_id.

    Documents reduced to blank text are dropped, and ``n_chars`` is updated to match the new text.
    Rows with nothing removed, such as those with a null id, are unchanged.
    """
    deduplicated = remove_repeated_passages(
        _prefix_passthrough_columns(docs), min_bytes=50
    )
    is_modified = F.size("removed_spans") > 0
    return _restore_columns(
        deduplicated.filter(~is_modified | F.col("kept_text").rlike(r"\S")),
        docs,
        text=F.when(is_modified, F.col("kept_text")).otherwise(F.col("text")),
        n_chars=F.when(is_modified, F.length("kept_text")).otherwise(
            F.col("given_n_chars")
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, whose text contains a benchmark item from ``sf_dir``."""
    flagged = flag_contaminated(
        _prefix_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged.filter("NOT contaminated"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode back to the text. Existing columns with these names
    are overwritten. No rows are dropped.
    """
    model = read_tokenizer(SENTENCEPIECE_MODEL_FILE)
    tokenized = piece_encoding.encode(
        _prefix_passthrough_columns(docs), model, round_trip=True
    )
    return _restore_columns(
        tokenized,
        docs,
        ids=F.col("ids"),
        n_tokens=F.size("ids").cast("long"),
        round_trip=F.col("decoded") == sanitize_text(),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to the shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = write_scratch(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage as a ``ResultTable`` named after it under ``output``.

    Completed stages are not recomputed, so an interrupted build resumes where it stopped. Different
    input therefore requires a different ``output``. Returns the results keyed by stage name.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = ResultTable(spark, f"{output}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
        results[name] = docs
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="where stages are kept, and resumed from"
    )
    args = parser.parse_args(argv)
    for name, docs in build(build_session(), args.data, args.output).items():
        print(f"{name}: {docs.count()} documents")


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix all columns except doc_id and text to avoid name collisions with operator columns."""
    return docs.toDF(*map(_prefixed_name, docs.columns))


def _restore_columns(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Select the original ``docs`` columns from ``rows``; ``overrides`` replace or add columns."""
    columns = {
        name.lower(): F.col(sql_identifier(_prefixed_name(name))).alias(name)
        for name in docs.columns
    }
    columns |= {name: column.alias(name) for name, column in overrides.items()}
    return rows.select(*columns.values())


def _prefixed_name(name: str) -> str:
    return name if name.lower() in ("doc_id", "text") else f"given_{name}"


if __name__ == "__main__":
    main()
