"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from logloom.llm.inputs import SENTENCEPIECE_MODEL_FILE, read_tokenizer
from logloom.sources.scratch import write_scratch
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_TEXT = generate_text(900, 30)


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed, lang in enumerate(["en", "fr"] * 15)
    ]
    clean_rows += [
        (30, generate_text(30, 50_000), "en", None),
        (None, generate_text(31, 80, "fr"), None),
    ]
    first_text = clean_rows[0][1]
    unique_text = generate_text(32, 200)
    dirty_rows = [
        (40, None),
        (41, ""),
        (42, "1234 !"),
        clean_rows[1],
        (50, first_text.upper()),
    ]
    dirty_rows += [
        (60, f"{unique_text}Q{first_text}"),
        (61, first_text[:200]),
        (70, f"{generate_text(33, 80)} {BENCHMARK_TEXT}"),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + dirty_rows))
    input_dtypes = docs.dtypes
    data_dir = write_benchmark(spark, tmp_path)

    remaining_ids = [row[0] for row in clean_rows + dirty_rows]
    dropped_ids_by_stage = [[40, 41, 42], [1, 50], [61], [70], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        docs, _ = write_scratch(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert Counter(row.doc_id for row in docs.collect()) == Counter(
            remaining_ids
        ), name

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer(SENTENCEPIECE_MODEL_FILE)
    )
    assert (rows_by_id[60].text, rows_by_id[60].n_chars) == (
        f"{unique_text}Q",
        len(unique_text) + 1,
    )
    assert (rows_by_id[0].text, rows_by_id[None].lang, rows_by_id[0].score) == (
        first_text,
        "fr",
        "mine",
    )
    assert all(
        row.round_trip and row.ids == processor.encode(row.text)
        for row in rows_by_id.values()
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).collect() == []


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    started_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    docs = documents(spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(6)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    args = ["--data", str(tmp_path), "--output", str(tmp_path / "corpus")]
    stages = [
        make_filter_stage("first", "doc_id > 0"),
        make_filter_stage("second", "isnull(assert_true(doc_id < 5))"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(args)

    stages[1] = make_filter_stage("second", "doc_id < 3")
    corpus_pipeline.main(args)
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == [
        "first: 5 documents",
        "second: 2 documents",
    ]
