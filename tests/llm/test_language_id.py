"""Tests for language identification, evaluated by accuracy on held-out texts."""

import zlib

import numpy as np
import pytest

from logloom.llm import jobs
from logloom.llm.language_id import (
    OTHER_LANGUAGES,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LANGUAGES = ("de", "en", "es", "fr")
TRAINING_ROWS = [
    (seed, generate_text(seed, 40, lang), lang)
    for seed in range(60)
    for lang in LANGUAGES
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, generate_text(0, 40), None),
    ]
    greek_rows = [(seed, f"αλφα βητα γαμμα {'δ' * seed}", "el") for seed in range(9)]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + invalid_rows + greek_rows)
        )
    )


def test_fits_classifiers_between_and_within_language_families(model):
    germanic = ("de", "en")
    romance = ("es", "fr")
    greek = ("el",)
    one_vs_rest = {(family, OTHER_LANGUAGES) for family in (germanic, romance, greek)}
    assert set(model.machines) == one_vs_rest | {(("de",), ("en",)), (("es",), ("fr",))}


def test_classifies_short_unseen_texts(model):
    cases = [
        (generate_text(seed, 6, lang), lang)
        for seed in range(100, 150)
        for lang in LANGUAGES
    ]
    assert np.mean([model.predict(text)[0] == lang for text, lang in cases]) >= 0.98
    assert model.predict("γαμμα")[0] == "el"


def test_edge_case_rows(spark, model):
    mostly_french = f"{generate_text(1, 2000, 'de')} {generate_text(2, 100_000, 'fr')}"
    cases = {None: "und", "": "und", "12 + 3 😀": "und", mostly_french: "fr"}
    cases[generate_text(3, 20, "es").upper()] = "es"
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text, "de", None) for text in cases] * 2)
    )
    actual = identify_language(docs_df, model).collect()
    assert [row.lang_pred for row in actual] == [*cases.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )


def test_predict_returns_first_label_on_tie(model):
    zero_weight_model = LanguageModel(
        model.families, {class_pair: 0 * w for class_pair, w in model.machines.items()}
    )
    assert zero_weight_model.predict("word") == ("de", 0.25)


def test_single_language_and_empty_training_sets(spark):
    empty_df = documents(spark, [])
    assert fit_language_model(documents(spark, [(1, "mot", "fr")])).predict("word") == (
        "fr",
        1.0,
    )
    assert fit_language_model(empty_df).predict("word") == ("und", 0.0)
    assert identify_language(empty_df, fit_language_model(empty_df)).collect() == []


def test_training_ignores_row_order_and_duplicates(spark):
    baseline, reordered = (
        fit_language_model(documents(spark, rows), texts_per_language=10)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:4] * 50)
    )
    assert all(
        np.array_equal(w, reordered.machines[class_pair])
        for class_pair, w in baseline.machines.items()
    )


def test_job_is_accurate_on_held_out_split(spark, sample_data):
    predictions = collect_by_id(jobs.document_languages(spark, sample_data))
    is_correct = []
    for row in read_sample_rows(sample_data, "documents"):
        held_out, predicted, _ = predictions[row["doc_id"]]
        assert held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        is_correct += [predicted == row["lang"]] * held_out
    assert np.mean(is_correct) >= 0.98
