"""Test token counts and SentencePiece IDs against the reference libraries run on full texts."""

import hashlib
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import jobs, piece_encoding
from logloom.llm.inputs import BYTE_BPE_FILE, SENTENCEPIECE_MODEL_FILE, read_tokenizer
from logloom.llm.token_counts import CountingVocabulary, TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plans import explain_plan

FRAGMENTS = [
    *"a Z é 7 ! ' 's 'll 'T ▁ 😀 � <s> </s> <|endoftext|> the".split(),
    *" \n\r\t\x1c\x85",
]


@pytest.fixture(scope="module")
def vocabulary() -> CountingVocabulary:
    return CountingVocabulary.prove(read_tokenizer(BYTE_BPE_FILE).decode())


@pytest.fixture(scope="module")
def library_count(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(7)
    fragments = [*FRAGMENTS, *" " * 8]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 150_000),
        "x" * 20_000,
        f"a{' ' * 500}b",
    ]
    return [*enumerate(texts), (None, "twice"), (None, "twice")]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12))
def test_token_count_matches_library_for_arbitrary_text(
    counter, library_count, fragments
):
    assert counter.count("".join(fragments)) == library_count("".join(fragments))


def test_token_count_matches_library_for_recent_unicode_characters(
    counter, library_count
):
    for code_point in [
        0x088F,
        0x1C89,
        0xA7CE,
        0x10940,
        0x10D40,
        0x11DE0,
        0x2EBF0,
        0x323B0,
    ]:
        text = f"{chr(code_point)}'s a{chr(code_point)}'ll 1{chr(code_point)}'t"
        assert counter.count(text) == library_count(text)


def test_entry_unreachable_by_merges_is_not_counted_as_one_token(vocabulary):
    config = json.loads(vocabulary.definition)
    config["model"]["merges"].remove(["Ġt", "he"])
    modified_vocabulary = CountingVocabulary.prove(json.dumps(config))
    assert " the" in vocabulary.whole_tokens - modified_vocabulary.whole_tokens
    assert TokenCounter(modified_vocabulary).count(" the") == 2


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        CountingVocabulary.prove(read_tokenizer("word_bpe_49k.json").decode())
    # Modify the model so that one piece spans a word-boundary marker.
    cross_boundary_model = read_tokenizer(SENTENCEPIECE_MODEL_FILE).replace(
        "▁because".encode(), "be▁cause".encode()
    )
    with pytest.raises(ValueError, match="cross"):
        piece_encoding.Chunker(cross_boundary_model)


def test_token_counts_for_edge_case_rows(spark, vocabulary, library_count):
    result_rows = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), vocabulary
    ).collect()
    assert [row.n_tokens for row in result_rows] == [
        library_count(text) for _, text in make_edge_case_rows()
    ]


@pytest.mark.parametrize("max_chunks", [0, 200, 100_000])
def test_edge_case_token_ids_are_independent_of_chunk_table_size(spark, max_chunks):
    model = read_tokenizer(SENTENCEPIECE_MODEL_FILE)
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    chunk_table = piece_encoding.build_chunk_table(docs, model, max_chunks)
    assert bool(max_chunks) <= chunk_table.num_rows <= max_chunks

    result_df = piece_encoding.decode(
        piece_encoding.encode(docs, model, chunk_table), model
    )
    processor = SentencePieceProcessor(model_proto=model)
    expected = [processor.encode(text or "") for _, text in make_edge_case_rows()]
    result_rows = result_df.collect()
    assert [row.ids for row in result_rows] == expected
    assert [row.decoded for row in result_rows] == [
        processor.decode(ids) for ids in expected
    ]
    assert "Exchange" not in explain_plan(result_df)


def test_empty_tables_and_null_ids(spark, vocabulary):
    model = read_tokenizer(SENTENCEPIECE_MODEL_FILE)
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, vocabulary).collect() == []
    assert piece_encoding.encode(empty_df, model).collect() == []
    null_ids_df = spark.createDataFrame([(None,)], "ids array<int>")
    assert piece_encoding.decode(null_ids_df, model).first().decoded == ""


def test_jobs_match_reference_libraries(spark, sample_data, library_count):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(
        model_proto=read_tokenizer(SENTENCEPIECE_MODEL_FILE)
    )
    expected_counts, expected_pieces = {}, {}
    for row in read_sample_rows(sample_data, "documents"):
        n_tokens = library_count(row["text"])
        ids = processor.encode(row["text"])
        expected_counts[row["doc_id"]] = (
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 512,
        )
        joined_ids = ",".join(map(str, ids))
        expected_pieces[row["doc_id"]] = (
            len(ids),
            sha256_hex(joined_ids),
            sha256_hex(processor.decode(ids)),
        )
    assert collect_by_id(jobs.token_counts(spark, sample_data)) == expected_counts
    assert collect_by_id(jobs.piece_round_trip(spark, sample_data)) == expected_pieces
