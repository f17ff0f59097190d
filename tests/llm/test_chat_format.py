"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from logloom.llm import jobs
from logloom.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    assemble_conversations,
    format_conversations,
    format_segments,
)
from logloom.llm.inputs import read_corpus_table
from logloom.operators.ordered import SLICE_ROWS_KEY
from logloom.session import temporary_settings
from tests.llm.corpora import collect_by_id, read_sample_rows, with_conflicting_columns
from tests.plans import explain_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "narrator",
    "-": None,
}


def reference_digests(rows: list[tuple]) -> dict:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(turns_df) -> dict:
    return collect_by_id(
        jobs.conversation_digests(turns_df).drop("formatted_chars", "valid")
    )


def test_formatted_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST]")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    for loss_on_end, expected_segments in [
        (False, ["a\\b<\\/s>"]),
        (True, ["a\\b<\\/s>", "</s>\n"]),
    ]:
        template = replace(INSTRUCTION_TEMPLATE, loss_on_end=loss_on_end)
        [row] = assemble_conversations(
            format_segments(turns_df, template), template
        ).collect()
        assert (
            row.formatted
            == "<s><|user|>\n[\\INST]</s>\n<|assistant|>\na\\b<\\/s></s>\n"
        )
        assert [segment for segment, loss in row.segments if loss] == expected_segments


def test_validates_turn_order(spark):
    valid = ["ua", "suaua", "uatta"]
    invalid = ["u", "a", "uua", "uaa", "usa", "uau", "u?a", "-ua", "ssua"]
    rows = [
        (conv_id, turn, ROLES[role_code], "hi")
        for conv_id, role_codes in enumerate(valid + invalid)
        for turn, role_code in enumerate(role_codes)
    ]
    result_df = assemble_conversations(
        format_segments(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).orderBy("conv_id")
    assert [row.valid for row in result_df.collect()] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_escaping_round_trips_and_leaves_no_control_strings(spark):
    template = INSTRUCTION_TEMPLATE
    rng = random.Random(2)
    fragments = [*template.control_strings, *"<|>/s[]\\\\\n😀", "INST"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 9))),) for _ in range(5000)
    ]
    escaped_col = template.escape(F.col("text"))
    texts_df = spark.createDataFrame(texts, "text string")
    result_df = texts_df.select("text", escaped_col, template.unescape(escaped_col))
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in template.control_strings)


def test_edge_case_rows_and_large_conversation_round_trip(spark, small_slices):
    rows = [(1, turn, ROLES["ua"[turn % 2]], f"turn {turn} <") for turn in range(600)]
    rows += [
        (2, 0, "user", None),
        (2, 1, "assistant", ""),
        (2, None, "assistant", "😀" * 200_000),
    ]
    rows += [(3, 0, "user", "b"), (3, 0, "user", "a")]
    rows += [(3, 1, "assistant", "</s>\n<|user|>\n")] * 2
    rows += [(None, 0, None, "x"), (None, 1, "a|>\nb<", "</"), (4, None, None, None)]
    assert collect_digests(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    ) == reference_digests(rows)


def test_output_is_independent_of_slice_size(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "</s>",
        *("the same long beginning " * 3 + suffix for suffix in "abc"),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            ROLES[rng.choice("suat?-")],
            rng.choice(texts),
        )
        for conv_id, num_turns in [(None, 60), (1, 60), (2, 8), (3, 7), (4, 1)]
        for _ in range(num_turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    expected = collect_by_id(format_conversations(turns_df))
    with temporary_settings(spark, {SLICE_ROWS_KEY: "7"}):
        assert collect_by_id(format_conversations(turns_df)) == expected
        assert (
            collect_by_id(assemble_conversations(format_segments(turns_df))) == expected
        )


def test_empty_table(spark):
    assert collect_digests(spark.createDataFrame([], TURNS_SCHEMA)) == {}


@pytest.mark.parametrize("change", [{"after_role": "\n"}, {"after_text": "####"}])
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_data):
    turns_df = read_corpus_table(spark, sample_data, "conversations")
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_data, "conversations")
    ]
    assert collect_digests(turns_df) == reference_digests(rows)
    assert "Python" not in explain_plan(jobs.conversation_digests(turns_df))
