"""Test typed field extraction from JSON. The malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest

from logloom.functions.json import (
    Each,
    Flag,
    Int,
    IsObject,
    Json,
    JsonType,
    Members,
    Size,
    Text,
    Time,
    Uuid,
    with_json_fields,
)


def read(spark, texts, **fields):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    table = (
        with_json_fields(df, "text", fields)
        .toArrow()
        .sort_by("number")
        .select(list(fields))
    )
    return table.to_pylist() if len(fields) > 1 else table[0].to_pylist()


def test_accepts_only_a_single_valid_json_object(spark):
    valid = ['{"a": 1}', ' \r\n{\n "a": "}"\n}\t', "{}", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[{}]",
        "1",
        '"{}"',
        '{"a": 1',
        "{} {}",
        "{},{}",
        "{} junk",
        "{}]",
    ]
    invalid += [
        "{},1] junk",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
    ]
    actual = read(spark, valid + invalid, readable=IsObject())
    assert actual == [True] * len(valid) + [False] * len(invalid)


UUID = "ABCDEF00-0000-0000-0000-00000000000A"

PARSE_CASES = {
    Text: {
        json.dumps("a\\b é\n"): "a\\b é\n",
        '""': "",
        r'"{\"a\": 1}"': '{"a": 1}',
        "true": "true",
        "12": "12",
        "1.50": "1.50",
        "1.5": "1.5",
        "46.0": "46.0",
        "-0.0": "-0.0",
        "-0": "-0",
        "0": "0",
        '"\ufdd012"': "\ufdd012",
        "0.00000001": "0.00000001",
        "15e-1": "15e-1",
        "-1E+3": "-1E+3",
        "9" * 50: "9" * 50,
        "null": None,
        "{}": None,
        "[1]": None,
    },
    Int: {
        "12": 12,
        '"-012"': -12,
        "2147483647": 2147483647,
        "2147483648": None,
        "12.0": None,
        "1e1": None,
        '"+1"': None,
        '" 1"': None,
        r'"1\n"': None,
        "true": None,
    },
    Flag: {
        "true": True,
        "1": True,
        '"false"': False,
        '"0"': False,
        '"True"': None,
        "1.0": None,
    },
    Uuid: {
        f'"{UUID}"': UUID.lower(),
        f'"{UUID}0"': None,
        rf'"{UUID}\n"': None,
        '""': None,
    },
    Time: {
        '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
        '"2024-01-01T00:00:00.1234569+05:30"': datetime(2024, 1, 1, 0, 0, 0, 123456),
        '"2024-01-01T00:00:00.12345678"': None,
        '"2024-02-30T00:00:00Z"': None,
        '"2024-01-01T24:00:00"': None,
        '"2024-01-01 00:00:00"': None,
    },
    Size: {"[1, null, {}]": 3, '{"a": null}': 1, "[]": 0, '"[1]"': None, "null": None},
    JsonType: {
        "1": "number",
        "1.5": "number",
        '"1"': "string",
        "null": "null",
        "[]": "array",
    },
}


@pytest.mark.parametrize("field", PARSE_CASES)
def test_parses_typed_fields(spark, field):
    texts = [f'{{"a": [{{"b": {value}}}]}}' for value in PARSE_CASES[field]]
    missing = ['{"A": [{"b": 1}]}', '{"a": {"b": 1}}', '{"a": [{"b": 1}]']
    actual = read(spark, texts + missing, value=field("a[0].b"))
    assert actual == [*PARSE_CASES[field].values(), None, None, None]


def test_paths_may_overlap_or_differ_only_in_case(spark):
    fields = {
        "upper": Text("a.User"),
        "lower": Text("a.user"),
        "whole": Size("b"),
        "by_key": Int("b.n"),
        "by_position": Int("b[1]"),
        "is_object": IsObject("b"),
    }
    texts = ['{"a": {"User": "X", "user": "y"}, "b": {"n": 5}}', '{"b": [6, 7]}']
    assert [list(row.values()) for row in read(spark, texts, **fields)] == [
        ["X", "y", 1, 5, None, True],
        [None, None, 2, None, 7, False],
    ]


def test_rejects_invalid_json_path():
    with pytest.raises(ValueError, match="not a JSON path"):
        Text("a[first]")


def test_single_object_is_wrapped_in_array(spark):
    values = ['[{"n": 1}, null, 5, {"n": 2.50}]', '{"n": 3}', "{}", "[]", '"x"', "null"]
    actual = read(
        spark, [f'{{"a": {value}}}' for value in values], parts=Each("a", n=Text("n"))
    )
    assert [[element["n"] for element in elements] for elements in actual] == [
        ["1", None, None, "2.50"],
        ["3"],
        [None],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("beside", [{"ok": IsObject()}, {"size": Size("a")}])
def test_single_objects_are_wrapped_at_every_nesting_level(spark, beside):
    texts = [
        '{"a": [{"b": [{"n": 1}, {"n": 2}]}]}',
        '{"a": [{"b": {"n": 3.0}}, {"b": 4}]}',
    ]
    texts += ['{"a": {"b": {"n": 5}}}', "{}"]
    actual = read(spark, texts, outer=Each("a", inner=Each("b", n=Text("n"))), **beside)
    numbers = [
        [[child["n"] for child in parent["inner"]] for parent in row["outer"]]
        for row in actual
    ]
    assert numbers == [[["1", "2"]], [["3.0"], []], [["5"]], []]


def test_preserving_number_format_does_not_affect_other_fields(spark):
    [row] = read(
        spark,
        [r'{"a": 1.0, "b": 7, "c": "x 1.0 \" 2", "d": [1, 2]}'],
        members=Members(kind=JsonType(), text=Text()),
        whole=Int("b"),
        listed=Json("d"),
    )
    assert {key: tuple(value.values()) for key, value in row["members"]} == {
        "a": ("number", "1.0"),
        "b": ("number", "7"),
        "c": ("string", 'x 1.0 " 2'),
        "d": ("array", None),
    }
    assert (row["whole"], json.loads(row["listed"])) == (7, [1, 2])
