"""Tests for record framing, parsing and validation. All malformed inputs are synthetic."""

import json
import random
import re
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from logloom.ingest.framing import frame_records, read_records
from logloom.ingest.lines import localize_line_timestamps
from logloom.ingest.records import parse_records
from logloom.sources.paths import StoragePath
from tests.builders import line, lines_of, record, collect_sorted

EDGE_CASE_RECORD = record(
    Sql='x}{ "{" }{"Timestamp":1} größe', Probes=[{"Timestamp": 1}, {"Timestamp": 2}]
)
INDENTED_RECORD = json.dumps(json.loads(EDGE_CASE_RECORD), indent=2)
TRUNCATED_RECORD = record()[:40]
BOM = "\N{BYTE ORDER MARK}"


def collect_framed_records(spark, text):
    files_df = spark.createDataFrame(
        [("a.log", text)], "file_name string, file_text string"
    )
    return collect_sorted(frame_records(files_df), "record_no", "record_text")


@pytest.mark.parametrize("gap", ["", "\n", "\r\n", " \t\n\n  "])
def test_framing_ignores_whitespace_between_records(spark, gap):
    records = [EDGE_CASE_RECORD, INDENTED_RECORD, record(), record()]
    assert collect_framed_records(spark, BOM + gap + gap.join(records) + gap) == list(
        enumerate(records, 1)
    )


def test_framing_recovers_after_malformed_records(spark):
    records = [
        "# log opened",
        TRUNCATED_RECORD,
        EDGE_CASE_RECORD,
        f"{record()} junk {record()}",
        TRUNCATED_RECORD,
    ]
    assert collect_framed_records(spark, "\n".join(records)) == list(
        enumerate(records, 1)
    )


@pytest.mark.parametrize("range_bytes", [1, 23, 400, 9999])
def test_read_records_is_independent_of_byte_range_size(spark, tmp_path, range_bytes):
    choice = random.Random(range_bytes).choice
    tokens = [
        '{"Timestamp":1}',
        '{ "Timestamp"\n:',
        "{",
        "}",
        "\n",
        "\r\n ",
        "é",
        '"Timestamp":',
    ]
    texts = [
        "",
        "{",
        " \n",
        BOM,
        BOM + "{",
        "\n{",
        f"\n\n{record()}\n{{",
        f"  {{x}}{record()}",
    ]
    texts += ["".join(choice(tokens) for _ in range(30)) for _ in range(12)] + [
        INDENTED_RECORD * 2
    ]
    sizes, expected = {}, []
    for index, text in enumerate(texts):
        path = tmp_path / f"{index:02d} a+b%20[1].log"
        sizes[path.name] = path.write_bytes(text.encode())
        delimited = re.sub(
            r'(\n|\}\s*)(?=\{\s*"Timestamp"\s*:)', "\\1\0", text.removeprefix(BOM)
        )
        records = filter(None, map(str.strip, delimited.split("\0")))
        expected += [
            (path.name, *numbered_record) for numbered_record in enumerate(records, 1)
        ]

    result_df = read_records(
        spark, StoragePath(spark, str(tmp_path)), sizes, range_bytes=range_bytes
    )
    assert collect_sorted(result_df.drop("read_error")) == expected


@pytest.fixture
def refuse_spare_memory(spark, monkeypatch):
    """Fail any task whose peak Python memory exceeds its largest output batch by over 1 MiB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def run_with_memory_check(func, batches):
        # Trigger Arrow's lazy pandas import first so it is excluded from the measurement.
        pa.array([0])
        max_batch_bytes = 0
        arrow_bytes = [pa.total_allocated_bytes()]
        tracemalloc.start()
        try:
            for batch in func(batches):
                max_batch_bytes = max(max_batch_bytes, batch.nbytes)
                arrow_bytes.append(pa.total_allocated_bytes())
                yield batch
            peak_bytes = (
                tracemalloc.get_traced_memory()[1] + max(arrow_bytes) - arrow_bytes[0]
            )
        finally:
            tracemalloc.stop()
        if peak_bytes > max_batch_bytes + 2**20:
            raise ValueError(
                f"Python held {peak_bytes} bytes to give out {max_batch_bytes}"
            )

    def traced_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: run_with_memory_check(func, batches), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)


def round_trip_records(spark, directory, text, **options):
    sizes = {"a.log": (directory / "a.log").write_bytes(text.encode())}
    records_df = read_records(
        spark, StoragePath(spark, str(directory)), sizes, **options
    )
    return collect_sorted(records_df, "record_no", "record_text")


@pytest.mark.parametrize("line_mode", [False, True])
def test_long_boundary_scan_uses_bounded_memory(
    spark, tmp_path, refuse_spare_memory, line_mode
):
    records = ["x" * 2**22, record()]
    actual = round_trip_records(
        spark, tmp_path, "\n".join(records), line_mode=line_mode, range_bytes=2**20
    )
    assert actual == list(enumerate(records, 1))


@pytest.mark.parametrize("range_bytes", [9999, 2**16, 100_000])
def test_heavily_padded_records_are_read_exactly_once(spark, tmp_path, range_bytes):
    records, text = [], ""
    for width in (2**16 - 20, 0, 2**16, 2**17, 3, 2**18, 2**15, 0):
        records += [record().replace("{", "{" + " " * width, 1), record()]
        text += (" " * width).join(records[-2:])
    assert round_trip_records(spark, tmp_path, text, range_bytes=range_bytes) == list(
        enumerate(records, 1)
    )


@pytest.mark.parametrize("mark", ["", BOM])
def test_large_byte_range_is_buffered_only_once(
    spark, tmp_path, refuse_spare_memory, mark
):
    num_files = 8 * spark.sparkContext.defaultParallelism
    texts = {f"{index}.log": record(Number=index) for index in range(num_files)}
    texts["large.log"] = record(Sql="x" * 2**22)
    sizes = {
        name: (tmp_path / name).write_bytes((mark + texts[name]).encode())
        for name in texts
    }
    result_df = read_records(spark, StoragePath(spark, str(tmp_path)), sizes)
    assert collect_sorted(result_df, "file_name", "record_text") == sorted(
        texts.items()
    )


def collect_parsed_records(spark, texts, *columns):
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, record_text string"
    )
    return [
        row[1:] for row in collect_sorted(parse_records(records_df), "number", *columns)
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    outcomes = {
        None: ("rejected", "malformed"),
        TRUNCATED_RECORD: ("rejected", "malformed"),
        f"{record()},{record()}": ("rejected", "malformed"),
        '{"Timestamp": "soon", "properties": {}}': ("rejected", "no_properties"),
        '{"Properties": null}': ("rejected", "no_properties"),
        '{"Properties": "{}"}': ("rejected", "properties_not_object"),
        '{"Properties": {}}': ("rejected", "bad_timestamp"),
        record("Refreshed ServerState", "2024-11-31T00:00:00"): (
            "rejected",
            "bad_timestamp",
        ),
        record(time="2024-11-01T10:00:00+99:99"): ("rejected", "bad_timestamp"),
        record("Refreshed ServerState"): ("ignored", None),
        record("refreshed serverstate"): ("loaded", None),
        record(None): ("loaded", None),
    }
    assert collect_parsed_records(spark, outcomes, "fate", "reason") == list(
        outcomes.values()
    )


def test_parse_records_extracts_entry_columns(spark):
    timestamp = "2024-03-10T02:00:00.1234569-00:30"
    text = record(
        "{Only}", timestamp, User=" ann ", SessionId=" \xa0", ActionId=7, requestid="r"
    )
    columns = (
        "logged_at message_template user_name session_id action_id request_id".split()
    )
    assert collect_parsed_records(spark, [text], *columns) == [
        (datetime(2024, 3, 10, 2, 30, 0, 123456), "{Only}", " ann ", None, "7", None)
    ]


def test_properties_json_preserves_numeric_literals(spark):
    properties = '{"a":1.50,"b":[1e400,-0,0.12345678901234567890123],"c":"2.50"}'
    text = f'{{"Timestamp":"2024-11-01T10:00:00","Properties":{properties},"Renderings":"x"}}'
    assert collect_parsed_records(
        spark, [text], "properties_json", "renderings_json"
    ) == [(properties, '"x"')]


def test_local_timestamps_respect_daylight_saving(spark):
    times = ["2024-11-03T06:30:00Z", "2024-11-03T13:00:00+05:30", "2024-11-03T06:30:00"]
    lines_df = lines_of(
        spark, *(line(n, record(time=time)) for n, time in enumerate(times))
    )
    result_df = localize_line_timestamps(lines_df, "America/Chicago")
    assert collect_sorted(result_df, "line_id", "offset_minutes", "local_at") == [
        (0, 0, datetime(2024, 11, 3, 1, 30)),
        (1, 330, datetime(2024, 11, 3, 1, 30)),
        (2, None, datetime(2024, 11, 3, 6, 30)),
    ]
