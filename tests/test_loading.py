"""Tests for ingesting log folders and lines into the usage table. Corrupt records are synthetic."""

import json
import time
import uuid
from dataclasses import replace
from datetime import date, datetime

import pytest

from logloom.ingest import (
    FolderLoad,
    LoadOptions,
    UsageTable,
    load_folder,
    load_lines,
    merge_lines,
    recover_records,
    watch_folder,
)
from logloom.ingest.framing import read_records
from logloom.ingest.jobs import merge_lines_into_usage_log
from logloom.ingest.lines import LineLoadReport
from logloom.ingest.recovery import RecoveryReport
from logloom.ingest.usage_table import MissingTableError
from logloom.schema import USAGE_LOG, SchemaError, to_ddl
from logloom.session import temporary_settings
from logloom.sources import folders
from tests.builders import (
    START,
    make_entry,
    line,
    lines_of,
    log_of,
    record,
    collect_sorted,
)
from tests.plans import stages_run

TODAY = date(2024, 11, 10)
TEXT = "\n".join(
    [record(User="ann"), record()[:30], record("Refreshed ServerState"), record(None)]
)


@pytest.fixture
def table(spark, tmp_path):
    return UsageTable(spark, f"usage_{uuid.uuid4().hex}").create(
        str(tmp_path / "tables")
    )


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "log files")


@pytest.fixture
def options(source, table):
    return LoadOptions(str(source), table.name, today=TODAY)


def write_files(folder, *names, text=TEXT):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_text(text)
    return folder


def files_in(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_file())


def get_loaded_file_names(table):
    return collect_sorted(table.open().entries(), "file_name")


def test_load_ingests_completed_files_once(spark, source, table, options):
    skipped_files = ["20241110.log", "b.LOG", "c.log.tmp", "old.log"]
    write_files(source, "a.log", *skipped_files)
    write_files(source, "empty.log", text="")
    write_files(source / "archive", "old.log")

    report = load_folder(spark, options)
    assert (report.files_read, report.entries_copied) == (2, 2)
    assert load_folder(spark, options).files_read == 0

    assert collect_sorted(table.entries(), "record_no", "user_name") == [
        (1, "ann"),
        (4, None),
    ]
    assert collect_sorted(table.quarantined(), "record_no", "reason") == [
        (2, "malformed")
    ]
    counts = collect_sorted(
        table.loaded_files(), "file_name", "records", "rejected", "ignored", "loaded"
    )
    assert counts == [("a.log", 4, 1, 1, 2), ("empty.log", 0, 0, 0, 0)]
    assert files_in(source) == skipped_files
    assert files_in(source / "archive") == ["a.log", "empty.log", "old.log"]


def test_invalid_options_fail_without_side_effects(spark, source, options):
    write_files(source, "a.log")
    spark.range(1).createOrReplaceTempView("other_shape")
    error_cases = {
        FileNotFoundError: {"source": str(source / "missing")},
        MissingTableError: {"table": "missing"},
        SchemaError: {"table": "other_shape"},
        ValueError: {"archive": str(source)},
    }
    for error, overrides in error_cases.items():
        with pytest.raises(error):
            load_folder(spark, replace(options, **overrides))
    assert [path.name for path in source.iterdir()] == ["a.log"]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(UsageTable, "quarantine"), (UsageTable, "note_loaded"), (FolderLoad, "archive")],
)
def test_interrupted_load_resumes(
    spark, source, table, options, monkeypatch, owner, step
):
    def interrupt(*args):
        raise InterruptedError

    write_files(source, "a.log", "b.log")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        load_folder(spark, replace(options, files_per_batch=1))
    assert files_in(source) == ["a.log", "b.log"]

    assert load_folder(spark, options).entries_copied == 2
    assert load_folder(spark, options).files_read == 0
    assert get_loaded_file_names(table) == ["a.log", "a.log", "b.log", "b.log"]
    assert collect_sorted(table.quarantined(), "file_name") == ["a.log", "b.log"]
    assert collect_sorted(table.loaded_files(), "file_name") == files_in(
        source / "archive"
    )
    assert files_in(source) == []


def test_growing_file_is_loaded_incrementally(spark, source, table, options):
    options = replace(
        options, ignore_current=False, no_archive=True, ignored_templates="x,Hello"
    )
    full_text = TEXT + record("Later") + record("Last")
    load_counts = []
    for text in (full_text[:-100], full_text[:-100], full_text):
        write_files(source, "20241110.log", text=text)
        report = load_folder(spark, options)
        load_counts.append((report.files_read, report.entries_copied))
    assert load_counts == [(1, 2), (0, 0), (1, 2)]
    templates = collect_sorted(table.entries(), "message_template")
    assert templates == [None, "Last", "Later", "Refreshed ServerState"]
    assert [path.name for path in source.iterdir()] == ["20241110.log"]


def test_specific_file_bypasses_file_filters(spark, source, table, options, caplog):
    write_files(source, "20241110.txt", "a.log")
    write_files(source / "archive", "20241110.txt", text="earlier")
    load_folder(spark, replace(options, specific_file="missing.log"))
    assert "missing.log is not in" in caplog.text

    load_folder(spark, replace(options, specific_file="20241110.txt", range_bytes=10))
    assert get_loaded_file_names(table) == ["20241110.txt"] * 2
    assert files_in(source) == ["a.log"]
    assert (source / "archive/20241110.txt").read_text() == "earlier"
    assert (source / "archive/20241110.txt.1").read_text() == TEXT


@pytest.mark.parametrize(
    ("option", "fetched"), [("copy_all", "ab"), ("copy_latest", "b")]
)
def test_new_remote_files_are_fetched(
    spark, tmp_path, source, table, options, option, fetched
):
    names = ["a.log", "b.log", "c.log", "d.log", "e-20241110.log", "f.txt"]
    remote = write_files(tmp_path / "remote", *names)
    write_files(source, "c.log", text=record())
    write_files(source / "archive", "d.log")

    load_folder(spark, replace(options, **{option: str(remote)}))
    expected = [(f"{name}.log", "remote", 2) for name in fetched] + [
        ("c.log", "source", 1)
    ]
    assert (
        collect_sorted(table.loaded_files(), "file_name", "origin", "loaded")
        == expected
    )
    assert files_in(source / "archive") == [f"{name}.log" for name in f"{fetched}cd"]
    assert (files_in(remote), files_in(source)) == (names, [])


def test_missing_remote_file_is_reported(
    spark, tmp_path, source, table, options, monkeypatch, caplog
):
    remote = write_files(tmp_path / "remote", "a.log")
    missing_df = spark.createDataFrame([("gone.log", 5)], folders.LISTING_SCHEMA)
    copy_files = folders.copy_files
    monkeypatch.setattr(
        folders, "copy_files", lambda df, *args: copy_files(df.union(missing_df), *args)
    )

    report = load_folder(spark, replace(options, copy_all=str(remote)))
    assert (report.files_not_fetched, report.files_read) == (1, 1)
    assert "gone.log could not be fetched" in caplog.text
    assert files_in(source) == []


def test_load_appends_to_compatible_table_by_column_name(spark, source, options):
    schema_ddl = to_ddl({"note": "string", **dict(reversed(USAGE_LOG.items()))})
    spark.sql(f"CREATE TABLE reversed_usage ({schema_ddl}) USING parquet")
    write_files(source, "a.log")
    load_folder(spark, replace(options, table="reversed_usage"))
    actual = collect_sorted(
        spark.table("reversed_usage"), "message_template", "user_name", "note"
    )
    assert actual == [(None, None, None), ("Hello", "ann", None)]


def test_watch_folder_loads_each_file_once(spark, tmp_path, source, table, options):
    def run_watcher(today, *new_files):
        write_files(source, *new_files)
        query = watch_folder(
            spark, replace(options, today=today), str(tmp_path / "state")
        )
        query.awaitTermination()
        return get_loaded_file_names(table)[::2]

    assert run_watcher(TODAY, "a.log", "z-20241110.log") == ["a.log"]
    assert run_watcher(TODAY) == ["a.log"]
    assert run_watcher(TODAY, "_c.log", "b:1.log") == ["_c.log", "a.log", "b:1.log"]
    assert run_watcher(date(2024, 11, 11)) == [
        "_c.log",
        "a.log",
        "b:1.log",
        "z-20241110.log",
    ]
    assert files_in(source) == []


def test_watch_folder_bounds_task_count_with_many_files(
    spark, tmp_path, source, table, options
):
    listing_tasks = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    )
    max_tasks = max(listing_tasks, spark.sparkContext.defaultParallelism)
    names = [f"{i:04d}.log" for i in range(2 * max_tasks)]
    write_files(source, *names)
    task_per_file_conf = {"spark.sql.files.openCostInBytes": "1g"}
    with temporary_settings(spark, task_per_file_conf), stages_run(spark) as stages:
        watch_folder(spark, options, str(tmp_path / "state")).awaitTermination()
    assert get_loaded_file_names(table)[::2] == files_in(source / "archive") == names
    assert max(stage.numTasks() for stage in stages) <= max_tasks


def test_running_watcher_detects_date_rollover(
    spark, tmp_path, source, options, monkeypatch
):
    def wait_for_remaining_files(*names):
        deadline = time.monotonic() + 120
        while (
            files_in(source) != list(names)
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert files_in(source) == list(names)

    write_files(source, "_swept.log", "z-20241110.log")
    query = watch_folder(spark, options, str(tmp_path / "state"), "1 second")
    try:
        wait_for_remaining_files("z-20241110.log")
        monkeypatch.setattr(LoadOptions, "current_day", date(2024, 11, 11))
        wait_for_remaining_files()
    finally:
        query.stop()


def test_load_lines_deduplicates_by_line_id(spark, table):
    texts = [record(), record(), None, record() * 2, record("Refreshed ServerState")]
    lines = [line(line_id, text) for line_id, text in enumerate(texts, 1)]
    lines_df = lines_of(spark, *lines, *lines[:3])
    assert load_lines(lines_df, table) == LineLoadReport(
        rejected=2, ignored=1, loaded=2, copied=2
    )
    assert load_lines(lines_df, table).copied == 0
    assert collect_sorted(table.entries(), "line_id") == [1, 2]
    assert collect_sorted(table.quarantined(), "record_no") == [3, 4]


def test_resumed_partial_merge_matches_full_merge(spark, table):
    table.append(log_of(spark, make_entry("Known", request_id=None)))
    existing, new = (
        record(template, START.isoformat()) for template in ("Known", "New")
    )
    all_lines = [line(1, existing), line(2, new), line(3, new), line(4, "{")]

    def merge(lines):
        return dict(
            collect_sorted(
                merge_lines(lines_of(spark, *lines), table), "line_id", "outcome"
            )
        )

    assert merge(all_lines[:2]) == {1: "present", 2: "inserted"}
    assert merge(all_lines) == {1: "present", 2: "present", 3: "inserted"}
    assert set(merge(all_lines).values()) == {"present"}
    assert collect_sorted(table.entries(), "message_template") == [
        "Known",
        "New",
        "New",
    ]
    assert collect_sorted(table.quarantined(), "line_id") == [4]


def test_merge_is_idempotent_with_null_timestamps(spark, tmp_path):
    log_of(spark, make_entry("x"), make_entry("x", None)).write.parquet(
        str(tmp_path / "usage_log.parquet")
    )
    lines_of(spark, line(1, record())).write.parquet(
        str(tmp_path / "log_lines.parquet")
    )
    for _ in range(2):
        merge_lines_into_usage_log(spark, str(tmp_path), str(tmp_path / "merged"))
    ids = collect_sorted(
        spark.read.parquet(str(tmp_path / "merged/usage_log.parquet")), "entry_id"
    )
    assert len(ids) == len(set(ids)) == 3


def test_append_to_empty_table_scans_input_once(spark, tmp_path, table):
    log_of(spark, *(make_entry("x") for _ in range(500))).write.parquet(
        str(tmp_path / "log")
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    with stages_run(spark) as stages:
        assert table.append(log_df) == 500
    assert sum(stage.inputRecords() for stage in stages) == 500
    assert table.append(log_df) == 0


def test_append_is_idempotent_for_existing_location_or_unpartitioned_table(
    spark, tmp_path, table
):
    log_df = log_of(spark, make_entry("x"), make_entry("x", None))
    table.append(log_df)
    assert (
        UsageTable(spark, "taken_over_usage")
        .create(str(tmp_path / "tables"))
        .append(log_df)
        == 0
    )
    spark.sql(f"CREATE TABLE flat_usage ({to_ddl(USAGE_LOG)}) USING parquet")
    assert [UsageTable(spark, "flat_usage").append(log_df) for _ in range(2)] == [2, 0]


def test_merge_scans_existing_entries_only_to_compute_outcomes(spark, table):
    table.append(log_of(spark, *(make_entry("Known") for _ in range(500))))
    with stages_run(spark) as stages:
        merge_lines(lines_of(spark, line(1, record("New", START.isoformat()))), table)
    # Existing entries are scanned twice: once for their IDs and once for their events.
    assert sum(stage.inputRecords() for stage in stages) // 500 == 2
    assert table.entries().count() == 501


def test_merge_handles_null_and_duplicate_ids(spark, table):
    duplicate_entry = make_entry(None, request_id=None)
    null_id_entry = make_entry("x", None, entry_id=None)
    assert (
        table.append(log_of(spark, duplicate_entry, duplicate_entry, null_id_entry))
        == 3
    )
    existing, new = (record(template, START.isoformat()) for template in (None, "New"))
    lines_df = lines_of(
        spark, line(1, existing), *[line(2, new), line(None, new), line(3, None)] * 2
    )
    for outcome in ("inserted", "present"):
        outcomes = collect_sorted(merge_lines(lines_df, table), "line_id", "outcome")
        assert outcomes == [(None, "inserted"), (1, "present"), (2, outcome)]
        assert collect_sorted(table.entries(), "line_id") == [None, None, None, 2]
        assert collect_sorted(table.quarantined(), "line_id") == [3]
    assert merge_lines(lines_of(spark), table).isEmpty()


def test_special_file_names_load_without_scanning_archive_or_table(
    spark, source, table, options, monkeypatch
):
    names = [".c.log", "_b.log", "api-10:00 [1]*.log"]
    listed_paths = []
    list_files = folders.list_files
    monkeypatch.setattr(
        folders,
        "list_files",
        lambda *args: listed_paths.append(args[1]) or list_files(*args),
    )
    monkeypatch.delattr(UsageTable, "entries_on")
    write_files(source, *names)

    load_folder(spark, options)
    assert get_loaded_file_names(table)[::2] == files_in(source / "archive") == names
    assert list(map(str, listed_paths)) == [f"file:{source}"]


def test_load_reports_unreadable_file_and_continues(
    spark, source, table, options, monkeypatch, caplog
):
    write_files(source, "a.log")
    listing_df = spark.createDataFrame(
        [("a.log", len(TEXT)), ("gone.log", 900)], folders.LISTING_SCHEMA
    )
    monkeypatch.setattr(folders, "list_files", lambda *args: listing_df)

    report = load_folder(spark, replace(options, range_bytes=100))
    assert (report.files_not_read, report.files_read, report.has_failures) == (
        1,
        1,
        True,
    )
    assert "gone.log could not be read" in caplog.text
    assert collect_sorted(table.loaded_files(), "file_name") == ["a.log"]


def test_partially_read_file_is_not_committed(
    spark, source, table, options, monkeypatch
):
    def read_with_failures(*args, **kwargs):
        records_df = read_records(*args, **kwargs)
        failures = [
            ("b.log", None, None, error) for error in ("lost", "lost", "timed out")
        ]
        return records_df.union(spark.createDataFrame(failures, records_df.schema))

    write_files(source, "a.log", "b.log")
    write_files(source, "empty.log", text="")
    monkeypatch.setattr("logloom.ingest.folder_load.read_records", read_with_failures)

    for files_read in (2, 0):
        report = load_folder(spark, options)
        assert (report.files_not_read, report.files_read) == (1, files_read)
    load_history = collect_sorted(
        spark.table(f"{table.name}_files"), "file_name", "records"
    )
    assert load_history == [
        ("a.log", None),
        ("a.log", 4),
        ("empty.log", None),
        ("empty.log", 0),
    ]
    assert get_loaded_file_names(table) == ["a.log"] * 2
    assert collect_sorted(table.quarantined(), "file_name") == ["a.log"]
    assert files_in(source) == ["b.log"]


def test_load_scans_records_once_per_target_table(spark, source, options):
    write_files(source, "a.log", "b.log")
    with stages_run(spark) as stages:
        assert load_folder(spark, options).entries_copied == 4
    assert sum(stage.inputRecords() > 0 for stage in stages) == 3


def test_driver_fetch_count_is_independent_of_listing_partitions(
    spark, source, options, monkeypatch
):
    def count_driver_fetches(num_partitions):
        write_files(source, *(f"{num_partitions}-{i}.log" for i in range(12)))
        monkeypatch.setattr(
            folders,
            "list_files",
            lambda *args: list_files(*args).repartition(num_partitions),
        )
        with stages_run(spark) as stages:
            assert load_folder(spark, options).files_read == 12
        executed_stage_names = (
            stage.name() for stage in stages if stage.numCompleteTasks()
        )
        return sum(name.startswith("toLocalIterator") for name in executed_stage_names)

    list_files = folders.list_files
    assert count_driver_fetches(12) == count_driver_fetches(2) > 0


def test_line_mode_accepts_any_key_order_and_converts_time_zone(
    spark, source, table, options
):
    timestamps = [
        "2024-11-03T06:30:00Z",
        "2024-11-03T08:30:00+01:00",
        "2024-11-03T06:30:00",
    ]
    lines = [
        json.dumps({"Properties": {}, "Timestamp": timestamp})
        for timestamp in timestamps
    ]
    write_files(source, "a.log", text="\r\n".join([*lines, "", record() * 2]))

    load_folder(
        spark, replace(options, line_mode=True, zone="America/Chicago", range_bytes=70)
    )
    local_times = [datetime(2024, 11, 3, hour, 30) for hour in (1, 1, 6)]
    assert collect_sorted(table.entries(), "record_no", "logged_at") == list(
        enumerate(local_times, 1)
    )
    assert collect_sorted(table.quarantined(), "record_no") == [4]


def test_valid_records_are_recovered_from_quarantine_once(spark, table):
    nested_record = record("Outer", Inner=json.loads(record("Inner")))
    invalid_date_record = record(
        "Undated", "2024-02-30T00:00:00", Inner=json.loads(record("Freed"))
    )
    texts = [
        f'{{"a": "cut {record("Refreshed ServerState")} junk {nested_record}',
        f"{invalid_date_record}, {record(None)}",
        record()[:-1],
        None,
    ]
    load_lines(
        lines_of(spark, *(line(line_id, text) for line_id, text in enumerate(texts))),
        table,
    )

    assert recover_records(table) == RecoveryReport(
        entries_recovered=3, records_without_any=2
    )
    assert recover_records(table).entries_recovered == 0
    actual = collect_sorted(table.entries(), "record_no", "part_no", "message_template")
    assert actual == [(0, 2, "Outer"), (1, 1, "Freed"), (1, 2, None)]
    assert table.quarantined().count() == 4
