"""Tests for streaming monitors with out-of-order data and restarts between and during batches."""

import pytest
from pyspark.errors import StreamingQueryException

from logloom import streaming
from logloom.messages import Kind
from logloom.sources.journal import Journal
from logloom.sources.tables import stream_table, table_path
from tests.builders import (
    at,
    make_entry,
    line,
    lines_of,
    log_of,
    record,
    collect_sorted,
    uuid_of,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows and restarts a monitor. ``crash`` forces a batch replay."""
    data_dir = str(tmp_path)
    monitor_dir = str(tmp_path / "monitor")

    def run_monitor(monitor_type, *rows, crash=False):
        class CrashingMonitor(monitor_type):
            def store(self, batch):
                super().store(batch)
                raise RuntimeError("stopped on purpose")

        source = monitor_type.source
        input_df = (log_of if source == "usage_log" else lines_of)(spark, *rows)
        input_df.coalesce(1).write.mode("append").parquet(table_path(data_dir, source))
        stream_df = stream_table(spark, data_dir, source)
        if crash:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                CrashingMonitor(spark, monitor_dir).start(stream_df).awaitTermination()
        monitor_type(spark, monitor_dir).start(stream_df).awaitTermination()
        return monitor_type(spark, monitor_dir)

    return run_monitor


def test_level_counts_include_late_entries(feed):
    feed(
        streaming.LevelCounts,
        make_entry("x", 5, log_level="ERROR"),
        make_entry("x", 864_000),
    )
    late_entries = [make_entry("x", log_level="Error"), make_entry("x", None)]
    monitor = feed(streaming.LevelCounts, *late_entries, crash=True)
    assert collect_sorted(monitor.read()) == [
        (at(0), None, "error", 2, at(5)),
        (at(864_000), None, None, 1, at(864_000)),
    ]


def test_duplicate_unauthorized_entries_count_as_one_attempt(feed):
    def make_unauthorized_entries(*times):
        return [
            make_entry(Kind.UNAUTHORIZED, t, {"Error": "Bo is not a Portal user."})
            for t in times
        ]

    feed(streaming.RefusalAlerts, *make_unauthorized_entries(0, 1, 2))
    assert (
        feed(streaming.RefusalAlerts, *make_unauthorized_entries(1, 2, 3, 600))
        .read()
        .isEmpty()
    )
    monitor = feed(streaming.RefusalAlerts, *make_unauthorized_entries(599), crash=True)
    assert collect_sorted(monitor.read()) == [("bo", at(0), 5, at(0), at(599))]


def test_late_entry_merges_adjacent_visits(feed):
    monitor = feed(
        streaming.UserVisits,
        make_entry("x", 0),
        make_entry("x", 3600),
        make_entry("x", 5400.000001),
    )
    assert collect_sorted(monitor.read(), "entries") == [1, 1, 1]
    monitor = feed(
        streaming.UserVisits, make_entry(Kind.REDCAP_EXPORT, 1800), crash=True
    )
    assert collect_sorted(monitor.read()) == [
        ("ann", at(0), at(3600), 3, 0, 1),
        ("ann", at(5400.000001), at(5400.000001), 1, 0, 0),
    ]


def test_late_arriving_end_event_within_timeout_retracts_alert(feed):
    start_entries = [
        make_entry(Kind.COUNT_START, 0, request_id=name)
        for name in ("late", "never", "timely")
    ]
    monitor = feed(streaming.StalledRequests, *start_entries)
    assert (monitor.read(now=at(10)).count(), monitor.read(now=at(11)).count()) == (
        0,
        3,
    )

    end_times = {"timely": 10, "late": 10.000001, "unknown": 50}
    end_entries = [
        make_entry(Kind.COUNT_FAILED, time, request_id=name)
        for name, time in end_times.items()
    ]
    alerts_df = feed(streaming.StalledRequests, *end_entries, crash=True).read()
    states = dict(collect_sorted(alerts_df, "request_id", "state"))
    assert states == {"late": "ended_late", "never": "never_ended"}


def test_messages_match_across_batches_and_days(feed):
    sunday_night = -12 * 3600 - 5
    end_entry = make_entry(
        Kind.COUNT_COMPLETE, sunday_night + 3600, {"Cohort": {"Count": 8}}
    )
    out_of_window_entry = make_entry(Kind.COUNT_FAILED, sunday_night + 3601)
    feed(streaming.FinishedCountQueries, make_entry("x"))
    monitor = feed(
        streaming.FinishedCountQueries,
        end_entry,
        make_entry(Kind.COUNT_START, sunday_night),
    )
    assert monitor.read().isEmpty()

    sql_entry = make_entry(Kind.COUNT_SQL, sunday_night + 600)
    monitor = feed(
        streaming.FinishedCountQueries, sql_entry, out_of_window_entry, crash=True
    )
    actual = collect_sorted(
        monitor.read(), "end_entry_id", "patient_count", "duration_ms"
    )
    assert actual == [(end_entry["entry_id"], 8, 3_000_000)]


def test_late_failure_reverts_matching_save(feed):
    def make_save_entry(query_no, version):
        payload = {"Query": uuid_of(query_no), "Payload": {"Ver": version}}
        return make_entry(
            Kind.SAVE_PAYLOAD, 10 * version, payload, request_id=f"{query_no}.{version}"
        )

    def update_catalog(*rows, crash=False):
        monitor = feed(streaming.SavedQueryCatalog, *rows, crash=crash)
        return collect_sorted(monitor.read(), "query_id", "version", "deleted")

    delete = make_entry(
        Kind.QUERY_DELETE, 15, {"Query": f"urn:portal:query:{uuid_of(1)}:h"}
    )
    saves = [make_save_entry(1, 1), make_save_entry(1, 2), make_save_entry(2, 1)]
    assert update_catalog(*saves, delete) == [
        (uuid_of(1), 2, False),
        (uuid_of(2), 1, False),
    ]
    failures = [
        make_entry(Kind.SAVE_FAILED, 30, request_id=name)
        for name in ("1.2", "2.1", "3.1")
    ]
    assert update_catalog(*failures, crash=True) == [(uuid_of(1), 1, True)]
    assert update_catalog(make_save_entry(3, 1)) == [(uuid_of(1), 1, True)]


def test_redeliveries_are_detected_across_batches(feed):
    late_record, on_time_record = (
        record(time=at(seconds).isoformat()) for seconds in (-601, -600)
    )
    feed(streaming.FeedHealth, line(1, late_record), line(6, None))
    next_batch = [
        line(1, late_record),
        line(2, on_time_record),
        line(9, on_time_record, line_no=2),
    ]
    monitor = feed(streaming.FeedHealth, *next_batch, crash=True)
    assert collect_sorted(monitor.read()) == [("feed.log", 5, 4, 1, 0, 1, 3, at(-600))]


@pytest.fixture
def partitions_read(monkeypatch):
    """Track the journal partition directories that monitors read."""
    partition_dirs = set()
    original_read = Journal.read

    def read_spy(*args):
        df = original_read(*args)
        partition_dirs.update(file.rsplit("/", 1)[0] for file in df.inputFiles())
        return df

    monkeypatch.setattr(Journal, "read", read_spy)
    return partition_dirs


@pytest.mark.parametrize(
    "monitor_type",
    [streaming.FinishedCountQueries, streaming.SavedQueryCatalog, streaming.UserVisits],
)
def test_small_batch_prunes_journal_partitions(feed, partitions_read, monitor_type):
    def make_daily_entries(day):
        kinds = (Kind.COUNT_START, Kind.COUNT_SQL, Kind.COUNT_COMPLETE)
        payload = {"Query": uuid_of(day)}
        time = 86_400 * day
        save = make_entry(Kind.SAVE_PAYLOAD, time, payload, request_id=f"save {day}")
        return [save, *(make_entry(kind, time, request_id="reused") for kind in kinds)]

    feed(monitor_type, *(row for day in range(12) for row in make_daily_entries(day)))
    partitions_read.clear()
    assert feed(monitor_type, *make_daily_entries(12)).read().count() == 13
    assert 1 <= len(partitions_read) <= 2


def test_visit_can_span_multiple_days(feed):
    feed(streaming.UserVisits, *(make_entry("x", 1800 * i) for i in range(200)))
    monitor = feed(streaming.UserVisits, make_entry("x", -1800))
    assert collect_sorted(monitor.read(), "visit_start", "entries") == [
        (at(-1800), 201)
    ]
