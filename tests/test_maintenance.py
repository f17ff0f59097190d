"""Tests for usage table rewrites, retention and derived table refreshes."""

from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.ingest import UsageTable
from logloom.maintenance import history, rewrite
from logloom.maintenance.retention import ExpiryReport, expire_entries
from logloom.maintenance.stored_view import MaterializedView
from logloom.messages import Kind
from logloom.sources.paths import StoragePath
from logloom.sources.tables import read_table, usage_log
from logloom.views import events, requests
from tests.builders import at, make_entry, log_of, collect_sorted, uuid_of
from tests.plans import explain_plan, stages_run


def test_partition_log_overwrites_output_and_enables_partition_pruning(
    spark, tmp_path, empty_data
):
    log_df = log_of(
        spark,
        make_entry(Kind.REDCAP_EXPORT),
        make_entry(Kind.LOGIN, 86_400),
        make_entry(None, None),
    )
    kinds_df = read_table(spark, empty_data, "message_kinds")
    target = tmp_path / "usage_log.parquet"
    for _ in range(2):
        rewrite.partition_log(log_df, kinds_df, str(target))
        assert collect_sorted(
            spark.read.parquet(str(target)), *log_df.columns
        ) == collect_sorted(log_df)
        assert len(list(target.rglob("part-*"))) == 3

    exports_df = events.EXPORT_REDCAP.over(usage_log(spark, str(tmp_path)))
    assert exports_df.count() == 1
    assert (
        "redcap_export"
        in explain_plan(exports_df).partition("PartitionFilters")[2].splitlines()[0]
    )

    updated_df = log_df.filter("logged_at IS NOT NULL").union(
        log_of(spark, make_entry("x"))
    )
    rewrite.partition_log(updated_df, kinds_df, str(target))
    assert collect_sorted(
        spark.read.parquet(str(target)), *log_df.columns
    ) == collect_sorted(updated_df)
    assert len(list(target.glob("_rewrites/*/old/*"))) == 2


def test_rewrite_that_duplicates_entries_is_not_published(spark, tmp_path, empty_data):
    kinds_df = read_table(spark, empty_data, "message_kinds")
    with pytest.raises(RuntimeError, match="lost or doubled"):
        rewrite.partition_log(
            log_of(spark, make_entry(Kind.LOGIN)),
            kinds_df.union(kinds_df),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_rewrite_rejects_target_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        rewrite.write_deduplicated_log(log_of(spark, make_entry("x")), str(tmp_path))


def test_deduplication_is_idempotent(spark, tmp_path):
    log_df = log_of(
        spark,
        *(make_entry(None, None) for _ in range(3)),
        make_entry(None, None, "{ }"),
    )
    deduplicated_df, removed_count = rewrite.write_deduplicated_log(
        log_df, str(tmp_path)
    )
    rerun_df, rerun_removed_count = rewrite.write_deduplicated_log(
        deduplicated_df, str(tmp_path)
    )
    assert (removed_count, rerun_removed_count, rerun_df.count()) == (2, 0, 2)


def test_deduplication_shuffles_payloads_once(spark, tmp_path):
    # Use synthetic random payloads so shuffle compression cannot shrink them.
    payloads = [Random(seed).randbytes(2_000).hex() for seed in range(300)]
    log_df = log_of(
        spark,
        *(make_entry("x", 1_000 * i, payload) for i, payload in enumerate(payloads)),
    )
    with stages_run(spark) as stages:
        deduplicated_df, _ = rewrite.write_deduplicated_log(log_df, str(tmp_path))
    assert collect_sorted(deduplicated_df, *log_df.columns) == collect_sorted(log_df)
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert shuffle_bytes == pytest.approx(sum(map(len, payloads)), rel=0.25)


@pytest.mark.parametrize("slice_bytes", [1_000, rewrite.SLICE_BYTES])
def test_deduplication_handles_any_slice_size_and_skewed_timestamps(spark, slice_bytes):
    group_sizes = {
        (seconds, payload): 1 + seconds % 3
        for seconds in range(20)
        for payload in ("{}", "{ }")
    }
    group_sizes |= {(7, "{}"): 40, (None, "{}"): 30, (None, "{ }"): 1}
    groups = [
        [make_entry("x", *key) for _ in range(size)]
        for key, size in group_sizes.items()
    ]
    log_df = log_of(spark, *(entry for group in groups for entry in reversed(group)))
    actual = collect_sorted(
        rewrite.deduplicate_entries(log_df, slice_bytes), "entry_id", "copies"
    )
    assert actual == [(group[0]["entry_id"], len(group)) for group in groups]


def test_expiry_archives_whole_requests_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    midnight = 43_200
    expired = [
        make_entry("x", time, request_id="over")
        for time in (-86_400, None, midnight - 0.000001)
    ]
    expired += [make_entry("x", 0, request_id=None)]
    retained = [make_entry("x", time, request_id="going") for time in (0, midnight)]
    retained += [
        make_entry("x", None, request_id=request_id) for request_id in (None, "untimed")
    ]
    live_table, cold_table = (
        UsageTable(spark, name).create(str(tmp_path / name))
        for name in ("live", "cold")
    )
    live_table.append(log_of(spark, *expired, *retained))
    today = at(midnight + 3 * 86_400).date()
    rename = StoragePath.rename

    def fail_on_publish(path, target):
        if "/new/" in str(path):
            raise InterruptedError
        rename(path, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "rename", fail_on_publish)
        expire_entries(live_table, cold_table, today, days=3)
    assert expire_entries(live_table, cold_table, today, days=3) == ExpiryReport(
        moved=0, kept=4
    )
    for table, expected_df in (
        (cold_table, log_of(spark, *expired)),
        (live_table, log_of(spark, *retained)),
    ):
        assert collect_sorted(table.entries(), *expected_df.columns) == collect_sorted(
            expected_df
        )


@pytest.mark.parametrize(
    "view", [requests.COUNT_QUERY, requests.QUERY_SAVE], ids=lambda v: v.name
)
def test_materialized_view_refresh_matches_full_recompute(
    spark, tmp_path, crowded_data, view
):
    log_df = usage_log(spark, crowded_data)
    batch_col = F.pmod(F.xxhash64("entry_id"), F.lit(3))
    for batch_id, max_batch_id in ((0, 0), (1, 1), (0, 1), (2, 2)):
        materialized_view = MaterializedView(spark, str(tmp_path), view)
        materialized_view.refresh(log_df.filter(batch_col == batch_id))
        assert collect_sorted(materialized_view.read()) == collect_sorted(
            view.over(log_df.filter(batch_col <= max_batch_id))
        )


def test_saved_query_version_is_closed_by_next_version_or_delete(spark):
    def make_save_entry(seconds, version, request_id=None):
        payload = {"Query": uuid_of(1), "Payload": {"Ver": version}}
        return make_entry(Kind.SAVE_PAYLOAD, seconds, payload, request_id=request_id)

    log_df = log_of(
        spark,
        *(
            make_save_entry(0, 1),
            make_save_entry(5, 1),
            make_save_entry(10, 2),
            make_save_entry(15, 9, "failed"),
            make_save_entry(20, 3),
            make_save_entry(30, 4),
        ),
        make_entry(Kind.SAVE_FAILED, 16, request_id="failed"),
        make_entry(
            Kind.QUERY_DELETE, 20, {"Query": f"urn:portal:query:{uuid_of(1).upper()}:h"}
        ),
    )
    assert collect_sorted(
        history.saved_query_history(log_df), "version", "valid_to", "ended_by"
    ) == [
        (1, at(10), "new_version"),
        (2, at(20), "delete"),
        (3, at(20), "delete"),
        (4, None, None),
    ]
