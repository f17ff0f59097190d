"""Tests for result tables and checkpoint directory selection."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.sources.results import ResultTable
from logloom.sources.scratch import get_checkpoint_folder
from tests.builders import collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, value int")


@pytest.mark.parametrize("max_changes", [2, 50])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, rows, max_changes
):
    table = ResultTable(spark, str(tmp_path), ["key"], max_changes)
    table.upsert(rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    for _ in range(2):
        table.upsert(
            rows(("b", 5), ("b", 6), (None, 7)), touched=rows(("b", 0), ("c", 0))
        )

    reopened = ResultTable(spark, str(tmp_path), ["key"])
    assert collect_sorted(reopened.read()) == [
        (None, 7),
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("b", 6),
    ]
    assert collect_sorted(reopened.read(only=rows(("b", 0)).select("key"))) == [
        ("b", 5),
        ("b", 6),
    ]


def test_replace_keeps_old_versions_readable(spark, tmp_path, rows):
    table = ResultTable(spark, str(tmp_path))
    table.replace(rows(("a", 1)))
    previous_df = table.read()
    table.replace(rows(("b", 2)))
    assert (collect_sorted(previous_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert collect_sorted(spark.read.parquet(*table.obsolete_folders())) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = ResultTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))

    with pytest.raises(PySparkException):
        table.replace(rows(("c", 3)).withColumn("value", F.col("key").cast("int")))
    assert collect_sorted(table.read()) == [("a", 1)]


def make_stub_session(master, **settings):
    """Return a SparkSession stub whose context has no checkpoint directory set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_falls_back_to_temp_dir_only_in_local_mode():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    assert Path(get_checkpoint_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session("yarn"))
