"""End-to-end CLI tests, from setup in an empty directory to query results."""

import pytest

from logloom.cli import main
from logloom.messages import Kind
from logloom.sources.results import ResultTable
from logloom.streaming import LevelCounts
from tests.builders import record, collect_sorted


@pytest.mark.usefixtures("spark")
def test_missing_table_prints_error_and_returns_nonzero(tmp_path, capsys):
    assert main(["load", "--source", str(tmp_path), "--table", "absent"]) == 1
    assert "absent does not exist" in capsys.readouterr().err
    assert main(["run", "query_runs", "--data", str(tmp_path)]) == 1
    assert "usage_log.parquet" in capsys.readouterr().err


def test_loads_log_files_and_produces_reports(spark, tmp_path, capsys):
    source_dir = tmp_path / "logs"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    context = {"RequestId": "r1", "User": "ann"}
    (source_dir / "a.log").write_text(record(Kind.COUNT_START, **context))
    (source_dir / "b.log").write_text(
        record(Kind.COUNT_SQL, Sql="SELECT 46", **context)
    )
    table_args = ["--table", "cli_usage", "--location", data_dir]

    assert main(["setup", *table_args]) == 0
    assert (
        main(
            ["load", "--source", str(source_dir), "--today", "2024-11-10", *table_args]
        )
        == 0
    )
    assert (
        main(
            ["sql", "SELECT user_name || sql_statement FROM v_count_query", *table_args]
        )
        == 0
    )
    assert "annSELECT 46" in capsys.readouterr().out

    assert main(["run", "query_runs", "--data", data_dir, "--output", output_dir]) == 0
    assert collect_sorted(ResultTable(spark, output_dir).read(), "status") == [
        "unfinished"
    ]

    state_dir = str(tmp_path / "state")
    assert (
        main(["monitor", "level_counts", "--data", data_dir, "--state", state_dir]) == 0
    )
    assert collect_sorted(LevelCounts(spark, state_dir).read(), "entries") == [2]


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "weekly_retention            How many users come back"
        in capsys.readouterr().out
    )
