"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.crosscheck import get_expected_sql, build_standalone_sql
from logloom.sources.tables import TABLES


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the shared cross-check SQL definitions."""
    table = run_duckdb(build_standalone_sql(query), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(job: Callable, result_df: DataFrame, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the job's reference SQL, in any order.

    If the SQL omits entry_id, the IDs only need to be unique and JSON formatting is ignored.
    """
    expected, actual = run_duckdb(get_expected_sql(job), data_dir), result_df.toArrow()
    is_load_job = (
        "entry_id" in actual.column_names and "entry_id" not in expected.column_names
    )
    if is_load_job:
        assert len(set(actual["entry_id"].to_pylist()) - {None}) == actual.num_rows
        actual = actual.drop_columns("entry_id")
    assert _get_column_types(actual) == _get_column_types(expected)

    exact_cols = sorted(
        name for name, dtype in _get_column_types(actual).items() if dtype != "double"
    )
    float_cols = sorted(set(actual.column_names) - set(exact_cols))

    def normalize_rows(table: pa.Table) -> list[tuple[str, list]]:
        rows = table.to_pylist()
        for row in rows if is_load_job else ():
            for name in ("properties_json", "renderings_json"):
                row[name] = row[name] and json.dumps(
                    json.loads(row[name]), sort_keys=True
                )
        pairs = (
            (repr([row[n] for n in exact_cols]), [row[n] for n in float_cols])
            for row in rows
        )
        return sorted(pairs, key=lambda pair: pair[0])

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    row_diff = Counter(key for key, _ in actual_rows)
    row_diff.subtract(key for key, _ in expected_rows)
    assert not any(
        row_diff.values()
    ), f"extra {list(+row_diff)[:3]}, missing {list(-row_diff)[:3]}"
    if float_cols:
        np.testing.assert_allclose(
            np.array([values for _, values in actual_rows], dtype=float),
            np.array([values for _, values in expected_rows], dtype=float),
            rtol=1e-9,
        )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}
