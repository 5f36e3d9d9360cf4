"""Helpers for comparing query results against DuckDB and plain Python values."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _is_floating_point(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(isinstance(x, float) for x in value[:1])
    )


def _row_sort_key(row):
    return repr([None if _is_floating_point(value) else value for value in row])


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert list(map(_row_sort_key, actual)) == list(map(_row_sort_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row):
            if _is_floating_point(a) or _is_floating_point(b):
                assert a == b or np.allclose(
                    a, b, rtol=1e-10, atol=1e-10
                ), _row_sort_key(actual_row)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the DuckDB result on the columns ``sql`` returns, including column order."""
    columns, expected = run_sql(sql, data_dir)
    assert [name for name in df.columns if name in columns] == columns
    assert_same_rows(collect_rows(df.select(columns)), expected)


def collect_arrays(df):
    """Collect ``param, id, vals`` rows into a dict of arrays keyed by ``(param, id)``. Keys must be unique."""
    rows = collect_rows(df.select("param", "id", "vals"))
    arrays = {(param, key): np.array(vals) for param, key, vals in rows}
    assert len(arrays) == len(rows)
    return arrays


def assert_same_arrays(actual, expected):
    """Assert that two dicts of arrays have the same keys and their values match within 1e-9."""
    assert actual.keys() == expected.keys()
    for key, array in expected.items():
        assert np.allclose(actual[key], array, rtol=0, atol=1e-9), key


def read_vector_parts(folder):
    """Load a matrix from a folder of ordered text part files."""
    return np.loadtxt(
        [
            line
            for part in sorted(folder.glob("part-*"))
            for line in part.read_text().splitlines()
        ]
    )
