"""Helpers for collecting and comparing test results."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from vacancylake.schemas import TABLE_SCHEMAS
from vacancylake.session import create_literal_df


def collect_ordered(df, *columns):
    """Collect the given columns (all by default) as a list of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_unordered(df, *columns):
    """Collect rows into a Counter for order-independent comparison. Lists are converted to tuples."""
    return Counter(map(_to_hashable, collect_ordered(df, *columns)))


def collect_by_key(df, key, *columns):
    """Collect the given columns into a dict indexed by the key column, which must be unique."""
    pairs = [
        (row_key, values[0] if len(values) == 1 else tuple(values))
        for row_key, *values in collect_ordered(df, key, *columns)
    ]
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each text and return a dict mapping inputs to results."""
    input_df = create_literal_df(spark, zip(texts), "text string").repartition(1)
    return dict(input_df.select("text", column_fn(F.col("text"))).collect())


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order. Floats use a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _sorted_rows(table):
    return sorted(
        table.to_pylist(),
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
