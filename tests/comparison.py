"""Compare a query's result with what DuckDB computes from the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from pulsefold.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        path_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(path_pattern)).create_view(name)
    return conn


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns in order, and the same rows in any order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected.cast(_make_nullable(actual.schema))),
        rtol=1e-9,
        atol=1e-6,
    )


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in schema])


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    # Sort by floating-point columns last, so that rounding errors do not change the row order.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)
