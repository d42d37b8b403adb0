"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same raw tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import RAW_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run the statement in DuckDB, with each raw table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name}: values differ"
