"""Helpers for comparing Spark results with DuckDB query results or with each other."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerflow.schemas import DATASETS
from tickerflow.sources.tables import dataset_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the market data tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        name for name, column in columns.items() if not pa.types.is_nested(column.type)
    ]
    sort_keys.sort(key=lambda name: pa.types.is_floating(columns[name].type))
    table = pa.table(columns)
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_keys])
    )
