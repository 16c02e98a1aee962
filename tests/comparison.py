"""Compare a Spark result with a DuckDB query result: same columns, same types, same rows in any order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("pings", "ping_files", "delay_series", "line_features")


def run_sql(sql: str, tables_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype):
        return pa.string()
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return pa.list_(_normalize_type(dtype.value_type))
    if pa.types.is_struct(dtype):
        return pa.struct([(field.name, _normalize_type(field.type)) for field in dtype])
    return dtype


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results match: floating-point columns within a tolerance, all others exactly."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for field in actual_table.schema:
        actual_col, expected_col = actual_table[field.name], expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if not actual_col[index].equals(expected_col[index])
            )
            raise AssertionError(
                f"{actual_table.slice(mismatch_index, 1).to_pylist()} is not {expected_table.slice(mismatch_index, 1).to_pylist()}"
            )
