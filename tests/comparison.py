"""Helpers for comparing a Spark result with the equivalent SQL query run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaNs.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, ordered_by: tuple[str, ...] = ()
) -> None:
    """Assert that columns, types and rows match, checking row order for ``ordered_by`` columns."""
    actual, expected = result_df.toArrow(), run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in ordered_by:
        assert actual[name].equals(expected[name]), f"{name} is out of order"

    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), (
                f"{actual.slice(row_index, 1).to_pylist()} != "
                f"{expected.slice(row_index, 1).to_pylist()}"
            )
