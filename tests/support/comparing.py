"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import io
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout, suppress
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_defaults


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = str(path / "*.parquet" if path.is_dir() else path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _text(value) -> str:
    return f"{Decimal(value):.9f}" if isinstance(value, Decimal | int) else str(value)


def _sort_key(row: tuple) -> list:
    """Sort nulls first and compare float columns last, since their final digits may differ."""
    ordered = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, _text(value)) for value in ordered]


def in_order(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def rows_of(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect rows in a canonical order, optionally selecting only the given columns."""
    if isinstance(result, DataFrame | pa.Table):
        result = in_order(result.select(list(columns)) if columns else result)
    return sorted(result, key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (c.name, c.type if pa.types.is_decimal(c.type) else c.type.id)
        for c in table.schema
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match those of the SQL run in DuckDB over ``data_dir``."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(actual, expected)


def assert_query_matches(
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    sessions: dict[str, SparkSession],
) -> None:
    """Run ``assert_matches_sql`` for a query on each data directory, in parallel to save time."""

    def check(data_dir: str) -> None:
        assert_matches_sql(query(sessions[data_dir], data_dir), sql, data_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, sessions))


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan, or the final executed plan after an action on the DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain()
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the total size of the job's shuffle files, with automatic broadcast joins disabled."""

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in Path(spark.conf.get("spark.local.dir")).glob(
            "blockmgr-*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
