"""Test helpers for order-insensitive comparison with SQL results, collecting values and inspecting query plans."""

from __future__ import annotations

import fnmatch
import io
import json
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _canonical_json(text: str) -> str:
    return json.dumps(
        json.loads(text, parse_int=lambda digits: float(digits) + 0.0), sort_keys=True
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    if "value_json" in columns:
        columns["value_json"] = [
            _canonical_json(text) for text in columns["value_json"]
        ]
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            () if row[i] is None else (round(row[i], 6) if is_float[i] else row[i],)
            for i in column_order
        ]

    return sorted(zip(*columns.values()), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and float rounding error."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema} is not {expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [() if value is None else (value,) for value in row],
    )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each text and return the results."""
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(df["text"])).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists each expression once."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size of the shuffle files an action writes. Polls while it runs, since Spark may soon delete them."""
    file_sizes: dict[str, int] = {}
    # Spark gives the environment variable precedence over the config setting.
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")

    def record_file_sizes() -> None:
        for directory, _, filenames in (
            entry for root in local_dirs.split(",") for entry in os.walk(root)
        ):
            for filename in fnmatch.filter(filenames, "shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[filename] = os.path.getsize(
                        os.path.join(directory, filename)
                    )

    record_file_sizes()
    baseline_bytes = sum(file_sizes.values())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.05).not_done:
            record_file_sizes()
    future.result()
    record_file_sizes()
    return sum(file_sizes.values()) - baseline_bytes
