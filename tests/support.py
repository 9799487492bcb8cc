"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from hemicycle.silver.conform import conform
from hemicycle.silver.entities import ENTITIES, Entity
from hemicycle.silver.layer import Silver
from hemicycle.sources.tables import LANDED_LINES, REQUEST_LOG, literal_table

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.hemicycle.rowsPerTask": "16",
}


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_raw_table(
    spark: SparkSession, entity: Entity, records: list[dict]
) -> DataFrame:
    """Build a raw DataFrame for an entity. Missing fields are null, and ``seq`` defaults to the list index."""
    schema = StructType([StructField("seq", LongType()), *entity.landed_fields])
    indexed_records = [{"seq": index, **record} for index, record in enumerate(records)]
    return literal_table(
        spark,
        [[record.get(name) for name in schema.names] for record in indexed_records],
        schema,
    )


def make_silver(spark: SparkSession, **records: list[dict]) -> Silver:
    """Build a silver layer from raw records keyed by entity name. Omitted entities are empty."""
    return Silver(
        lambda name: conform(
            make_raw_table(spark, ENTITIES[name], records.get(name, [])), ENTITIES[name]
        )
    )


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if column_name.endswith("_json") and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sorted_rows(table) -> list[tuple]:
    """Return normalized rows sorted by non-double columns first, so floating-point error doesn't decide the order."""
    sort_columns = [
        field.name
        for field in sorted(table.schema, key=lambda field: str(field.type) == "double")
    ]
    normalized_rows = [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]

    def sort_key(row: dict) -> list:
        values = (row[name] for name in sort_columns)
        return [
            (value is None, repr(value) if isinstance(value, (dict, list)) else value)
            for value in values
        ]

    return [tuple(row.values()) for row in sorted(normalized_rows, key=sort_key)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls last, with timestamps converted to naive UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def run_duckdb(data_dir: str, query: str):
    """Run a DuckDB query over the raw tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in (*ENTITIES, LANDED_LINES, REQUEST_LOG):
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_duckdb(data_dir, query)
    actual_schema, expected_schema = (
        [(f.name, str(f.type).split("[")[0]) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))
    return actual.num_rows


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files keyed by relative path and return the directory path."""
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under a directory, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }
