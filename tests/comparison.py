"""Helpers for comparing DataFrames with each other and with reference SQL results."""

import json
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from touchline.queries import plain_sql
from touchline.schemas import JSON_TYPES, RAW

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("api_responses", "plan_codes", *RAW):
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        tuple(_normalize_value(value) for value in row) for row in df.collect()
    )


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's reference SQL. Ingested JSON is compared by value."""
    expected = connect(data_dir).sql(plain_sql.statement(query_name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))

    schema = RAW.get(query_name.replace("ingest_", "raw_"), {})
    json_mask = [schema.get(column) in JSON_TYPES for column in result_df.columns]
    actual_rows, expected_rows = (
        Counter(
            tuple(
                _normalize_value(value, is_json)
                for value, is_json in zip(row, json_mask)
            )
            for row in rows
        )
        for rows in (result_df.collect(), expected.fetchall())
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"


def _normalize_value(value: object, is_json: bool = False) -> object:
    if is_json:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
