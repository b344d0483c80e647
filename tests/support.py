"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.catalog import duckdb_sql
from adloom.schemas import LIFECYCLE_TOPIC, STATUS_TOPIC

START = datetime(2024, 1, 1)
QUOTE_SCHEMA = "fx_hour_utc string, quote_currency string, rate decimal(18,8)"


def at(hours: float = 0, days: float = 0) -> datetime:
    """Return a timestamp offset from midnight on Monday, 1 January 2024."""
    return START + timedelta(hours=hours, days=days)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or tuples using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with a few partitions. Repartitioning also prevents constant folding of the rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(3)


def write_table(
    data_dir: Path, name: str, schema: str, rows: Iterable[Mapping | Sequence]
) -> str:
    """Write the rows as a Parquet input table and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_unified_row(**overrides) -> dict:
    """Build a unified row from default values and the given overrides."""
    row = {
        "ad_id": "a",
        "platform": "meta",
        "timestamp_utc": START,
        "impressions": 100,
        "clicks": 5,
        "spend": 1,
        "currency": "USD",
        "pipeline_status": "VALIDATED",
        "ad_lifecycle_status": "ACTIVE",
        "video_views": 10,
        "device_type": "mobile",
    } | overrides
    return row | {"spend": None if row["spend"] is None else Decimal(str(row["spend"]))}


def make_message(
    offset: int,
    value,
    topic: str = STATUS_TOPIC,
    arrived_at: datetime | None = None,
    key: bytes | None = b"a",
) -> dict:
    """Build a message, encoding mappings as JSON and text as UTF-8. Arrival defaults to START + `offset` seconds."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "msg_key": key,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "arrived_at": arrived_at or START + timedelta(seconds=offset),
    }


def make_lifecycle_message(
    offset: int, ad_id: str, event_time: datetime, status: str, **metrics
) -> dict:
    """Build a message for the lifecycle topic."""
    value = {
        "ad_id": ad_id,
        "timestamp": event_time.isoformat(),
        "lifecycle_status": status,
        "metrics": metrics,
    }
    return make_message(offset, value, LIFECYCLE_TOPIC)


def collect_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the table's rows as tuples, optionally selecting only the given columns."""
    if columns:
        table = table.select(list(columns))
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's DuckDB queries against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(duckdb_sql(query_name)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Floats use a tolerance of 1e-9."""
    actual, expected = Counter(actual), Counter(expected)

    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    unexpected, missing = (
        sorted(rows.elements(), key=get_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}; missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the reference DuckDB query on the columns that the query returns."""
    expected = run_sql(query_name, data_dir)
    assert_same_rows(
        collect_tuples(result, *expected.column_names), collect_tuples(expected)
    )
