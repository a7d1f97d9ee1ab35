"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworth.operators.joins import BROADCAST_BYTES_CONF_KEY
from tillworth.reporting import create_small_dataframe
from tillworth.sources.warehouse import LOADED_LINE_SCHEMA, SCHEMAS, get_table_path

# Force large-table query plans on small inputs: no broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config within a ``with`` block.

    Keys are unset on exit, so only use this for those the session leaves at their defaults.
    """
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def parse_timestamp(text: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def make_line(
    household, basket, ts, category="MILK", value="1.00", loaded_at="2030-01-01"
) -> tuple:
    """Build a ``basket_lines`` row, parsing the timestamps and amount from strings."""
    amount = None if value is None else Decimal(value)
    return (
        household,
        basket,
        parse_timestamp(ts),
        category,
        amount,
        parse_timestamp(loaded_at),
    )


def create_lines_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, LOADED_LINE_SCHEMA)


def write_table(path: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the schema of a warehouse table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_warehouse(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all warehouse tables, using an empty table for any that is not provided."""
    for name in SCHEMAS:
        write_table(get_table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first and then by floats."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> tuple:
        exact = [
            (type(value).__name__, value)
            for value in row
            if not isinstance(value, float)
        ]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(
    actual, expected, relative: float = 1e-9, absolute: float = 1e-10
) -> None:
    """Assert that rows match in any order: floats within tolerance, other values exactly."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                matches = math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
            else:
                matches = a == b
            assert matches, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the reference SQL result."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual, expected)
