"""Helpers for building, formatting and logging small report DataFrames."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

logger = logging.getLogger(__name__)


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), casting decimals to doubles.

    Operators keep monetary values as exact decimals; they are cast only here, after aggregation.
    """
    schema = df.schema
    return df.select(
        [
            (
                col(name).cast("double")
                if isinstance(schema[name].dataType, DecimalType)
                else name
            )
            for name in columns or schema.names
        ]
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python task on each use."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def log_table(title: str, summary: DataFrame) -> None:
    """Log all rows of a small summary. It is not evaluated if INFO logging is disabled."""
    if not logger.isEnabledFor(logging.INFO):
        return
    lines = [
        "  "
        + ", ".join(
            f"{name}={_format_value(value)}" for name, value in row.asDict().items()
        )
        for row in summary.collect()
    ]
    logger.info("%s:\n%s", title, "\n".join(lines) or "  no rows")


def _format_value(value: object) -> str:
    return f"{value:.6g}" if isinstance(value, float) else str(value)
