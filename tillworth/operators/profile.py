"""Data profiling: column types, row, null and distinct counts, and sample values."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when
from pyspark.sql.types import StringType, StructField

from tillworth.session import map_concurrently
from tillworth.sources.csv_lines import CSV_COLUMNS


def profile_table(df: DataFrame, preview_size: int = 5) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts and non-null samples.

    Each column is profiled in a separate plan branch that scans and shuffles only that column.
    """
    profiles = map_concurrently(
        df.sparkSession,
        lambda indexed_field: _profile_column(df, *indexed_field, preview_size),
        enumerate(df.schema.fields, start=1),
    )
    return reduce(DataFrame.unionByName, profiles)


def profile_csv_source(lines: DataFrame) -> DataFrame:
    """Profile purchase lines read from CSV files.

    Columns are reported under their header names, and ``is_extra`` flags those that no job needs.
    Empty fields count as missing, whether quoted or not.
    """
    columns = [
        (
            nullif(_column(field), lit(""))
            if field.dataType == StringType()
            else _column(field)
        )
        for field in lines.schema
    ]
    normalized = (
        lines.select(columns).toDF(*lines.columns).withColumnRenamed("ts", "timestamp")
    )
    return profile_table(normalized).select(
        "column_name",
        "column_position",
        (~col("column_name").isin(*CSV_COLUMNS)).alias("is_extra"),
        "type_name",
        "row_count",
        col("null_count").alias("missing_count"),
        "distinct_count",
        "preview",
    )


def _column(field: StructField) -> Column:
    return col("`{}`".format(field.name.replace("`", "``")))


def _profile_column(
    df: DataFrame, position: int, field: StructField, preview_size: int
) -> DataFrame:
    values = df.select(_column(field).alias("value"))
    preview_rows = (
        values.dropna().select(col("value").cast("string")).take(preview_size)
    )
    null_count = when(col("value").isNull(), col("count"))
    return (
        values.groupBy("value")
        .count()
        .agg(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString()).alias("type_name"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            coalesce(F.sum(null_count), lit(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            lit([row.value for row in preview_rows])
            .cast("array<string>")
            .alias("preview"),
        )
    )
