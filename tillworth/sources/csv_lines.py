"""Strict CSV reader and writer for purchase lines. Any malformed value fails the job.

See ``exports`` for raw deliveries, where invalid records are quarantined instead.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    substring,
    to_timestamp_ntz,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillworth.functions.money import to_money
from tillworth.reporting import create_small_dataframe
from tillworth.scratch import temporary_folder
from tillworth.sources.warehouse import LINE_COLUMNS, LINE_SCHEMA

logger = logging.getLogger(__name__)

# CSV header names corresponding to LINE_COLUMNS.
CSV_COLUMNS = (
    "household_key",
    "basket_id",
    "timestamp",
    "commodity_desc",
    "sales_value",
)

_ISO_TIMESTAMP_PATTERN = r"^\s*\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\s*$"
# A null marker absent from the data makes empty fields null while "" stays an empty string.
_NULL_MARKER = "\u0000"
# Substrings that identify Spark's header mismatch errors.
_HEADER_MISMATCH_MESSAGES = (
    "CSV header does not conform",
    "Number of column in CSV header",
)


@dataclass(frozen=True, kw_only=True)
class CsvFormat:
    """CSV parsing options.

    ``key_type`` is the Spark type of both key columns, such as string. ``time_format`` is a Spark
    datetime pattern for non-ISO timestamps. ``multiline`` allows newlines in quoted fields, but
    each file is then read by a single task. ``mixed_headers`` allows files with different headers,
    at the cost of an extra scan. Amounts with fractional cents are rejected unless
    ``round_to_cents`` is set, which rounds each line.
    """

    key_type: str = "bigint"
    time_format: str = ""
    multiline: bool = False
    mixed_headers: bool = False
    round_to_cents: bool = False


def read_transactions(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Recursively read the CSV files under ``path`` as typed purchase lines.

    Columns are matched by header name, in any order. Extra columns are kept as strings.
    """
    typed_df = _read_in_header_order(spark, path, csv_format)
    return typed_df.select(*LINE_COLUMNS, expr(f"* EXCEPT ({', '.join(LINE_COLUMNS)})"))


def _read_in_header_order(
    spark: SparkSession, path: str, csv_format: CsvFormat
) -> DataFrame:
    if csv_format.mixed_headers:
        dfs = [
            _read_csv_as_strings(spark, path, csv_format, *group)
            for group in _group_files_by_header(spark, path)
        ]
    else:
        dfs = [
            _read_csv_as_strings(spark, path, csv_format, row.value)
            for row in _lines(spark, path).take(1)
        ]
    if not dfs:
        return create_small_dataframe(spark, [], LINE_SCHEMA)
    raw_df = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    raw_amount = nullif(col("sales_value"), lit("NaN"))
    keys = {name: col(name) for name in ("household_key", "basket_id")}
    amount = _raise_if_unparsed(to_money(raw_amount), raw_amount, "sales_value")
    if not csv_format.round_to_cents:
        # Skip the expensive high-precision cast for values with exactly two decimal places.
        exact_amount = when(
            substring(raw_amount, -3, 1) != ".", raw_amount.try_cast("decimal(38,20)")
        )
        error_message = concat(
            lit("sales_value has a fraction of a cent: "), raw_amount
        )
        amount = when(
            exact_amount != to_money(raw_amount), raise_error(error_message)
        ).otherwise(amount)
    return parse_timestamps(raw_df, csv_format.time_format).withColumns(
        {
            name: _raise_if_unparsed(key.try_cast(csv_format.key_type), key, name)
            for name, key in keys.items()
        }
        | {"sales_value": amount}
    )


def parse_timestamps(df: DataFrame, time_format: str = "") -> DataFrame:
    """Replace the string column ``timestamp`` with the timezone-naive timestamp column ``ts``."""
    raw_timestamp = col("timestamp")
    if time_format:
        parsed = when(
            raw_timestamp != "", to_timestamp_ntz(raw_timestamp, lit(time_format))
        )
    else:
        parsed = when(
            raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN),
            raw_timestamp.try_cast("timestamp_ntz"),
        )
    parsed_df = df.withColumn(
        "timestamp", _raise_if_unparsed(parsed, raw_timestamp, "timestamp")
    )
    return parsed_df.drop("ts").withColumnRenamed("timestamp", "ts")


@contextmanager
def staged_transactions(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    all_columns: bool = False,
) -> Iterator[DataFrame]:
    """Parse the files once and stage them as Parquet for the duration of the ``with`` block.

    This makes a job fail on malformed values before it modifies any output. On a header mismatch,
    the read is retried with ``mixed_headers``. With ``all_columns``, extra columns are staged too,
    and all columns keep their header order.
    """

    def stage_as_parquet(folder: str, read_format: CsvFormat) -> DataFrame:
        lines = _read_in_header_order(spark, path, read_format)
        lines = lines if all_columns else lines.select(*LINE_COLUMNS)
        lines.write.parquet(folder)
        return spark.read.schema(lines.schema).parquet(folder)

    with temporary_folder(spark, "staged-lines") as staging_dir:
        try:
            staged_df = stage_as_parquet(f"{staging_dir}/first", csv_format)
        except (Py4JJavaError, PySparkException) as error:
            if csv_format.mixed_headers or not any(
                message in str(error) for message in _HEADER_MISMATCH_MESSAGES
            ):
                raise
            logger.warning(
                "the files under %s differ in their headers; reading them again", path
            )
            staged_df = stage_as_parquet(
                f"{staging_dir}/second", replace(csv_format, mixed_headers=True)
            )
        yield staged_df


def write_transactions(
    lines: DataFrame,
    path: str,
    lines_per_file: int = 1_000_000,
    compression: str = "none",
) -> None:
    """Write purchase lines to a new directory as CSV that :func:`read_transactions` can read.

    ``compression`` is a Spark codec name. Readers infer the codec from the file extension.
    """
    # Cast to string because Spark's default timestamp format truncates to milliseconds.
    timestamp_columns = [
        name for name, dtype in lines.dtypes if dtype == "timestamp_ntz" or name == "ts"
    ]
    output_df = lines.withColumns(
        {name: col(f"`{name}`").cast("string") for name in timestamp_columns}
    )
    output_df = output_df.withColumnRenamed("ts", "timestamp")
    output_df.write.options(
        maxRecordsPerFile=lines_per_file, compression=compression
    ).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).where(trim("value") != "")


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group files by their first line. Collects one row per file, like any file listing."""
    # Blank out lines that cannot be headers, so they collapse into one group per file.
    header_candidate = when(
        col("value").contains(CSV_COLUMNS[0]), col("value")
    ).otherwise("")
    first_lines = (
        _lines(spark, path)
        .select(
            col("_metadata.file_path").alias("file"),
            header_candidate.alias("header"),
            monotonically_increasing_id().alias("position"),
            col("_metadata.file_block_start").alias("block"),
        )
        .where(col("block") == 0)
        .groupBy("file", "header")
        .agg(F.min("position").alias("position"))
        .groupBy("file")
        .agg(min_by("header", "position"))
    )
    files_by_header = defaultdict(list)
    for file, header in sorted(first_lines.collect()):
        files_by_header[header].append(file)
    return list(files_by_header.items())


def _read_csv_as_strings(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat,
    header: str,
    files: Sequence[str] = (),
) -> DataFrame:
    """Read all files, or only ``files``, as strings. Spark validates each against ``header``."""
    raw_names = next(csv.reader([header]))
    names = [name.strip() for name in raw_names]
    if any(names.count(name) != 1 for name in CSV_COLUMNS):
        location = files[0] if files else path
        raise ValueError(
            f"the header in {location} must name each of {CSV_COLUMNS} once"
        )
    # An index column has an empty name, which Spark parses like any other empty field.
    placeholder_name = "" if header.startswith('""') else _NULL_MARKER
    # Column pruning would hide records with too few or too many fields.
    df = spark.read.option("columnPruning", False).csv(
        path,
        StructType(
            [StructField(name or placeholder_name, StringType()) for name in raw_names]
        ),
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue=_NULL_MARKER,
        multiLine=csv_format.multiline,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    if files:
        df = df.where(col("_metadata.file_path").isin(*files))
    # Concatenated files contain repeated header rows.
    is_header = expr("household_key <=> 'household_key' AND timestamp <=> 'timestamp'")
    # The column name ts is reserved for the parsed timestamp.
    names = [f"{name}_extra" if name.lower() == "ts" else name for name in names]
    return df.toDF(*names).drop("").where(~is_header)


def _raise_if_unparsed(parsed: Column, raw: Column, column_name: str) -> Column:
    error_message = concat(lit(f"malformed {column_name}: "), raw)
    return coalesce(parsed, when(raw != "", raise_error(error_message)))
