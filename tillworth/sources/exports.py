"""Read raw CSV exports as one row per text line and validate each record.

Rows are keyed by ``file_name`` and ``line_no``, and are duplicated when a file is redelivered.
Validation uses regexes because Spark's CSV reader tolerates unclosed quotes and extra whitespace.
"""

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    url_decode,
    when,
)

from tillworth.folders import resolve_hadoop_path
from tillworth.functions.money import MONEY, total
from tillworth.operators.ranking import with_rank
from tillworth.sources.csv_lines import CSV_COLUMNS
from tillworth.sources.warehouse import LINE_COLUMNS

RECORD_KEY = ("file_name", "line_no")
SKIPPED, ACCEPTED = "skipped", "accepted"
ERROR_STATUSES = ("bad_layout", "bad_key", "bad_time", "bad_value")

HEADER = ",".join(CSV_COLUMNS)
MISSING_AMOUNT_MARKER = "NaN"
# Field validation patterns. Possessive quantifiers avoid a regex stack overflow on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
KEY_PATTERN = r"[0-9]{1,18}"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"


def read_export_files(
    spark: SparkSession, path: str, delivery_folders: int = 0
) -> DataFrame:
    """Read the files under ``path`` as export rows. See :func:`with_file_blocks` for file names."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return add_line_numbers(with_file_blocks(text_df, path, delivery_folders))


def with_file_blocks(
    text_df: DataFrame, path: str, delivery_folders: int = 0
) -> DataFrame:
    """Add the source file and block offset to each line read from ``path`` (batch or streaming).

    File names are relative to the input directory, so ``north/may.csv`` and ``south/may.csv`` are
    distinct files. The first ``delivery_folders`` directories are stripped from the name: if it is
    1, ``monday/may.csv`` and ``friday/may.csv`` are two deliveries of the same file.
    """
    file_system, hadoop_path = resolve_hadoop_path(text_df.sparkSession, path)
    root_parts = file_system.makeQualified(hadoop_path).toString().split("/")
    non_glob_prefix = takewhile(
        lambda part: not re.search(r"[*?\[{]", part), filter(None, root_parts)
    )
    path_parts = array_remove(split("_metadata.file_path", "/"), "")
    start_index = least(
        lit(len(list(non_glob_prefix)) + delivery_folders + 1), size(path_parts)
    )
    relative_path = array_join(F.slice(path_parts, start_index, size(path_parts)), "/")
    return text_df.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("raw_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Build export rows from :func:`with_file_blocks` output, which must still be in read order.

    Large files are split across tasks, so lines are numbered across all blocks of a file.
    """
    lines = df.withColumn("position", monotonically_increasing_id())
    numbered_df = with_rank(
        lines, "line_no", ["file_block_start", "position"], by=["file_path"]
    )
    return numbered_df.select(*RECORD_KEY, "raw_text")


def classify_records(export_rows: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each row, plus purchase line columns for accepted records.

    Headers and empty lines are skipped. Other rows get the first of ``ERROR_STATUSES`` that
    applies, or are accepted if none does. Empty fields are valid and become null.
    """
    raw_text = col("raw_text")
    fields_df = export_rows.withColumn("_fields", _split_fields(raw_text)).withColumns(
        {
            f"_{name}": _unquote_field(get("_fields", index))
            for index, name in enumerate(LINE_COLUMNS)
        }
    )
    typed_df = fields_df.withColumns(
        {
            "household_key": _cast_if_matches("_household_key", KEY_PATTERN, "bigint"),
            "basket_id": _cast_if_matches("_basket_id", KEY_PATTERN, "bigint"),
            "ts": _cast_if_matches("_ts", TIMESTAMP_PATTERN, "timestamp_ntz"),
            "commodity_desc": nullif("_commodity_desc", lit("")),
            "sales_value": _cast_if_matches("_sales_value", AMOUNT_PATTERN, MONEY),
        }
    )
    bad_layout, bad_key, bad_time, bad_value = ERROR_STATUSES
    status = (
        when(raw_text.isNull() | raw_text.isin("", HEADER), SKIPPED)
        .when(size("_fields") != len(CSV_COLUMNS), bad_layout)
        .when(
            _is_invalid_field("household_key") | _is_invalid_field("basket_id"), bad_key
        )
        .when(_is_invalid_field("ts"), bad_time)
        .when(
            _is_invalid_field("sales_value")
            & (col("_sales_value") != MISSING_AMOUNT_MARKER),
            bad_value,
        )
        .otherwise(ACCEPTED)
    )
    return typed_df.select(*export_rows.columns, status.alias("status"), *LINE_COLUMNS)


def build_validation_report(export_rows: DataFrame) -> DataFrame:
    """Return each file's duplicate row count, line counts by status and total accepted sales."""
    deduplicated_df = export_rows.groupBy(*RECORD_KEY, "raw_text").agg(
        (count("*") - 1).alias("repeats")
    )
    status = col("status")
    return (
        classify_records(deduplicated_df)
        .groupBy("file_name")
        .agg(
            F.sum("repeats").alias("repeated_rows"),
            *[
                count_if(status == name).alias(name)
                for name in (SKIPPED, *ERROR_STATUSES, ACCEPTED)
            ],
            total("sales_value", where=status == ACCEPTED).alias("accepted_sales"),
        )
    )


def _split_fields(text: Column) -> Column:
    """Split a record into fields, keeping quotes. Return an empty array if quoting is invalid.

    Most records have no quotes and only need a plain split.
    """
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return (
        when(~text.contains('"'), split(text, ","))
        .when(
            _matches_pattern(text, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
            quoted_fields,
        )
        .otherwise(array())
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_if_matches(column_name: str, pattern: str, data_type: str) -> Column:
    return when(
        _matches_pattern(col(column_name), pattern),
        col(column_name).try_cast(data_type),
    )


def _is_invalid_field(column_name: str) -> Column:
    return (col(f"_{column_name}") != "") & isnull(column_name)
