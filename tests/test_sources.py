"""Tests for reading and writing CSV files, raw exports and scratch space."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.made_up import EXPORT_RECORDS
from tests.support import assert_same_rows, configured, make_line, rows_of
from tillworth.reporting import create_small_dataframe
from tillworth.scratch import (
    MAX_PLAUSIBLE_SIZE_BYTES,
    materialize,
    new_scratch_path,
    shared_folder,
)
from tillworth.sources.csv_lines import (
    CsvFormat,
    read_transactions,
    staged_transactions,
    write_transactions,
)
from tillworth.sources.exports import HEADER, classify_records, read_export_files
from tillworth.sources.warehouse import LINE_COLUMNS, SCHEMAS, read_lines


def staged_rows(spark, folder: Path) -> list[tuple]:
    with staged_transactions(spark, str(folder)) as lines:
        return rows_of(lines)


def test_csv_round_trip_preserves_dirty_lines(spark, dirty_dir, tmp_path):
    lines = read_lines(spark, dirty_dir).select(*LINE_COLUMNS)
    csv_dir = str(tmp_path / "csv")
    write_transactions(lines, csv_dir, lines_per_file=200)
    assert_same_rows(
        read_transactions(spark, csv_dir, CsvFormat(multiline=True)), lines
    )


@pytest.mark.parametrize("form", [CsvFormat(), CsvFormat(mixed_headers=True)])
def test_large_file_is_split_into_multiple_partitions(
    spark, sample_dir, tmp_path, form
):
    lines = read_lines(spark, sample_dir).select(*LINE_COLUMNS)
    csv_dir = str(tmp_path / "csv")
    write_transactions(lines, csv_dir)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        loaded_df = read_transactions(spark, csv_dir, form)
        assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert_same_rows(loaded_df, lines)


def test_mixed_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "plain one.csv").write_text(
        f"\ufeff{HEADER}\r\n1,2,2024-03-10 02:30:00,MILK,1.50\r\n{HEADER}\r\n,,,,NaN\r\n"
    )
    (tmp_path / "other.csv").write_text(
        ',sales_value,"store",timestamp,basket_id,commodity_desc,household_key\n'
        '0,-2,north,2024-01-02T10:00:00,4,"NUTS, SALTED",3\n'
    )
    (tmp_path / "indexed.csv").write_text(f'"",{HEADER}\n"1",,,,,\n')
    (tmp_path / "empty.csv").write_text("")
    lines = read_transactions(spark, str(tmp_path), CsvFormat(mixed_headers=True))
    expected = [
        (*make_line(1, 2, "2024-03-10 02:30", "MILK", "1.50")[:5], None),
        (None,) * 6,
        (None,) * 6,
        (*make_line(3, 4, "2024-01-02 10:00", "NUTS, SALTED", "-2.00")[:5], "north"),
    ]
    assert lines.columns == [*LINE_COLUMNS, "store"]
    assert_same_rows(lines, expected)
    assert_same_rows(staged_rows(spark, tmp_path), lines.drop("store"))


def test_swapped_columns_are_never_read_by_position(spark, tmp_path):
    swapped_header = HEADER.replace(
        "household_key,basket_id", "basket_id,household_key"
    )
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,2,,,\n")
    (tmp_path / "b.csv").write_text(f"{swapped_header}\n2,1,,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_transactions(spark, str(tmp_path)).collect()
    assert staged_rows(spark, tmp_path) == [(1, 2, None, None, None)] * 2


@pytest.mark.parametrize("text", ["", f"{HEADER}\n"])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, text):
    (tmp_path / "lines.csv").write_text(text)
    assert staged_rows(spark, tmp_path) == []


@pytest.mark.parametrize("form", [CsvFormat(), CsvFormat(mixed_headers=True)])
def test_files_are_read_recursively(spark, tmp_path, form):
    (tmp_path / "2024").mkdir()
    for key, name in enumerate(("a.csv", "2024/b.csv")):
        (tmp_path / name).write_text(f"{HEADER}\n{key},,,,\n")
    assert rows_of(
        read_transactions(spark, str(tmp_path), form)[["household_key"]]
    ) == [(0,), (1,)]


def test_amounts_are_rounded_only_when_enabled(spark, tmp_path):
    for amount, csv_format in (
        ("1.2400", CsvFormat()),
        ("1.239", CsvFormat(round_to_cents=True)),
    ):
        (tmp_path / "lines.csv").write_text(f"{HEADER}\n,,,,{amount}\n")
        assert read_transactions(
            spark, str(tmp_path), csv_format
        ).first().sales_value == Decimal("1.24")


def test_parses_custom_timestamp_format(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        f"{HEADER}\n1,2,10/03/2024 02:30,MILK,1\n1,2,,MILK,1\n"
    )
    lines = read_transactions(
        spark, str(tmp_path), CsvFormat(time_format="dd/MM/yyyy HH:mm")
    )
    assert rows_of(lines.select("ts")) == [(None,), (datetime(2024, 3, 10, 2, 30),)]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record, complaint",
    [
        ("1,2,2023-02-29 10:00:00,MILK,1.00", "malformed timestamp: 2023-02-29"),
        ("1,2,2024-01-1,MILK,1.00", "malformed timestamp"),
        ("1,2,2024-01-01T10:00:00+02:00,MILK,1.00", "malformed timestamp"),
        ("HH1,2,2024-01-01,MILK,1.00", "malformed household_key: HH1"),
        ("1,2,2024-01-01,MILK,free", "malformed sales_value: free"),
        ("1,2,2024-01-01,MILK,1.239", "fraction of a cent: 1.239"),
        ("1,2,2024-01-01,MILK,4e-3", "fraction of a cent"),
        ("1,2,2024-01-01,MILK", "MALFORMED_RECORD"),
        ("1,2,2024-01-01,MILK,1,00", "MALFORMED_RECORD"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_fails_on_malformed_record(spark, tmp_path, ansi, record, complaint):
    ansi_conf = {"spark.sql.ansi.enabled": ansi}
    (tmp_path / "lines.csv").write_text(f"{HEADER}\n{record}\n")
    with configured(spark, ansi_conf), pytest.raises(Exception, match=complaint):
        read_transactions(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "first_line", ["1,2,2024-01-01,MILK,1.00", "household_key,timestamp"]
)
def test_rejects_file_with_missing_or_incomplete_header(spark, tmp_path, first_line):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n" * 3)
    (tmp_path / "headless.csv").write_text(f"{first_line}\n{HEADER}\n")
    with pytest.raises(ValueError, match="headless.csv"):
        staged_rows(spark, tmp_path)


def test_export_records_are_classified_by_first_validation_error(spark):
    rows = [
        ("north.csv", line_no, text) for line_no, (text, _) in enumerate(EXPORT_RECORDS)
    ]
    records = classify_records(
        create_small_dataframe(spark, rows, SCHEMAS["export_rows"])
    )
    assert_same_rows(records.select("raw_text", "status"), EXPORT_RECORDS)
    quoted_row = records.where("household_key = 7").select(*LINE_COLUMNS).first()
    assert quoted_row == (
        7,
        2,
        datetime(2024, 3, 10, 2, 30),
        ' NUTS, "SALTED" ',
        Decimal("-0.05"),
    )


def test_export_line_numbers_are_consecutive_across_partitions(
    spark, tmp_path, as_if_large
):
    raw_lines = [
        f"{number},1,2024-01-01,MILK,1.00" if number % 9 else ""
        for number in range(1, 2000)
    ]
    (tmp_path / "again").mkdir()
    for folder in (tmp_path, tmp_path / "again"):
        (folder / "north.csv").write_text("\r\n".join(raw_lines))
    names = ("north.csv", "again/north.csv")
    expected = [
        (name, *numbered)
        for name in names
        for numbered in enumerate(raw_lines, start=1)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert_same_rows(read_export_files(spark, str(tmp_path)), expected)


def test_export_file_names_are_relative_to_input_path(spark, tmp_path):
    file = tmp_path / "in box" / "monday" / "süd 1+1" / "100%.csv"
    file.parent.mkdir(parents=True)
    file.write_text("text")
    for path, delivery_folders, expected_name in (
        (f"{tmp_path}/in box/", 0, "monday/süd 1+1/100%.csv"),
        (f"file://{tmp_path}/in box", 1, "süd 1+1/100%.csv"),
        (f"{tmp_path}/in box/*/s*", 0, "monday/süd 1+1/100%.csv"),
        (str(file), 0, "100%.csv"),
    ):
        assert (
            read_export_files(spark, path, delivery_folders).first().file_name
            == expected_name
        )


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and second.startswith(shared_folder(spark))


def test_staging_cleanup_removes_only_staged_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillworth.scratch.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "lines.csv").write_text(f"{HEADER}\n1,2,,,\n")
    with staged_transactions(spark, str(tmp_path / "lines.csv")):
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["lines.csv"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimates_stay_bounded_over_many_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df.alias("again"), "id"))
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < MAX_PLAUSIBLE_SIZE_BYTES
    )
    assert rows_of(df) == [(0,), (1,), (2,)]
