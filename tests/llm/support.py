"""Synthetic test texts and helpers for building corpus tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworth.reporting import create_small_dataframe
from tillworth.sources.warehouse import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  Two\tthree\r\n\r\nfour, five.\n",
    "it's 12,5 % <b>bold</b> & more... | #tag",
    "İstanbul ΟΔΟΣ Straße é 語語 🙂🙂 a b  c　\nd\x85 e",
    "nul \x00 byte <|endoftext|> and \n <|endoftext|>.",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate ten-word sentences in which a third of the words are English stop words."""
    rng = random.Random(seed)
    words = [
        rng.choice(("the", "of", "and", "to", "in") if i % 3 == 0 else WORDS)
        for i in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize()
        for start in range(0, num_words, 10)
    ]
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with unusual or very long text and null or duplicate IDs and rows."""
    duplicate_text = generate_text(1)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(2, 40_000)),
        *[(100, duplicate_text)] * 3,
        (100, generate_text(3)),
        (101, duplicate_text),
        (None, generate_text(4)),
        *[(None, None)] * 2,
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable, text_col: str = "text"
) -> DataFrame:
    """Create a (doc_id, text) DataFrame. Texts without an ID use their zero-based index."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, records, f"doc_id long, {text_col} string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output and internal columns."""
    internal_cols = "row rank size digest item node root count hits key _range _salt _pieces".split()
    extra_cols = dict.fromkeys([*internal_cols, "with.dot", "with space", *names])
    return df.select("*", *[lit("theirs").alias(name) for name in extra_cols])


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables. Omitted tables are empty, and omitted trailing columns are null."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, get_table_path(str(output_dir), name))
    return str(output_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def read_corpus_texts(data_dir: str) -> list[tuple]:
    """Read the (doc_id, text) rows from a corpus directory."""
    table = pq.read_table(
        get_table_path(data_dir, "documents"), columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
