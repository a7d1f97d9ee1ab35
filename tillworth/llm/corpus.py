"""Read corpus tables and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillworth.sources.warehouse import get_table_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns. The operators use the following:

    - ``documents``: ``doc_id``, ``text``;
    - ``labels``, for some documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1;
    - ``benchmark``: ``item_id``, ``text``;
    - ``pages``: ``page_id``, ``url``, ``html``.
    """
    return spark.read.parquet(get_table_path(data_dir, table_name))


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
