"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All but the last stage filter ``docs`` without modifying rows.
The quality rules drop null and empty texts, deduplication drops repeated rows, and empty input
produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillworth.llm.corpus import read_corpus
from tillworth.llm.decontamination import remove_contaminated
from tillworth.llm.near_duplicates import remove_near_duplicates
from tillworth.llm.quality import remove_low_quality
from tillworth.llm.queries import packing_layout, read_training_labels
from tillworth.llm.toxicity import fit_toxicity, remove_toxic
from tillworth.scratch import new_scratch_path, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours are non-toxic."""
    return remove_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return remove_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each class of exact and near duplicates."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with the benchmark."""
    return remove_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to the shared folder for the next stage to read. Intermediate output
    is deleted once the next stage has written its own.
    """
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with ExitStack() as previous_cleanup:
        for name, stage in filter_stages:
            with ExitStack() as current_cleanup:
                stage_dir = current_cleanup.enter_context(temporary_folder(spark, name))
                docs = _write_and_read_parquet(stage(spark, docs, sf_dir), stage_dir)
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
        return _write_and_read_parquet(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        )


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
