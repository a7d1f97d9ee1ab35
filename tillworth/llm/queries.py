"""Predefined corpus queries. Each applies one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
)

from tillworth.llm.columns import text_or_empty
from tillworth.llm.corpus import read_corpus, tokenizer_file
from tillworth.llm.cross_entropy import cross_entropy_difference
from tillworth.llm.decontamination import find_contamination
from tillworth.llm.extraction import extract_main_text
from tillworth.llm.licenses import scan_licenses
from tillworth.llm.near_duplicates import near_duplicate_classes
from tillworth.llm.packing import tokenize_into_pieces, pack_pieces
from tillworth.llm.quality import BASE_RULES, evaluate_quality
from tillworth.llm.records import read_token_records, write_token_records
from tillworth.llm.sharding import assign_shards
from tillworth.llm.toxicity import fit_toxicity, score_toxicity
from tillworth.operators.joins import lookup_join
from tillworth.scratch import materialize, new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 1
NUM_SHARDS = 16
NUM_FOLDS = 5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and failed rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the matching sentences."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled high quality."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    high_quality_df = materialize(labels.where("quality = 1").distinct())
    labelled_df = lookup_join(
        documents, high_quality_df, ["doc_id"], "left", skewed=False, reused=True
    )
    return cross_entropy_difference(labelled_df, col("quality") == 1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, holding out 20% of the labels."""
    documents = read_corpus(spark, data_dir)
    model = fit_toxicity(documents, read_training_labels(spark, data_dir))
    nearest = get("neighbours", 0)
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        "predicted",
        array_join("terms", ",").alias("terms"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size; identical texts share a shard."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded_df = assign_shards(
        read_corpus(spark, data_dir), NUM_SHARDS, keep=["doc_id", checksum]
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Balancing by size does not guarantee stable assignments when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's tokens to record files, then read them back and checksum them."""
    output_dir = new_scratch_path(spark, "token-records")
    documents = read_corpus(spark, data_dir)
    write_token_records(
        documents, output_dir, tokenizer_file(RECORD_TOKENIZER), RECORD_END_ID
    )
    records = read_token_records(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        documents, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set reserved for evaluation."""
    return read_corpus(spark, data_dir, "labels").where(~_is_holdout())


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        0
    )
