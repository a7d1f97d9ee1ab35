"""Toxicity scoring of documents by k-nearest-neighbour search over labelled examples.

Vectors cover the full vocabulary of the examples. A few words can make a long text toxic, and plain
cosine similarity would match on topic instead, so terms associated with the toxic label are
upweighted. The examples are a bounded sample, broadcast compressed and indexed on the workers;
document frequencies are computed over all documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from tillworth.llm.arrays import to_list_array, row_indices
from tillworth.llm.bag_minhash import build_shingle_bags
from tillworth.llm.columns import valid_utf8_text, with_struct_fields
from tillworth.llm.compact import serialize_table
from tillworth.llm.neighbour_votes import (
    PREDICTION_SCHEMA,
    VOTES_SCHEMA,
    ToxicityModel,
    term_counts,
)
from tillworth.llm.words import split_and_strip_punctuation
from tillworth.llm.workers import (
    CachedBroadcast,
    apply_text_udf,
    slice_batches,
    slice_by_size,
)
from tillworth.scratch import materialize

FAMILY_SHINGLE_WORDS = 5
# Range partitioning collects a sample of the keys, so limit each vector's key to this many terms.
RANGE_KEY_TERMS = 64
# Vectors are serialized, and later weighted, in chunks of about this many terms.
TERMS_PER_PART = 2**18

# Broadcast cache, keyed by live model and then by Spark application ID.
_broadcasts: WeakKeyDictionary[ToxicityModel, dict[str, CachedBroadcast]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True, kw_only=True)
class ToxicitySettings:
    """Training settings. The model stores a weight per word for up to ``max_examples`` examples.

    A discriminative term is at least ``min_lift`` times as common in toxic examples as in clean
    ones. Such terms are upweighted; terms below the threshold stay in the vocabulary.
    """

    max_examples: int = 30_000
    min_lift: float = 8.0
    neighbours: int = 10


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the ``documents`` that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Above ``max_examples``, a deterministic uniform sample of the labelled IDs is used. Label rows
    with nulls are ignored, an ID with conflicting labels is treated as toxic, and examples are
    deduplicated. If there are no examples, or their out-of-sample votes do not predict their
    labels, every text gets the same score.
    """
    spark = documents.sparkSession
    examples = _examples(documents, labels, settings.max_examples)
    term_stats = _count_terms_by_label(examples)
    terms = _select_discriminative_terms(examples, term_stats, settings)
    vocabulary = _vocabulary(term_stats, terms)
    vocabulary_broadcast = CachedBroadcast(spark, vocabulary, "zstd")
    idf = _inverse_document_frequencies(
        documents, vocabulary_broadcast, len(vocabulary)
    )
    vectors = _build_distinct_vectors(examples, vocabulary_broadcast)
    model = ToxicityModel(
        vocabulary, len(terms), idf, _packed(vectors), settings.neighbours
    )
    model.calibrate(_collect_out_of_sample_votes(vectors, model))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (score >= 0.5) and evidence for each full ``text``.

    The evidence is the discriminative ``terms`` in the text and the ``neighbours`` that voted,
    nearest first. The score depends only on the text. A text that shares no word with any example,
    such as a null or empty one, has no neighbours and gets the zero-vote baseline score. Returns
    one row per input row, overwriting existing columns with the same names.
    """
    broadcast = _get_model_broadcast(documents.sparkSession, model)
    curve = model.curve
    prediction = apply_text_udf(
        lambda texts: broadcast.value.judge(texts, curve), PREDICTION_SCHEMA
    )
    return with_struct_fields(documents, prediction)


def remove_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``documents`` that :func:`score_toxicity` predicts as clean, unchanged."""
    rows = documents.select(struct("*").alias("row"), "text")
    return score_toxicity(rows, model).where("predicted = 0").select("row.*")


def _get_model_broadcast(
    spark: SparkSession, model: ToxicityModel
) -> CachedBroadcast[ToxicityModel]:
    """Get or create the model's broadcast. Calibration also uses it, so its curve may be stale."""
    cache = _broadcasts.setdefault(model, {})
    app_id = spark.sparkContext.applicationId
    if app_id not in cache:
        cache[app_id] = CachedBroadcast(spark, model, "zstd")
    return cache[app_id]


def _examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of (``doc_id``, ``toxic``, ``text``), one per label and family.

    A family is a group of texts with the same minimum shingle hash, which most near-duplicates
    share. Without deduplication, every rare word they have in common would look toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("long")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)

    def compute_min_shingle(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, FAMILY_SHINGLE_WORDS)
        return pa.array(bags.shingles[bags.offsets[:-1]].view(np.int64))

    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    family = apply_text_udf(compute_min_shingle, "long").alias("family")
    candidates = texts.join(F.broadcast(sample), "doc_id").select("*", family)
    # Keep one text per ID so that the sample size bounds the number of examples.
    per_id = candidates.groupBy("doc_id", "toxic").agg(
        F.min("text_hash").alias("text_hash"),
        min_by("family", "text_hash").alias("family"),
    )
    first = F.min(struct("text_hash", "doc_id")).alias("first")
    selected_keys = (
        per_id.groupBy("family", "toxic").agg(first).select("first.*", "toxic")
    )
    examples = texts.join(
        F.broadcast(materialize(selected_keys)), ["doc_id", "text_hash"]
    )
    return materialize(examples.dropDuplicates(["doc_id"]).drop("text_hash"))


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``term``."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_and_strip_punctuation(batch["text"])
            encoded = words.spellings.dictionary_encode()
            pair_keys = np.sort(
                row_indices(words.offsets) << 32 | encoded.indices.to_numpy()
            )
            rows, term_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], 1 << 32
            )
            counts = np.bincount(
                2 * term_ids + batch["toxic"].to_numpy()[rows],
                minlength=2 * len(encoded.dictionary),
            )
            clean, toxic = counts.reshape(-1, 2).T
            yield pa.record_batch(
                {"term": encoded.dictionary, "clean": clean, "toxic": toxic}
            )

    partial_counts = examples.mapInArrow(
        count_documents, "term binary, clean long, toxic long"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    return materialize(partial_counts.groupBy("term").agg(*sums))


def _select_discriminative_terms(
    examples: DataFrame, term_stats: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select toxic terms by lift and a G-test corrected for multiple testing, strongest first."""
    totals = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    if not all(totals.values()):
        return pa.array([], pa.binary())
    counts = term_stats.where("clean + toxic > 2")

    doc_freq = col("clean") + col("toxic")
    num_docs = totals[0] + totals[1]
    statistic = lit(0.0)
    for with_term, total in ((col("clean"), totals[0]), (col("toxic"), totals[1])):
        for observed, marginal in (
            (with_term, doc_freq),
            (total - with_term, num_docs - doc_freq),
        ):
            log_ratio = log(try_divide(observed, marginal * (total / num_docs)))
            statistic += 2 * observed * coalesce(log_ratio, lit(0.0))
    meets_min_lift = (
        col("toxic") / totals[1] >= settings.min_lift * col("clean") / totals[0]
    )
    selected = counts.where(
        meets_min_lift & (statistic > 2 * math.log(counts.count() + 1))
    )
    terms = selected.orderBy(statistic.desc(), "term").toArrow()["term"]
    return terms.combine_chunks().cast(pa.binary())


def _vocabulary(term_stats: DataFrame, toxic_terms: pa.Array) -> pa.Array:
    """Return ``toxic_terms`` followed by all other terms in descending document frequency."""
    ordered = term_stats.orderBy((col("clean") + col("toxic")).desc(), "term").select(
        "term"
    )
    terms = ordered.toArrow()["term"].combine_chunks().cast(pa.binary())
    return pa.concat_arrays(
        [toxic_terms, terms.filter(pc.invert(pc.is_in(terms, toxic_terms)))]
    )


def _inverse_document_frequencies(
    documents: DataFrame, vocabulary: CachedBroadcast[pa.Array], vocabulary_size: int
) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(vocabulary_size + 1, np.int64)
        for batch in slice_batches(batches):
            np.add.at(doc_freqs, term_counts(batch["text"], vocabulary.value).terms, 1)
            doc_freqs[-1] += len(batch)
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": nonzero, "holders": doc_freqs[nonzero]})

    texts = documents.select(valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(count_documents, "term long, holders long")
    terms, counts = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.zeros(vocabulary_size + 1)
    doc_freqs[terms.to_numpy()] = counts.to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _build_distinct_vectors(
    examples: DataFrame, vocabulary: CachedBroadcast[pa.Array]
) -> DataFrame:
    """Convert the examples to the distinct term-count vectors :class:`ToxicityModel` expects."""

    def count_terms(texts: pa.Array) -> pa.Array:
        counts = term_counts(texts, vocabulary.value)
        rows = row_indices(counts.offsets)
        lists = [
            to_list_array(flat.astype(np.int32), rows, len(texts))
            for flat in counts[:2]
        ]
        return pa.StructArray.from_arrays(lists, ["terms", "counts"])

    vectors = with_struct_fields(
        examples, apply_text_udf(count_terms, "terms array<int>, counts array<int>")
    )
    distinct = vectors.groupBy("terms", "counts").agg(
        F.sum("toxic").alias("toxic"),
        F.sum(1 - col("toxic")).alias("clean"),
        F.min("doc_id").cast("long").alias("doc_id"),
    )
    return materialize(distinct)


def _packed(vectors: DataFrame) -> list[bytes]:
    """Collect ``vectors`` as compressed chunks, sorted so similar vectors share an index block."""

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            for rows in slice_by_size(sizes, TERMS_PER_PART, len(batch)):
                yield pa.record_batch({"part": [serialize_table(batch[rows])]})

    partitioned = vectors.repartitionByRange(F.slice("terms", 1, RANGE_KEY_TERMS))
    chunks = partitioned.sortWithinPartitions("terms", "counts").mapInArrow(
        serialize_chunks, "part binary"
    )
    return [row.part for row in chunks.collect()]


def _collect_out_of_sample_votes(vectors: DataFrame, model: ToxicityModel) -> pa.Table:
    broadcast = _get_model_broadcast(vectors.sparkSession, model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield broadcast.value.votes_of_others(batch)

    return vectors.mapInArrow(compute_votes, VOTES_SCHEMA).toArrow().sort_by("doc_id")
