"""Test the distributed n-gram models against an in-memory reference implementation."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, with_read_counter, rows_of
from tests.test_batch_costs import event_log
from tillworth.llm import queries
from tillworth.llm.corpus import read_corpus
from tillworth.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tillworth.llm.ngrams import Vocabulary
from tillworth.llm.queries import cross_entropy_scores

ASCII_ONLY = {ord("é"): "e", ord("ö"): "o"}
ROWS = [
    (
        doc_id,
        text and text[:3000].translate(ASCII_ONLY).encode("ascii", "ignore").decode(),
    )
    for doc_id, text in [
        *edge_case_rows(),
        *[(200 + seed, generate_text(seed)) for seed in range(10)],
    ]
]


def tokenize(text: str | None) -> list[str]:
    return re.findall("[a-z0-9]+", (text or "").lower())


class ReferenceNgramModel:
    def __init__(self, texts: list, vocabulary: set[str], settings: NgramSettings):
        self.known = vocabulary
        self.settings = settings
        self.after = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(settings.order):
                self.after[ngram[start:-1]][ngram[-1]] += 1

    def grams(self, text: str | None) -> list[tuple]:
        order = self.settings.order
        words = [word if word in self.known else "?" for word in tokenize(text)]
        tokens = ["|"] * (order - 1) + words + ["|"]
        return [tuple(tokens[start : start + order]) for start in range(len(words) + 1)]

    def probability(self, ngram: tuple, held_out_count: int) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.after[ngram[:-1]] - Counter({ngram[-1]: held_out_count})
        backoff_prob = self.probability(ngram[1:], held_out_count)
        discount = self.settings.discount
        if not counts:
            return backoff_prob
        discounted_count = max(counts[ngram[-1]] - discount, 0)
        return (
            discounted_count + discount * len(counts) * backoff_prob
        ) / counts.total()

    def loss(self, text: str | None, held_out_count: int) -> float:
        losses = [
            -math.log2(self.probability(ngram, held_out_count))
            for ngram in self.grams(text)
        ]
        return sum(losses) / len(losses)


def compute_reference_scores(
    rows: list, target_texts: list, target_rows: list, settings: NgramSettings
) -> list:
    counts = Counter(word for text in target_texts for word in tokenize(text))
    vocabulary = {word for word, n in counts.items() if n >= settings.min_count}
    target_model = ReferenceNgramModel(target_texts, vocabulary, settings)
    corpus_model = ReferenceNgramModel([text for _, text in rows], vocabulary, settings)
    losses = [
        (target_model.loss(row[1], row in target_rows), corpus_model.loss(row[1], 1))
        for row in rows
    ]
    return [
        (row[0], len(tokenize(row[1])) + 1, a, b, a - b)
        for row, (a, b) in zip(rows, losses)
    ]


@pytest.mark.parametrize("order, broadcast_grams", [(1, 0), (2, 40), (3, 10**6)])
def test_scores_match_reference_with_subset_target(spark, order, broadcast_grams):
    settings = NgramSettings(
        order=order, broadcast_words=60, broadcast_grams=broadcast_grams
    )
    documents = with_conflicting_columns(
        create_documents_df(spark, ROWS), "score", "gram", "member"
    )
    target_rows = [row for row in ROWS if (row[0] or 0) > 100]
    expected = compute_reference_scores(
        ROWS, [text for _, text in target_rows], target_rows, settings
    )
    scores = cross_entropy_difference(documents, col("doc_id") > 100, settings)
    assert_same_rows(scores, expected, absolute=2e-6)


@pytest.mark.parametrize(
    "target", [[], [None, generate_text(50, 240).translate(ASCII_ONLY)]]
)
def test_scores_match_reference_with_external_target(spark, as_if_large, target):
    settings = NgramSettings(broadcast_grams=10)
    documents = create_documents_df(spark, ROWS)
    target_documents = create_documents_df(spark, target)
    scores = cross_entropy_difference(documents, target_documents, settings)
    assert_same_rows(
        scores, compute_reference_scores(ROWS, target, [], settings), absolute=2e-6
    )


def test_large_vocabulary_includes_rarest_words(spark):
    target = [" ".join(f"w{i:05d}" for i in range(33_000))] * 2
    rows = [
        (1, "w32997 w32998 w32999"),
        (2, "w32999 w32998 w32997"),
        (3, "never seen before"),
    ]
    scores = cross_entropy_difference(
        create_documents_df(spark, rows), create_documents_df(spark, target)
    )
    assert_same_rows(
        scores,
        compute_reference_scores(rows, target, [], NgramSettings()),
        absolute=2e-6,
    )


def test_scores_are_independent_of_broadcast_word_limit(spark, as_if_large):
    documents = create_documents_df(spark, ROWS)
    target_documents = create_documents_df(spark, ROWS[-12:])
    join_scores, broadcast_scores = (
        cross_entropy_difference(
            documents, target_documents, NgramSettings(broadcast_words=limit)
        ).collect()
        for limit in (0, 10**6)
    )
    assert Counter(join_scores) == Counter(broadcast_scores)


def test_scores_are_independent_of_bucket_and_block_size(spark, monkeypatch):
    monkeypatch.setattr("tillworth.llm.gram_buckets.TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr("tillworth.llm.gram_buckets.ROWS_AT_ONCE", 1)
    settings = NgramSettings(broadcast_grams=5)
    target_rows = ROWS[-10:]
    expected = compute_reference_scores(
        ROWS, [text for _, text in target_rows], target_rows, settings
    )
    scores = cross_entropy_difference(
        create_documents_df(spark, ROWS), col("doc_id") >= 200, settings
    )
    assert_same_rows(scores, expected, absolute=2e-6)


def test_bytes_written_per_rare_token_are_bounded(spark, tmp_path):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(1000)]
    documents = create_documents_df(
        spark, [" ".join(rng.choices(words, k=2000)) for _ in range(200)]
    )
    settings = NgramSettings(broadcast_grams=0)
    with event_log(spark, tmp_path / "log"):
        cross_entropy_difference(documents, col("doc_id") < 100, settings).collect()
    events = map(json.loads, (tmp_path / "log" / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    output_bytes = sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics)
    assert shuffle_bytes + output_bytes < 16 * 200 * 2000


def test_shuffle_size_grows_at_most_linearly_with_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillworth.llm.gram_buckets.TEXT_BYTES_PER_BUCKET", 100_000)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(1000)]
    settings = NgramSettings(broadcast_grams=100_000)
    shuffle_bytes = {}
    for num_partitions in (1, 5):
        texts = [
            " ".join(rng.choices(words, k=200)) for _ in range(400 * num_partitions)
        ]
        documents = create_documents_df(spark, texts).coalesce(num_partitions)
        with event_log(spark, log_dir := tmp_path / f"log-{num_partitions}"):
            scores = cross_entropy_difference(
                documents, col("doc_id") % 2 == 0, settings
            )
            assert len(scores.collect()) == len(texts)
        events = map(json.loads, (log_dir / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        shuffle_writes = [task["Shuffle Write Metrics"] for task in task_metrics]
        shuffle_bytes[num_partitions] = sum(
            write["Shuffle Bytes Written"] for write in shuffle_writes
        )
    assert shuffle_bytes[5] < 6 * shuffle_bytes[1]


def test_counts_ngrams_across_buckets_at_max_bit_width(spark, monkeypatch):
    monkeypatch.setattr("tillworth.llm.ngrams.GramCode.bits", 21)
    monkeypatch.setattr("tillworth.llm.gram_buckets.TEXT_BYTES_PER_BUCKET", 200)
    settings = NgramSettings(order=3)
    target_rows = ROWS[-10:]
    expected = compute_reference_scores(
        ROWS, [text for _, text in target_rows], target_rows, settings
    )
    scores = cross_entropy_difference(
        create_documents_df(spark, ROWS), col("doc_id") >= 200, settings
    )
    assert_same_rows(scores, expected, absolute=2e-6)


def test_rejects_vocabulary_too_large_for_ngram_encoding():
    with pytest.raises(ValueError, match="63 bits"):
        Vocabulary(pa.array([], pa.binary()), size=2**21 - 1, order=3)


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [generate_text(1), generate_text(2)],
        {"the", "of", "and"},
        NgramSettings(order=3),
    )
    for context in (("|", "|"), ("?", "the"), ("of", "of")):
        probabilities = [
            model.probability((*context, token), 0)
            for token in (*model.known, "?", "|")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, medium_dir
):
    labels = read_corpus(spark, medium_dir, "labels")
    labelled = read_corpus(spark, medium_dir).join(labels, "doc_id")
    scores = cross_entropy_difference(labelled, expr("quality = 1 AND doc_id % 2 = 0"))
    held_out = scores.join(labelled, "doc_id").where("doc_id % 2 = 1").toPandas()
    high_quality, low_quality = (
        held_out.score[held_out.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (high_quality[:, None] < low_quality).mean() > 0.7


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_query_scores_every_row(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = rows_of(cross_entropy_scores(spark, data_dir))
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in read_corpus_texts(data_dir)]
    )
    assert all(math.isfinite(row[-1]) for row in rows)


def test_reads_documents_once_when_labels_are_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    documents, read_counter = with_read_counter(create_documents_df(spark, ROWS))
    labels = spark.range(200, 300).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    duplicated_labels = labels.withColumn(
        "text", explode(lit(["first rater", "second rater"]))
    )
    tables = {"documents": documents, "labels": duplicated_labels}
    monkeypatch.setattr(
        queries, "read_corpus", lambda _, __, name="documents": tables[name]
    )
    target_rows = [row for row in ROWS if (row[0] or 0) >= 200]
    expected = compute_reference_scores(
        ROWS, [text for _, text in target_rows], target_rows, NgramSettings()
    )
    assert_same_rows(cross_entropy_scores(spark, "unused"), expected, absolute=2e-6)
    assert read_counter.value == len(ROWS)


@pytest.mark.parametrize("change", [{"order": 5}, {"order": 0}, {"discount": 0}])
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(NgramSettings(), **change)
