"""Moore-Lewis cross-entropy difference: score each document by its similarity to a target corpus
relative to the background corpus.

Two n-gram models with the same order, smoothing and vocabulary are estimated, one on the target and
one on all documents. Every n-gram in the corpus is counted, without pruning. Texts are stored as
chunks of tokens. Each chunk's distinct n-grams are shuffled for aggregation, and the totals are
shuffled back so that each text is scored within a single task. The most frequent rows of the
vocabulary table are broadcast, and the rest are joined.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillworth.llm.columns import valid_utf8_text
from tillworth.llm.gram_buckets import (
    compute_bucket_boundaries,
    resolve_open_words,
    unpack_texts,
    tokenize_into_chunks,
)
from tillworth.llm.gram_counts import (
    CorpusCounts,
    get_chunk_lookups,
    count_grams,
    collect_boundary_histories,
)
from tillworth.llm.ngram_losses import LOSS_UNITS_PER_BIT, ChunkGrams
from tillworth.llm.ngrams import (
    GramCode,
    collect_vocabulary,
    build_vocabulary,
    token_counts,
)
from tillworth.llm.workers import CachedBroadcast
from tillworth.scratch import materialize, temporary_folder

_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
# Rows are megabytes each, and by default Parquet buffers 100 rows before checking their size.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}
# An n-gram is packed into 63 bits, so higher orders would allow only a few thousand words.
MAX_ORDER = 4


@dataclass(frozen=True, kw_only=True)
class NgramSettings:
    """Settings shared by both models. The ``broadcast_`` limits affect performance, not scores.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target; all
    others map to a single unknown token. Smoothing is interpolated absolute discounting. An
    ``order`` of 2 supports two billion words, 3 supports two million and 4 supports 32,766. A
    larger vocabulary raises ``ValueError`` and is never truncated.

    The ``broadcast_words`` most frequent words are broadcast, and the rest are joined. The n-grams
    broadcast as bucket boundaries are chosen from a sample of at most ``broadcast_grams``, unless
    a larger sample is needed to balance the buckets.
    """

    order: int = 2
    min_count: int = 2
    discount: float = 0.7
    broadcast_words: int = 1_000_000
    broadcast_grams: int = 1_000_000

    def __post_init__(self):
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        if not 0 < self.discount <= 1:
            raise ValueError("discount must be above 0 and at most 1")


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame | Column,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Score each full ``text`` against ``target``, a separate corpus or a filter on ``documents``.

    Returns one row per document with ``doc_id``, ``n_tokens``, ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. Lower scores are more
    similar to the target. Tokens in a model's training data are scored with leave-one-out counts,
    so rows inside and outside the target are comparable.

    Tokens are the lowercased words plus an end-of-text marker, so a null or empty text has one
    token. An empty target yields an empty vocabulary and a uniform target model. Duplicate rows
    all count towards the models and are all returned, even with a null ``doc_id``. Other columns
    are ignored.

    The documents are read once and the target twice, so persist them first if they are expensive
    to compute. Scores are computed eagerly and materialized in the shared folder.
    """
    in_target = lit(False)
    if target_is_subset := isinstance(target, Column):
        in_target = target.eqNullSafe(True)
        target = documents.where(target)
    texts = documents.select(
        col("doc_id").cast("long"),
        in_target.alias("member"),
        lit(True).alias("scored"),
        valid_utf8_text().alias("text"),
    )
    if not target_is_subset:
        texts = texts.union(
            target.select(lit(None), lit(True), lit(False), valid_utf8_text())
        )
    vocabulary_df = build_vocabulary(target, settings.min_count)
    vocabulary = collect_vocabulary(
        vocabulary_df, settings.order, settings.broadcast_words
    )
    encoder = vocabulary.code
    chunks = tokenize_into_chunks(texts, vocabulary)
    with ExitStack() as cleanup_stack:
        with ExitStack() as staging_stack:
            if vocabulary.needs_join:
                chunks = _write_temp_table(chunks, "open-chunks", staging_stack)
                chunks = resolve_open_words(chunks, vocabulary_df, vocabulary)
            chunks = _write_temp_table(chunks, "token-chunks", cleanup_stack)
        boundaries = compute_bucket_boundaries(
            chunks, encoder, settings.broadcast_grams
        )
        counts_df = _write_temp_table(
            count_grams(chunks, encoder, boundaries), "ngram-counts", cleanup_stack
        )
        return materialize(
            _score_chunks(chunks, counts_df, encoder, boundaries, settings.discount)
        )


def _write_temp_table(
    df: DataFrame, purpose: str, cleanup_stack: ExitStack
) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Valid until ``cleanup_stack`` closes."""
    folder = cleanup_stack.enter_context(temporary_folder(df.sparkSession, purpose))
    df.write.options(**_LARGE_ROW_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _score_chunks(
    chunks: DataFrame,
    counts_df: DataFrame,
    encoder: GramCode,
    boundaries: np.ndarray,
    discount: float,
) -> DataFrame:
    """Cogroup each chunk with its n-gram counts and score its texts."""
    boundary_histories = CachedBroadcast(
        chunks.sparkSession, collect_boundary_histories(counts_df)
    )

    def score_chunk(chunk: pa.Table, lookups: pa.Table) -> pa.Table:
        texts = unpack_texts(chunk["texts"][0])
        grams = ChunkGrams(texts, encoder)
        n_tokens = token_counts(texts)
        counts = CorpusCounts(
            grams.distinct, lookups, encoder, boundaries, boundary_histories.value
        )
        nonmember_loss, member_loss = (
            grams.losses(counts, "target", held_out, discount) for held_out in (0, 1)
        )
        target_loss = np.where(texts["member"].to_numpy(), member_loss, nonmember_loss)
        background_loss = grams.losses(counts, "background", 1, discount)
        sums = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        means = {
            name: loss / (n_tokens * float(LOSS_UNITS_PER_BIT))
            for name, loss in sums.items()
        }
        scores = pa.table({"doc_id": texts["doc_id"], "n_tokens": n_tokens} | means)
        return scores.filter(texts["scored"])

    grouped_chunks = chunks.select("chunk", "texts").groupBy("chunk")
    cogrouped = grouped_chunks.cogroup(get_chunk_lookups(counts_df).groupBy("chunk"))
    return cogrouped.applyInArrow(score_chunk, _SCORE_SCHEMA)
