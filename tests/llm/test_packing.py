"""Test that packing preserves all tokens, respects capacity and has a near-optimal sequence count."""

import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of
from tillworth.llm.configurations import solve_configuration_lp
from tillworth.llm.corpus import tokenizer_file
from tillworth.llm.linear_grouping import plan_packing
from tillworth.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillworth.llm.queries import PACKING_TOKENIZER, packed_pieces


def validate_and_count_sequences(
    placements: Iterable[tuple[int, int, int]], capacity: int
) -> int:
    """Count sequences, asserting (sequence, offset, length) placements are contiguous and fit."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert (
        list(loads) == list(range(len(loads)))
        and max(loads.values(), default=0) <= capacity
    )
    return len(loads)


def count_planned_sequences(
    lengths: Iterable[int], capacity: int, groups=512, small_share=0.25
) -> int:
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    plan = plan_packing(
        np.bincount(lengths, minlength=capacity + 1), groups, small_share
    )
    return validate_and_count_sequences(
        zip(*plan.place(np.arange(len(lengths))), lengths), capacity
    )


def optimal_sequence_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(
        optimal_sequence_count(rest, capacity, candidate) for candidate in candidates
    )


def test_query_preserves_all_document_tokens(spark, any_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in read_corpus_texts(any_corpus):
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed = packed_pieces(spark, any_corpus)
    assert packed.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    rows = rows_of(packed)
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in rows], 2048
    )
    assert num_sequences <= 1.02 * sum(row[3] for row in rows) / 2048 + 1


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), max_size=9))
def test_small_inputs_are_within_one_sequence_of_optimal(lengths):
    assert (
        count_planned_sequences(lengths, 40) <= optimal_sequence_count(lengths, 40) + 1
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 50), max_size=300), st.integers(1, 20), st.floats(0, 1))
def test_any_grouping_produces_valid_packing(lengths, groups, small_share):
    count_planned_sequences(lengths, 50, groups, small_share)


def test_configuration_lp_outperforms_best_fit():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert count_planned_sequences(lengths, 1000, small_share=1) == 1100
    assert count_planned_sequences(lengths, 1000, small_share=0.2) == 900


def test_rounding_overhead_is_at_most_one_group():
    lengths = np.random.default_rng(1).integers(513, 1500, 6000)
    unrounded_count = count_planned_sequences(lengths, 2048, groups=6000)
    assert (
        unrounded_count
        < count_planned_sequences(lengths, 2048, groups=20)
        <= unrounded_count + 6000 / 20
    )


def test_configuration_lp_meets_demands_exactly():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211])
    solution = solve_configuration_lp(sizes, demands, 100)
    assert sum(count for _, count in solution) == pytest.approx(452.25, abs=0.25)
    supplied = sum(
        np.bincount(size_indices, minlength=4) * count
        for size_indices, count in solution
    )
    np.testing.assert_allclose(supplied, demands)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.random.default_rng(2).integers(1, 10**9, 257) * (np.arange(257) > 0)
    plan = plan_packing(histogram, groups=64, small_share=0.25)
    last_ranks = np.append(plan.first_rank[1:], histogram.sum()) - 1
    assert len(plan.length) < 5000
    group_size = histogram[65:].sum() / 64
    assert (
        plan.place(last_ranks)[0].max() < histogram @ np.arange(257) / 256 + group_size
    )


def test_assembled_sequences_decode_to_original_documents(spark, as_if_large):
    path = tokenizer_file(PACKING_TOKENIZER)
    texts = [generate_text(n, 3 * n) for n in range(30)]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, texts), path, end_id=50256, capacity=64
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces, capacity=64)).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 64
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = token_ids[offset : offset + length]
    decode = Tokenizer.from_file(path).decode
    for doc_id, text in enumerate(texts):
        assert (
            decode(
                [
                    n
                    for _, token_ids in sorted(pieces_by_doc[doc_id].items())
                    for n in token_ids
                ]
            )
            == text
        )


def test_equal_length_pieces_avoid_partition_skew_and_preserve_columns(
    spark, as_if_large
):
    pieces = spark.range(9000).selectExpr("id AS doc_id", "0 AS piece", "600 AS length")
    packed = pack_pieces(with_conflicting_columns(pieces, "offset", "place"))
    assert (
        validate_and_count_sequences(
            rows_of(packed["sequence_id", "offset", "length"]), 2048
        )
        == 3000
    )
    assert rows_of(packed.select("rank", "place").distinct()) == [("theirs", "theirs")]
    assert (
        packed.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize("length", ["0", "2049", "CAST(NULL AS INT)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            )
        )
