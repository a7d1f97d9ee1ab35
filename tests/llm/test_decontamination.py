"""Test Wu-Manber search against brute force, and edge cases of the contamination rule."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    WORDS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of
from tillworth.llm import wu_manber
from tillworth.llm.corpus import read_corpus
from tillworth.llm.decontamination import find_contamination, remove_contaminated
from tillworth.llm.queries import benchmark_contamination
from tillworth.llm.queries_sql import BENCHMARK_CONTAMINATION
from tillworth.llm.wu_manber import WuManber
from tillworth.reporting import create_small_dataframe

ITEM_WORDS = [f"item{i}" for i in range(20)]


def create_benchmark_df(spark, *items: tuple):
    return create_small_dataframe(spark, items, "item_id long, text string")


def test_query_matches_reference_sql(spark, any_corpus):
    result = benchmark_contamination(spark, any_corpus).toArrow()
    expected = run_corpus_sql(any_corpus, BENCHMARK_CONTAMINATION)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 14),
    st.integers(2, 30),
    st.sampled_from([2, 24]),
)
def test_wu_manber_matches_brute_force(seed, length, alphabet_size, table_bits):
    rng = np.random.default_rng(seed)
    words = rng.integers(-1, alphabet_size, rng.integers(0, 900))
    pattern_words = np.append(words[250:290], rng.integers(0, alphabet_size, 20))
    starts = np.arange(0, len(pattern_words) - length + 1, 3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(wu_manber, "MAX_TABLE_BITS", table_bits)
        matches = WuManber(pattern_words, starts, length).find(words)
    patterns = [pattern_words[start : start + length].tolist() for start in starts]
    expected = [
        (position, pattern_id)
        for position in range(len(words))
        for pattern_id, pattern in enumerate(patterns)
        if words[position : position + length].tolist() == pattern
    ]
    assert sorted(zip(*matches)) == expected


def test_matched_words_are_counted_once_and_merged_into_spans(spark):
    benchmark = create_benchmark_df(
        spark, (10, " ".join(ITEM_WORDS)), (9, "Short, item!"), (None, "nameless")
    )
    texts = [
        "lead " + "-".join(ITEM_WORDS[2:17]).upper() + " gap short item",
        " ".join(ITEM_WORDS[:12]),
        " ".join(ITEM_WORDS[12:]) + " short",
        "item nameless",
        "SHORT itém",
    ]
    result = (
        find_contamination(create_documents_df(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[2:] for row in result] == [
        (19, 17, [(1, 16), (17, 19)], ["10", "9"], True),
        (12, 0, [], [], False),
        (9, 0, [], [], False),
        (2, 1, [(1, 2)], [], True),
        (2, 0, [], [], False),
    ]


def test_removes_document_at_five_percent_overlap(spark):
    texts = [
        " ".join(ITEM_WORDS[:13] + WORDS[:num_clean_words])
        for num_clean_words in (247, 248)
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, texts), "contaminated", "n_hit"
    )
    decontaminated = remove_contaminated(
        documents, create_benchmark_df(spark, (1, " ".join(ITEM_WORDS)))
    )
    assert decontaminated.columns == documents.columns
    assert_same_rows(decontaminated, documents.where("doc_id = 1"))


def test_finds_match_at_end_of_very_long_text(spark):
    documents = create_documents_df(
        spark, [f"{generate_text(1, 500_000)} {' '.join(ITEM_WORDS)}"]
    )
    result = find_contamination(
        documents, create_benchmark_df(spark, (1, " ".join(ITEM_WORDS)))
    )
    assert result.first().spans == [(500_000, 500_020)]


def test_chunking_benchmark_does_not_change_result(spark, sample_dir, as_if_large):
    corpus = read_corpus(spark, sample_dir)
    documents = with_conflicting_columns(corpus.union(corpus), "positions", "N_WORDS")
    benchmark = read_corpus(spark, sample_dir, "benchmark")
    unchunked = find_contamination(documents, benchmark)
    chunked = find_contamination(documents, benchmark, portion_bytes=3500)
    assert chunked.columns == unchunked.columns
    assert sorted(chunked.collect()) == sorted(unchunked.collect())
    assert (True,) in rows_of(unchunked.select("contaminated"))
