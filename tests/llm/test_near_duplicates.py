"""Test near-duplicate classes against brute force, and the statistics of MinHash signatures."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, sequence

from tests.llm.support import (
    WORDS,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, with_read_counter, rows_of
from tillworth.llm import overlap
from tillworth.llm.arrays import mix64
from tillworth.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from tillworth.llm.components import connected_components
from tillworth.llm.near_duplicates import (
    SimilaritySettings,
    near_duplicate_classes,
    remove_near_duplicates,
)
from tillworth.llm.overlap import find_bridging_edges
from tillworth.llm.queries import near_duplicates
from tillworth.reporting import create_small_dataframe

SETS_SCHEMA = "node long, root long, elements array<long>"


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return Fraction(intersection, left.total() + right.total() - intersection)


def find_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    bags = [count_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if weighted_jaccard(bags[a], bags[b]) >= Fraction(4, 5)
    ]
    classes = []
    for (doc_id, _), component in zip(rows, find_components(len(rows), edges)):
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        classes.append((doc_id, min(ids, default=None), len(component)))
    return classes


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def test_query_matches_brute_force(spark, any_corpus):
    assert_same_rows(
        near_duplicates(spark, any_corpus),
        brute_force_classes(read_corpus_texts(any_corpus)),
    )


def test_clusters_chains_and_shared_passages_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    passage = generate_text(2, 100)
    cluster = [
        apply_random_edits(generate_text(1, 150), rng.randrange(6), rng)
        for _ in range(150)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(100 + n, rng.randrange(5, 60))}" for n in range(80)
    ]
    chain = [generate_text(3, 200)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    # These texts have the same shingles with different frequencies.
    repetitive_texts = [" ".join(WORDS[:7] * repeats) for repeats in (10, 12, 30)]
    boundary_texts = [
        " ".join(WORDS[100 : 104 + num_shingles]) for num_shingles in (100, 80, 63)
    ]
    texts = [*cluster, *overlapping_texts, *chain, *repetitive_texts, *boundary_texts]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_classes(create_documents_df(spark, rows)),
        brute_force_classes(rows),
    )


def test_keeps_only_first_row_of_each_class(spark):
    rows = [
        *edge_case_rows(),
        (7000, generate_text(9) + " too"),
        (None, generate_text(9)),
        (7001, generate_text(9).upper()),
    ]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "class_id", "class_size"
    )
    deduplicated = remove_near_duplicates(documents)
    expected = {row for row in rows if row[0] not in (1, 2, 101, 7001, None)} | {
        (None, generate_text(4))
    }
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.where("class_id = 'theirs'").select("doc_id", "text"), expected
    )


def test_large_corpus_is_scanned_only_for_signatures_verification_and_filtering(
    spark, as_if_large
):
    texts = [
        generate_text(1),
        generate_text(1),
        f"{generate_text(1)} too",
        generate_text(2),
    ]
    documents, read_counter = with_read_counter(create_documents_df(spark, texts))
    assert_same_rows(remove_near_duplicates(documents), [(0, texts[0]), (3, texts[3])])
    assert read_counter.value == 3 * len(texts)


@pytest.mark.parametrize("heaviest", [1, 6, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(heaviest):
    rng = np.random.default_rng(heaviest)
    elements = np.append(np.arange(30), np.arange(10, 40))
    weights = rng.integers(1, heaviest + 1, 60)
    left, right = (
        Counter(dict(zip(elements[s], weights[s].tolist()))) for s in np.s_[:30, 30:]
    )
    bags = Bags(mix64(elements.astype(np.uint64)), weights, np.array([0, 30, 60]))
    left_sig, right_sig = compute_signatures(bags, 20_000)
    assert (left_sig == right_sig).mean() == pytest.approx(
        float(weighted_jaccard(left, right)), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([text or "" for _, text in edge_case_rows()] + ["la " * 3000])
    batched = compute_signatures(build_shingle_bags(texts, 5), 64)
    unbatched = [
        compute_signatures(build_shingle_bags(texts[n : n + 1], 5), 64)[0]
        for n in range(len(texts))
    ]
    np.testing.assert_array_equal(batched, unbatched)


def test_bridging_edges_preserve_connectivity_across_steps_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "TILE_ROWS", 5)
    monkeypatch.setattr(overlap, "PARTNER_GROWTH", 5)
    rng = random.Random(2)
    rows = [
        (node, node // 2, rng.sample(range(17), rng.randint(8, 12)))
        for node in range(120)
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if weighted_jaccard(Counter(a[2]), Counter(b[2])) >= Fraction(4, 5)
    ]
    edges_by_step = list(
        map(
            rows_of,
            find_bridging_edges(create_small_dataframe(spark, rows, SETS_SCHEMA), 0.8),
        )
    )
    assert len(edges_by_step) > 1 and find_components(
        60, edges_by_step[0]
    ) != find_components(60, expected)
    assert find_components(60, sum(edges_by_step, [])) == find_components(60, expected)


def test_connects_cluster_near_threshold_without_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [(node, node, rng.sample(range(100), 88)) for node in range(3000)]
    with mock.patch.object(
        overlap, "verified_links", wraps=overlap.verified_links
    ) as verify_spy:
        edges_by_step = list(
            map(
                rows_of,
                find_bridging_edges(
                    create_small_dataframe(spark, rows, SETS_SCHEMA), 0.8
                ),
            )
        )
    assert len(find_components(3000, sum(edges_by_step, []))[0]) == 3000
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 3000 * 100


def test_large_overlap_below_threshold_yields_no_pairs(spark):
    unique_elements = sequence(-col("id") * 15 - 15, -col("id") * 15 - 1)
    elements = concat(sequence(lit(1), lit(85)), unique_elements).alias("elements")
    sets = spark.range(2000).select(
        col("id").alias("node"), col("id").alias("root"), elements
    )
    assert list(find_bridging_edges(sets, 0.8)) == []


def test_finds_components_of_path_and_star_graphs_across_tasks(spark, as_if_large):
    nodes = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], leaf) for leaf in nodes[101:]],
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_components(400, edges))
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (500, 500), (501, None)], "a long, b long"
    )
    assert rows_of(connected_components(edges_df, links_per_task=20)) == expected


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)
