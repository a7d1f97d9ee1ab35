"""Cluster near-duplicate documents into equivalence classes using BagMinHash over word shingles.

1. Compute a signature for each text and split it into LSH bands. Identical texts become one node.
2. Bucket the nodes that match on a band. Compare each with the bucket's most central member, which
   connects a group of any size in linear time.
3. Resolve buckets that still contain several classes exactly, using :mod:`overlap`.
4. Take the connected components of the resulting graph as the classes.

Every edge is verified against the full shingle bags. These are built only for texts that share a
bucket, and no step generates all pairs in a bucket.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillworth.llm.arrays import mix64
from tillworth.llm.bag_minhash import build_shingle_bags, compute_signatures
from tillworth.llm.columns import text_digest
from tillworth.llm.components import connected_components, relabel
from tillworth.llm.overlap import find_bridging_edges, verified_links
from tillworth.llm.workers import apply_text_udf
from tillworth.operators.joins import lookup_join
from tillworth.scratch import materialize

# A signature needs around a thousand points or more even for a short text, so keep batches small.
SIGNATURE_BATCH_SIZE = 128


@dataclass(frozen=True, kw_only=True)
class SimilaritySettings:
    """Similarity criteria and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_slots) ** bands``:
    by default 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes at least 1"
            )


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size``.

    Two texts share an edge if the weighted Jaccard similarity of their shingles meets the
    threshold; a class is a connected component. Words are split on whitespace and lowercased.
    A text shorter than a shingle matches only texts with the same words, so null, empty and blank
    texts form one class. Duplicate rows count as separate members. ``class_id`` is null if no
    member has an id. Other columns are ignored, and empty input produces empty output.
    """
    rows, classes = _classify(documents, similarity)
    return lookup_join(rows, classes, ["digest"], "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per class of :func:`near_duplicate_classes`.

    Keeps the row with the smallest ``doc_id``. Null ids sort last, and the text digest breaks ties.
    """
    digests, classes = _classify(documents, similarity)
    rows = documents.select(
        struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    joined = lookup_join(rows, classes, ["digest"], "left", row_keys=digests)
    is_canonical = col("has_first") & col("doc_id").eqNullSafe(col("class_id"))
    retained = joined.where(isnull("class_size") | is_canonical)
    if classes.where("first_repeats").isEmpty():
        return retained.select("row.*")
    is_duplicated = col("first_repeats").eqNullSafe(True)
    deduplicated = retained.where(is_duplicated).dropDuplicates(["digest"])
    return retained.where(~is_duplicated).unionByName(deduplicated).select("row.*")


def _classify(
    documents: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``digest``, and the non-singleton classes by digest."""
    texts = documents.select("doc_id", "text", text_digest().alias("digest"))
    rows = materialize(
        texts.select("doc_id", "digest", _lsh_bucket_keys(similarity).alias("buckets"))
    )
    distinct_texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )

    members = _bucket_members(nodes)
    centrality = materialize(
        members.groupBy("node").agg(F.sum("size").alias("centrality"))
    )
    candidates = lookup_join(nodes.drop("buckets"), centrality, ["node"], skewed=False)
    candidates = materialize(candidates.select("digest", "doc_id", "node"))
    matched = lookup_join(
        texts, candidates, ["doc_id", "digest"], nulls_match=True, row_keys=rows
    )
    sets = _shingle_sets(matched, similarity)

    edges = verified_links(
        _hub_candidate_pairs(members, centrality), sets, similarity.threshold
    )
    components = connected_components(edges)
    unresolved = lookup_join(
        sets, _mixed_bucket_members(members, components), ["node"], skewed=False
    )
    if bridging_edges := list(find_bridging_edges(unresolved, similarity.threshold)):
        components = connected_components(
            reduce(DataFrame.union, bridging_edges, edges)
        )

    with_root = nodes.select("digest", "doc_id", "copies", col("node").alias("root"))
    rows = rows.drop("buckets")
    return rows, _summarize_classes(rows, materialize(relabel(with_root, components)))


def _lsh_bucket_keys(similarity: SimilaritySettings) -> Column:
    """Return one key per band. Each point maps to a single slot, so bands cannot be confused."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        slots = compute_signatures(bags, similarity.bands * similarity.band_slots).view(
            np.uint64
        )
        keys = (
            mix64(slots).reshape(-1, similarity.band_slots).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * similarity.bands
        return pa.ListArray.from_arrays(offsets, keys)

    return apply_text_udf(hash_bands, "array<long>", max_rows=SIGNATURE_BATCH_SIZE)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (``bucket``, ``node``, ``size``) for buckets with more than one node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    return materialize(lookup_join(members, materialize(shared_buckets), ["bucket"]))


def _shingle_sets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    width = similarity.shingle_words
    elements = apply_text_udf(
        lambda batch: build_shingle_bags(batch, width).as_sets(), "array<long>"
    )
    return materialize(
        texts.dropDuplicates(["node"]).select("node", elements.alias("elements"))
    )


def _hub_candidate_pairs(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each member ``a`` with its bucket's hub ``b``, the member with the largest buckets."""
    scored = lookup_join(members, centrality, ["node"], skewed=False)
    hubs = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("b")
    )
    pairs = lookup_join(
        members.withColumnRenamed("node", "a"), materialize(hubs), ["bucket"]
    )
    return materialize(pairs.where("a != b").select("a", "b").distinct())


def _mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for all members of buckets with classes not yet compared."""
    large_buckets = members.where("size > 2").select(
        "bucket", "node", col("node").alias("root")
    )
    with_root = relabel(large_buckets, components)
    bucket_flags = with_root.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    mixed_members = lookup_join(
        with_root, materialize(bucket_flags.where("mixed")), ["bucket"]
    )
    return materialize(mixed_members.select("node", "root").distinct())


def _summarize_classes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the class id, size and canonical-row flags for each digest in a multi-row class."""
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    classes = nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(sort_key)["digest"].alias("first_digest"),
    )
    with_class = lookup_join(
        nodes, materialize(classes.where("class_size > 1")), ["root"]
    )
    duplicates = materialize(
        rows.groupBy("doc_id", "digest").count().where("count > 1")
    )
    join_keys = ["doc_id", "digest"]
    joined = lookup_join(
        with_class, duplicates, join_keys, "left", nulls_match=True, skewed=False
    )
    has_first = col("digest") == col("first_digest")
    return materialize(
        joined.select(
            "digest",
            "class_id",
            "class_size",
            has_first.alias("has_first"),
            (has_first & isnotnull("count")).alias("first_repeats"),
        )
    )
