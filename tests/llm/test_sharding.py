"""Test Karmarkar-Karp against a reference implementation, plus shard balance and slot numbering."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from tests.llm.support import (
    create_documents_df,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of
from tillworth.llm.queries import balanced_shards
from tillworth.llm.sharding import assign_shards, karmarkar_karp_partition, write_shards


def reference_partition_sizes(sizes: list[int], num_parts: int) -> list[int]:
    partitions = [[size] + [0] * (num_parts - 1) for size in sizes] or [[0] * num_parts]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def loads(sizes: list[int], num_parts: int) -> list[int]:
    return (
        np.bincount(karmarkar_karp_partition(sizes, num_parts), sizes, num_parts)
        .astype(int)
        .tolist()
    )


def assert_intact_groups_and_contiguous_slots(pdf, group_column: str) -> None:
    assert (pdf.groupby(group_column, dropna=False).shard.nunique() == 1).all()
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_karmarkar_karp_on_textbook_example():
    assert loads([8, 7, 6, 5, 4], 2) == [16, 14]
    assert loads([8, 7, 6, 5, 4], 3) == [11, 11, 8]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 999), st.integers(0, 80), st.integers(1, 9))
def test_karmarkar_karp_matches_reference(seed, num_items, num_parts):
    sizes = random.Random(seed).sample(range(1, 10**12), num_items)
    assert loads(sizes, num_parts) == reference_partition_sizes(sizes, num_parts)


def test_query_assigns_each_row_to_exactly_one_shard(spark, any_corpus):
    result = balanced_shards(spark, any_corpus)
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_corpus_texts(any_corpus)
    ]
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "bytes", None) for key, text in encoded
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert dict(result.dtypes).items() >= {("shard", "int"), ("slot", "bigint")}
    pdf = result.toPandas()
    assert pdf.shard.between(0, 15).all()
    assert_intact_groups_and_contiguous_slots(pdf, "text_crc32")


def test_multilevel_bucketing_balances_shards_with_skewed_groups(spark, as_if_large):
    rng = random.Random(1)
    texts = [f"{number} " + "x" * rng.randrange(200) for number in range(4000)]
    texts += ["hot" * 40] * 2000 + ["warm" * 25] * 500
    documents = create_documents_df(spark, texts)
    assigned = assign_shards(documents, 6, keep=["doc_id", "text"], fan_in=200)
    pdf = assigned.toPandas()
    hot_shard_size, *other_sizes = pdf.groupby("shard")["size"].sum()
    assert hot_shard_size == 2000 * 121 and np.ptp(other_sizes) <= 20
    assert_intact_groups_and_contiguous_slots(pdf, "text")
    reassigned = assign_shards(documents.repartition(3), 6, fan_in=200)
    assert_same_rows(reassigned, assigned.drop("text"))


def test_write_shards_preserves_groups_and_columns(spark, tmp_path):
    documents = with_conflicting_columns(
        create_documents_df(spark, ["a", "bb", "ccc", None] * 3), "shard"
    )
    group_key = nullif(col("doc_id") % 3, lit(0))
    write_shards(documents, str(tmp_path / "shards"), 2, group_key)
    written = spark.read.parquet(str(tmp_path / "shards")).where("item = 'theirs'")
    assert rows_of(written.groupBy("shard").sum("size")) == [(0, 20), (1, 10)]
    assert_intact_groups_and_contiguous_slots(
        written.withColumn("group", group_key).toPandas(), "group"
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(create_documents_df(spark, []), 0)
