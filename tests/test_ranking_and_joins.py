"""Tests for distributed ranking and joins against reference implementations and under data skew."""

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, desc, expr, spark_partition_id

from tests.support import assert_same_rows, configured, with_read_counter
from tillworth.operators.joins import BROADCAST_BYTES_CONF_KEY, lookup_join
from tillworth.operators.ranking import with_rank, with_running_total
from tillworth.reporting import create_small_dataframe

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)), max_size=40
)
few_examples = settings(
    max_examples=8,
    deadline=timedelta(minutes=1),
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [[], ["label"]])
@few_examples
@given(ROWS)
def test_ranks_follow_sort_order(spark, as_if_large, by, rows):
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    df = create_small_dataframe(spark, keyed_rows, "key int, label string, value int")
    sorted_rows = sorted(keyed_rows, key=lambda row: (-row[2], row[0]))
    expected = []
    for row in keyed_rows:
        group = [other for other in sorted_rows if not by or other[1] == row[1]]
        expected.append((*row, group.index(row) + 1, len(group)))
    assert_same_rows(
        with_rank(df, "rank", [desc("value"), "key"], by, "count"), expected
    )


@pytest.mark.parametrize("by", [[], ["label"]])
@few_examples
@given(ROWS)
def test_running_totals_accumulate_across_range_partitions(
    spark, as_if_large, by, rows
):
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    df = create_small_dataframe(spark, keyed_rows, "key int, label string, value int")
    expected = []
    for key, label, value in keyed_rows:
        group = [row for row in keyed_rows if not by or row[1] == label]
        running_total = sum(row[2] for row in group if row[0] <= key)
        expected.append(
            (key, label, value, running_total, sum(row[2] for row in group))
        )
    totals_df = with_running_total(df, "so_far", col("value"), ["key"], by, "whole")
    assert_same_rows(totals_df, expected)


def test_ranking_balances_partitions_when_all_values_tie(spark, as_if_large):
    tied_df = spark.range(20_000).withColumn("value", (col("id") < 0).cast("int"))
    assert largest_partition_share(with_rank(tied_df, "rank", ["value", "id"])) < 0.2


@pytest.mark.parametrize("limit", ["100000", "0"], ids=["broadcast", "salted"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_strategies_match_plain_join(
    spark, as_if_large, how, nulls_match, limit
):
    key = expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END")
    df = spark.range(400, numPartitions=8).withColumn("key", key)
    lookup_rows = [
        (None, "nobody"),
        *[(number, str(number)) for number in range(0, 60, 3)],
    ]
    lookup = create_small_dataframe(spark, lookup_rows, "key int, name string")
    join_condition = (
        df.key.eqNullSafe(lookup.key) if nulls_match else df.key == lookup.key
    )
    expected = df.join(lookup, join_condition, how).drop(lookup.key)
    with configured(spark, {BROADCAST_BYTES_CONF_KEY: limit}):
        joined = lookup_join(df, lookup, ["key"], how, nulls_match=nulls_match)
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_salts_hot_key_with_duplicate_rows(spark, as_if_large, hot_key):
    df = spark.range(40_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup = spark.range(40_000).selectExpr("id AS key", "id AS payload")
    assert largest_partition_share(df.join(lookup, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(df, lookup, ["key"], "left")) < 0.25


def test_lookup_join_salts_hot_key_from_single_partition(spark, as_if_large):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    df = df.withColumn("cannot_be_hashed", create_map("id", "key"))
    lookup = spark.range(40_000).selectExpr("id AS key", "id AS payload")
    assert largest_partition_share(lookup_join(df, lookup, ["key"], "left")) < 0.25


def test_reused_join_with_known_keys_reads_input_once_and_avoids_skew(
    spark, as_if_large
):
    keys = spark.range(40_000, numPartitions=2).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    df, read_counter = with_read_counter(keys)
    lookup = spark.range(40_000).selectExpr("id AS key", "-id AS payload")
    joined = lookup_join(df, lookup, ["key"], "left", row_keys=keys, reused=True)
    assert largest_partition_share(joined) < 0.25
    assert joined.where("payload = -key").count() == read_counter.value == 40_000


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("skewed", [True, False])
@pytest.mark.parametrize("size, is_sorted", [(2**20, False), (2**40, True)])
def test_sort_merge_join_is_used_only_when_lookup_is_too_large_to_hash(
    spark, as_if_large, capsys, skewed, size, is_sorted
):
    df = spark.range(20)
    lookup = spark.range(10).withColumn("twice", 2 * col("id"))
    joined = lookup_join(df, lookup, ["id"], "left", lookup_bytes=size, skewed=skewed)
    joined.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_sorted
    assert_same_rows(
        joined, [(key, 2 * key if key < 10 else None) for key in range(20)]
    )
