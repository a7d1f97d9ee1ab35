"""Tests that results stay correct when shuffle files are lost, as happens on executor failure."""

import pytest
from pyspark.sql import SparkSession

from tests.support import rows_of
from tillworth.plans import descriptive, features, maintenance, scoring


def delete_alternate_shuffle_files(spark: SparkSession) -> None:
    """Unregister every other map output so Spark reruns those tasks and mixes old and new output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().values().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index, map_status in enumerate(shuffle.mapStatuses()):
            if map_index % 2 == 0 and map_status is not None:
                shuffle.removeMapOutput(map_index, map_status.location())


@pytest.mark.parametrize(
    "query",
    [
        descriptive.assign_cohort,
        descriptive.customer_value_deciles,
        features.stratified_split,
        maintenance.upsert_restated_baskets,
        scoring.top_customers,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, dirty_dir, as_if_large, query
):
    result = query(spark, dirty_dir)
    expected = rows_of(result.collect())
    delete_alternate_shuffle_files(spark)
    assert rows_of(result.collect()) == expected
