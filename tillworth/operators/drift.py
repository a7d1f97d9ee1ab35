"""Feature and prediction drift relative to a model's training baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    call_function,
    col,
    collect_list,
    count_if,
    get,
    least,
    lit,
    log,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillworth.operators.features import FEATURES
from tillworth.operators.ranking import with_running_totals
from tillworth.scratch import materialize

DATASET_LABELS = ("baseline", "current")
NUM_BINS = 10


def drift_report(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute drift metrics per feature and score between two sets of scored households.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic, the largest gap between the two CDFs.
    ``psi``, the population stability index, compares proportions in the baseline's deciles, with
    0.5 added to every bin count for smoothing; above 0.25 it is usually taken as a reason to
    retrain. Both are exact, computed from cumulative household counts over the sorted distinct
    values. The result is empty if either input is empty.
    """
    variables = {name: col(name) for name in FEATURES} | {
        "sales_value_mean": _mean_in_whole_cents(),
        "predicted_spend": col("predicted_spend"),
        "purchase_log_odds": col("log_odds"),
    }
    value_cols = [expr.cast("double").alias(name) for name, expr in variables.items()]
    baseline_values, current_values = (
        df.select(lit(label).alias("side"), *value_cols)
        for label, df in zip(DATASET_LABELS, (baseline, current))
    )
    unpivoted = baseline_values.union(current_values).unpivot(
        "side", list(variables), "variable_name", "value"
    )
    value_counts = unpivoted.groupBy("variable_name", "value").agg(
        *[count_if(col("side") == label).alias(label) for label in DATASET_LABELS]
    )
    running_totals = with_running_totals(
        materialize(value_counts),
        {f"{label}_so_far": col(label) for label in DATASET_LABELS},
        ["value"],
        ["variable_name"],
        totals_as={f"{label}_so_far": f"{label}_count" for label in DATASET_LABELS},
    )

    cdfs = [try_divide(f"{label}_so_far", f"{label}_count") for label in DATASET_LABELS]
    cumulative_counts = struct(
        *[col(f"{label}_so_far").alias(label) for label in DATASET_LABELS]
    )
    return (
        running_totals.where("baseline_count > 0 AND current_count > 0")
        .groupBy("variable_name", "baseline_count", "current_count")
        .agg(
            *[
                (F.sum(col("value") * col(label)) / F.sum(label)).alias(f"{label}_mean")
                for label in DATASET_LABELS
            ],
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks_distance"),
            sort_array(collect_list(when(_is_decile_edge(), cumulative_counts))).alias(
                "edges"
            ),
        )
        .withColumn("psi", _population_stability_index(col("edges")))
        .drop("edges")
    )


def _mean_in_whole_cents() -> Column:
    """Floor the mean line value to whole cents with exact arithmetic, so equal means compare equal."""
    cents = col("sales_value_sum") * 100
    line_count = F.round(try_divide("sales_value_sum", "sales_value_mean")).cast("long")
    return (
        zeroifnull(call_function("div", cents - pmod(cents, line_count), line_count))
        / 100
    )


def _is_decile_edge() -> Column:
    """Check whether the baseline CDF reaches one of the nine decile boundaries at this value."""

    def decile_index(household_count: Column) -> Column:
        index = call_function("div", NUM_BINS * household_count, col("baseline_count"))
        return least(index, lit(NUM_BINS - 1))

    cumulative_count = col("baseline_so_far")
    return decile_index(cumulative_count) > decile_index(
        cumulative_count - col("baseline")
    )


def _population_stability_index(edges: Column) -> Column:
    upper_edges = array_append(
        edges, struct(*[col(f"{label}_count").alias(label) for label in DATASET_LABELS])
    )

    def psi_term(upper_edge: Column, index: Column) -> Column:
        baseline_share, current_share = (
            (upper_edge[label] - zeroifnull(get(upper_edges, index - 1)[label]) + 0.5)
            / (col(f"{label}_count") + 0.5 * size(upper_edges))
            for label in DATASET_LABELS
        )
        return (current_share - baseline_share) * log(current_share / baseline_share)

    return aggregate(transform(upper_edges, psi_term), lit(0.0), lambda acc, x: acc + x)
