"""Product category totals and rankings. Names are matched exactly; ties break by ascending name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import filter_not_null
from tillworth.operators.ranking import with_rank
from tillworth.scratch import materialize

# Maps each rank column to the metric it is ordered by.
RANKINGS = {"count_rank": "line_count", "sales_rank": "sales_value"}
CATEGORY_COLUMNS = ("household_key", "commodity_desc", "sales_value")


def customer_transactions(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Return all transaction lines for the given households."""
    household_keys = materialize(households.select("household_key"))
    return lookup_join(lines, household_keys, ["household_key"], "semi")


def category_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate line count and sales by ``group_cols`` and category."""
    return (
        filter_not_null(lines, *group_cols, "commodity_desc")
        .groupBy(*group_cols, "commodity_desc")
        .agg(count("*").alias("line_count"), total("sales_value").alias("sales_value"))
    )


def categories_by_frequency(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Sort the households' categories by descending line count, for offers that drive visits."""
    totals = _category_totals_for_households(lines, households)
    return totals.drop("sales_value").orderBy(desc("line_count"), "commodity_desc")


def categories_by_sales(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Sort the households' categories by descending sales, for offers that raise basket value."""
    totals = _category_totals_for_households(lines, households)
    return totals.drop("line_count").orderBy(desc("sales_value"), "commodity_desc")


def rank_categories(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Rank the given households' categories by both line count and sales."""
    metric_structs = [
        struct(lit(name).alias("ranking"), col(metric).cast(MONEY_TOTAL).alias("merit"))
        for name, metric in RANKINGS.items()
    ]
    unpivoted = _category_totals_for_households(lines, households).select(
        "*", inline(array(metric_structs))
    )
    # Both rankings share one global sort, so the second only needs its offset removed.
    sort_keys = ["ranking", desc("merit"), "commodity_desc"]
    ranked = with_rank(unpivoted, "place", sort_keys, count_as="places")
    rank = (col("place") - 1) % call_function("div", "places", lit(len(RANKINGS))) + 1
    rank_cols = [
        F.max(when(col("ranking") == name, rank)).alias(name) for name in RANKINGS
    ]
    return ranked.groupBy("commodity_desc", *RANKINGS.values()).agg(*rank_cols)


def household_top_categories(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each household's ``top_n`` categories by line count and by sales, with both ranks.

    Lines are aggregated first, so even a heavily skewed household key has at most one row per
    category in its window partition.
    """
    ranked = category_totals(lines, "household_key")
    for name, metric in RANKINGS.items():
        window = Window.partitionBy("household_key").orderBy(
            desc(metric), "commodity_desc"
        )
        ranked = ranked.withColumn(name, row_number().over(window).cast("long"))
    return ranked.where(least(*RANKINGS) <= top_n)


def top_category(lines: DataFrame) -> DataFrame:
    """Return each household's highest-spend category."""
    top_by_sales = F.min(struct(-col("sales_value"), "commodity_desc"))
    return (
        category_totals(lines, "household_key")
        .groupBy("household_key")
        .agg(top_by_sales["commodity_desc"].alias("top_category"))
    )


def first_category(lines: DataFrame) -> DataFrame:
    """Return the category of each household's earliest line, breaking ties by highest value."""
    sales_value = col("sales_value")
    earliest_line = F.min(
        struct("ts", sales_value.isNull(), -sales_value, "commodity_desc")
    )
    return (
        filter_not_null(lines, "household_key", "ts", "commodity_desc")
        .groupBy("household_key")
        .agg(earliest_line["commodity_desc"].alias("first_category"))
    )


def category_lift(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Compute each category's lift for households flagged ``is_top`` against all ``households``.

    ``lift`` is the category's share of the top segment's lines divided by its share of all lines.
    """
    purchases = filter_not_null(lines, "household_key", "commodity_desc").select(
        "household_key", "commodity_desc"
    )
    flagged = lookup_join(
        purchases, households.select("household_key", "is_top"), ["household_key"]
    )
    top_household = when(col("is_top"), col("household_key")).alias("top_household")
    category_counts = materialize(
        flagged.groupBy("commodity_desc", top_household)
        .count()
        .groupBy("commodity_desc")
        .agg(
            total("count").alias("all_lines"),
            total("count", where=isnotnull("top_household")).alias("top_lines"),
            count("top_household").alias("top_households"),
        )
    )
    line_count, top_line_count = category_counts.agg(
        total("all_lines"), total("top_lines")
    ).first()
    top_share = try_divide(col("top_lines"), lit(top_line_count))
    return category_counts.withColumn(
        "lift", top_share / (col("all_lines") / line_count)
    )


def _category_totals_for_households(
    lines: DataFrame, households: DataFrame
) -> DataFrame:
    return category_totals(
        customer_transactions(lines.select(*CATEGORY_COLUMNS), households)
    )
