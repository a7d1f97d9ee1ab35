"""Readers for the warehouse's Parquet tables, and adapters from other sources to purchase lines.

Purchase lines follow ``LINE_SCHEMA``. All columns are nullable, and identical lines represent
separate items rather than duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworth.functions.money import MONEY, to_money

LINE_COLUMNS = ("household_key", "basket_id", "ts", "commodity_desc", "sales_value")
LINE_SCHEMA = (
    "household_key bigint, basket_id bigint, ts timestamp_ntz, commodity_desc string, "
    f"sales_value {MONEY}"
)
LOADED_LINE_SCHEMA = f"{LINE_SCHEMA}, loaded_at timestamp_ntz"

# The columns read from each table. Explicit types keep timestamps timezone-naive.
SCHEMAS = {
    "basket_lines": LOADED_LINE_SCHEMA,
    "restated_lines": LOADED_LINE_SCHEMA,
    "export_rows": "file_name string, line_no bigint, raw_text string",
    "households": f"household_key bigint, channel string, acquisition_cost {MONEY}",
    "model_trees": (
        "tree_id bigint, model_name string, nodes array<struct<feature: string, "
        "threshold: double, left_child: int, right_child: int, cover: bigint, leaf_value: double>>"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_extendedprice double",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase history: one row per purchase line, with its load timestamp."""
    return read_table(spark, data_dir, "basket_lines")


def to_purchase_lines(
    df: DataFrame,
    household: str,
    basket: str,
    time: str,
    amount: str,
    category: str | None = None,
) -> DataFrame:
    """Map the given source columns to purchase line columns, preserving the key types."""
    return df.select(
        col(household).alias("household_key"),
        col(basket).alias("basket_id"),
        col(time).cast("timestamp_ntz").alias("ts"),
        (col(category) if category else lit(None))
        .cast("string")
        .alias("commodity_desc"),
        to_money(col(amount)).alias("sales_value"),
    )


def lines_from_events(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Convert events of ``event_type`` to purchase lines, treating each as a single-line basket."""
    purchases = events.where(col("event_type") == event_type)
    return to_purchase_lines(
        purchases, household="user_id", basket="event_id", time="ts", amount="value"
    )


def lines_from_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one purchase line with the order total for each order that has lines.

    Order lines are aggregated before the join, so an order of any size joins as a single row.
    """
    order_totals = order_lines.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(to_money(col("l_extendedprice"))).alias("sales_value")
    )
    return orders.join(order_totals, "o_orderkey").select(
        col("o_custkey").alias("household_key"),
        col("o_orderkey").alias("basket_id"),
        col("o_orderdate").alias("ts"),
        lit(None).cast("string").alias("commodity_desc"),
        "sales_value",
    )
