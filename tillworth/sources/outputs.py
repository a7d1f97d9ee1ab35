"""Write output tables as plain Parquet that any tool can read. Reruns overwrite previous output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillworth.session import map_concurrently


def write_outputs(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table to ``output_dir/<name>``, leaving the rest of ``output_dir`` untouched."""
    map_concurrently(
        spark,
        lambda name: tables[name].write.parquet(
            f"{output_dir}/{name}", mode="overwrite"
        ),
        tables,
    )


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
    # Without the schema, Spark would infer the partition column's type from the directory names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
