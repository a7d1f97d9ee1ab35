"""Predefined queries. Each takes a SparkSession and the directory of the warehouse tables.

Queries with exact results have a DuckDB SQL reference implementation in the matching ``_sql``
module, and the tests compare the two outputs.
"""
