"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_placeholder_rows(
    spark: SparkSession, column: str, values: Iterable
) -> DataFrame:
    """Create one row per value. Union these in before an aggregation to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
