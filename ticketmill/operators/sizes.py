"""Size estimates for broadcast and repartition decisions. Uses plan statistics and runs no jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ticketmill import settings
from ticketmill.functions.columns import quoted

BYTES_PER_FIELD = 8

# Parquet splits only at row group boundaries, so less input per core than this leaves cores idle.
BYTES_PER_CORE = 16 << 20

MIN_FILE_BYTES = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is very large when the size is unknown."""
    return _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the leaf relations in the plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _get_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= settings.get_broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small to occupy all cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if estimate_input_bytes(df) < parallelism * BYTES_PER_CORE
        else df
    )


def repartition_for_write(
    df: DataFrame, partition_column: str, cardinality: int
) -> DataFrame:
    """Prepare ``df`` for a write partitioned by a column with ``cardinality`` distinct values.

    Each task writes one file per value, so a shuffle is only worthwhile to avoid small files.
    When rebalancing, Spark splits a large partition across several tasks.
    """
    file_count = cardinality * settings.shuffle_partitions(df.sparkSession)
    is_small = estimate_input_bytes(df) < file_count * MIN_FILE_BYTES
    return df.hint("rebalance", col(partition_column)) if is_small else df


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of a flat DataFrame."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return text_bytes(*string_columns) + BYTES_PER_FIELD * (len(df.columns) + 2)


def text_bytes(*columns: str) -> Column:
    """Return the total UTF-8 byte length of the string columns, counting nulls as 0."""
    lengths = [f"coalesce(octet_length({quoted(name)}), 0)" for name in columns]
    return expr(" + ".join(["0L", *lengths]))


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
