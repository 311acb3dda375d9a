"""Compute global running totals without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ticketmill.operators.joins import broadcast_if_small
from ticketmill.storage import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows. ``order_by`` must be unique.

    The range-partitioned rows are materialized because partition boundaries are sampled and both
    consumers must see the same ones. Only one total per partition goes through the global window.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_size"))
    preceding_total = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets = materialize(totals.select("_range", preceding_total.alias("_base")))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_base") + F.sum(value).over(running_window) - value
    with_offsets = partitioned.join(broadcast_if_small(offsets), "_range")
    return with_offsets.select(*df.columns, prefix_sum.alias(output_col))
