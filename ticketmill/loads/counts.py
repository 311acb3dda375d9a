"""Compute post-load row counts by reading back the target tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import create_placeholder_rows, union_all
from ticketmill.sinks.datasets import Dataset


def count_rows_per_issue(dataset: Dataset, tables: Sequence[str]) -> DataFrame:
    """Return ``table_name``, ``id`` and ``row_count`` for each issue in each of ``tables``."""
    ids_df = union_all(
        dataset.read(table).select(lit(table).alias("table_name"), "id")
        for table in tables
    )
    return ids_df.groupBy("table_name", "id").agg(
        *aliased_columns(row_count="count(*)")
    )


def count_rows_per_table(dataset: Dataset, tables: Sequence[str]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and distinct ``issue_count`` per table (0 if empty)."""
    placeholder_df = create_placeholder_rows(dataset.spark, "table_name", tables)
    return (
        union_all([count_rows_per_issue(dataset, tables), placeholder_df])
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                row_count="coalesce(sum(row_count), 0)", issue_count="count(id)"
            )
        )
    )
