"""Data profiling for the export's flat columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.comparing import profile_columns
from ticketmill.plans.export import build_parent_rows
from ticketmill.sources.tracker import Source, open_tracker


def export_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls, empty strings and distinct values in each of the 22 flat columns.

    A lookup that stops matching raises no error, but shows up here as a spike in the null count.
    """
    return profile_columns(build_parent_rows(open_tracker(spark, source)))
