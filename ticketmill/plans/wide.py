"""Pivot custom fields into typed columns for tools that cannot read a list of name-value pairs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, sort_array, when

from ticketmill.plans.lookups import (
    get_field_values,
    finite_number_or_null,
    with_option,
    with_project_code,
)
from ticketmill.sources.tracker import Source, Tracker, open_tracker


class PivotField(NamedTuple):
    """A custom field's exact name and the per-issue aggregation of values matching a condition."""

    name: str
    aggregate: Callable[[Column], Column]


def max_number_field(name: str) -> PivotField:
    return PivotField(
        name, lambda condition: F.max(when(condition, finite_number_or_null()))
    )


def min_timestamp_field(name: str) -> PivotField:
    return PivotField(name, lambda condition: F.min(when(condition, col("datevalue"))))


def min_label_field(name: str) -> PivotField:
    return PivotField(name, lambda condition: F.min(when(condition, col("option"))))


def distinct_labels_field(name: str) -> PivotField:
    """Define a field that collects sorted distinct labels. The options table bounds the set's size."""

    def aggregate(condition: Column) -> Column:
        labels = sort_array(collect_set(when(condition, col("option"))))
        return when(size(labels) > 0, labels)

    return PivotField(name, aggregate)


STORY_POINTS = max_number_field("Story Points")

REPORTING_FIELDS = {
    "story_points": STORY_POINTS,
    "go_live": min_timestamp_field("Go Live"),
    "severity": min_label_field("Severity"),
    "teams": distinct_labels_field("Team"),
    "environments": distinct_labels_field("Environment"),
}


def pivot_custom_fields(
    tracker: Tracker, fields: Mapping[str, PivotField]
) -> DataFrame:
    """Return ``id`` and one column per field, for issues that have at least one of the fields."""
    field_values = with_option(
        get_field_values(tracker, *[f.name for f in fields.values()]), tracker
    )
    return field_values.groupBy(col("issue").alias("id")).agg(
        *[
            f.aggregate(col("field") == f.name).alias(column)
            for column, f in fields.items()
        ]
    )


def custom_fields_wide(
    spark: SparkSession,
    source: Source,
    fields: Mapping[str, PivotField] = REPORTING_FIELDS,
) -> DataFrame:
    """Return one row per exported issue with a column per selected field; missing values are null.

    Custom fields with the same name are aggregated together.
    """
    tracker = open_tracker(spark, source)
    issues = with_project_code(tracker["issue"], tracker).select("id", "project_code")
    return issues.join(pivot_custom_fields(tracker, fields), "id", "left")
