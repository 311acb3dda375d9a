"""Reports on custom field usage and values.

Values are reduced to one row per issue and field or option before they are joined to issues, so
issues with many values do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import month_number, month_start
from ticketmill.plans.lookups import (
    get_field_values,
    get_exportable_issues,
    with_option,
    with_project_code,
)
from ticketmill.plans.wide import STORY_POINTS, pivot_custom_fields
from ticketmill.sources.tracker import Source, open_tracker

# Maps each count column to its typed value column, in the export's order of precedence.
VALUE_SOURCES = {
    "from_string": "stringvalue",
    "from_number": "numbervalue",
    "from_text": "textvalue",
    "from_date": "datevalue",
}


def custom_field_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each custom field's usage and how often each typed column supplies its export value."""
    tracker = open_tracker(spark, source)
    when_clauses = [
        f"WHEN {column} IS NOT NULL THEN '{name}'"
        for name, column in VALUE_SOURCES.items()
    ]
    count_exprs = {
        name: f"count_if(origin = '{name}')" for name in [*VALUE_SOURCES, "all_null"]
    }
    count_exprs["option_matches"] = "count(option_id)"
    per_issue = (
        with_option(get_field_values(tracker), tracker)
        .selectExpr("*", f"CASE {' '.join(when_clauses)} ELSE 'all_null' END AS origin")
        .groupBy(*aliased_columns(id="issue", field_id="customfield"))
        .agg(*aliased_columns(value_rows="count(*)", **count_exprs))
    )
    per_field = (
        per_issue.join(get_exportable_issues(tracker).select("id", "project"), "id")
        .groupBy("field_id")
        .agg(
            *aliased_columns(value_rows="sum(value_rows)", issues="count(*)"),
            *aliased_columns(projects="count(DISTINCT project)"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )
    fields = tracker["customfield"].selectExpr("id AS field_id", "cfname AS field")
    return fields.join(per_field, "field_id", "left").fillna(0)


def custom_option_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and open issues per project and selected option, such as a severity or team."""
    tracker = open_tracker(spark, source)
    option_columns = ["field_id", "option_id", "field", "option"]
    issue_options = (
        with_option(get_field_values(tracker), tracker, "inner")
        .withColumnsRenamed({"issue": "id", "customfield": "field_id"})
        .select("id", *option_columns)
        .distinct()
    )
    issues = with_project_code(tracker["issue"], tracker)
    return (
        issue_options.join(
            issues.selectExpr("id", "project_code", "resolution IS NULL AS is_open"),
            "id",
        )
        .groupBy("project_code", *option_columns)
        .agg(*aliased_columns(issues="count(*)", open_issues="count_if(is_open)"))
    )


def story_points_delivered(spark: SparkSession, source: Source) -> DataFrame:
    """Sum resolved story points by project and month, with a rolling three-calendar-month total."""
    tracker = open_tracker(spark, source)
    metrics = {
        "resolved_issues": "count(*)",
        "estimated_issues": "count(estimate)",
        "points": "coalesce(sum(estimate), 0)",
    }
    window_3m = "OVER (PARTITION BY project_code ORDER BY month RANGE 2 PRECEDING)"
    return (
        with_project_code(
            tracker["issue"].filter("resolutiondate IS NOT NULL"), tracker
        )
        .select(
            "id", "project_code", month_number(col("resolutiondate")).alias("month")
        )
        .join(pivot_custom_fields(tracker, {"estimate": STORY_POINTS}), "id", "left")
        .groupBy("project_code", "month")
        .agg(*aliased_columns(**metrics))
        .select(
            "project_code",
            month_start(col("month")).alias("month_start"),
            *metrics,
            *aliased_columns(points_3m=f"sum(points) {window_3m}"),
        )
    )
