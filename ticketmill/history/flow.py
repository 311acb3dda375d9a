"""Per-project workflow metrics derived from the change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, sequence

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import (
    hours_between,
    month_number,
    month_number_from_date,
    month_start,
)
from ticketmill.history.changes import (
    build_field_versions,
    get_change_items,
    count_transitions,
)
from ticketmill.plans.lookups import (
    get_change_groups,
    or_none,
    with_constant,
    with_project_code,
)
from ticketmill.sources.tracker import Source, open_tracker


def time_in_status(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the duration of completed status intervals by project and status.

    Intervals with a null status or start, and those that end before they start, are excluded.
    """
    tracker = open_tracker(spark, source)
    intervals_df = (
        build_field_versions(tracker, "status")
        .filter("value IS NOT NULL AND valid_from <= valid_to")
        .withColumn("hours", hours_between(col("valid_from"), col("valid_to")))
    )
    metrics = {
        "stays": "count(*)",
        "issues": "count(DISTINCT id)",
        "mean_hours": "avg(hours)",
        "max_hours": "max(hours)",
    }
    stats_df = intervals_df.groupBy("project", col("value").alias("status_id")).agg(
        *aliased_columns(**metrics)
    )
    stats_df = with_constant(
        stats_df, tracker, "issuestatus", "status_tache", "status_id"
    )
    stats_df = with_project_code(stats_df, tracker)
    return stats_df.select("project_code", "status_id", "status_tache", *metrics)


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count status transitions per project, including those without a timestamp.

    ``move_share`` is a transition's fraction of all the project's transitions from that status.
    """
    tracker = open_tracker(spark, source)
    counts_df = (
        count_transitions(tracker, get_change_items(tracker, "status"), "project")
        .groupBy("project", "oldvalue", "newvalue")
        .agg(*aliased_columns(moves="sum(count)", issues="count(*)"))
    )
    return with_project_code(counts_df, tracker).selectExpr(
        "project_code",
        "oldvalue AS from_status",
        "newvalue AS to_status",
        "moves",
        "issues",
        "moves / sum(moves) OVER (PARTITION BY project, oldvalue) AS move_share",
    )


def cumulative_flow(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Count issues by project and status as of midnight at the end of each month in the period.

    Each status interval covers a range of snapshots. Identical ranges are aggregated before being
    exploded into months, which avoids generating one row per issue per month.
    """
    tracker = open_tracker(spark, source)
    first_month = month_number_from_date(first_day) + 1
    last_month = month_number_from_date(last_day) + 1
    start = greatest(
        _next_snapshot_month(greatest("valid_from", "created")), lit(first_month)
    )
    end = least(_next_snapshot_month(col("valid_to")) - 1, lit(last_month))
    range_counts_df = (
        build_field_versions(tracker, "status")
        .filter("created IS NOT NULL")
        .select("project", or_none("value"), start.alias("start"), end.alias("end"))
        .filter("start <= end")
        .groupBy("project", col("value").alias("status_id"), "start", "end")
        .count()
    )
    return (
        with_project_code(range_counts_df, tracker)
        .withColumn("month", explode(sequence("start", "end")))
        .groupBy(
            "project_code",
            month_start(col("month")).alias("snapshot_date"),
            "status_id",
        )
        .agg(*aliased_columns(issues="sum(count)"))
    )


def reopened_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Count the edits that cleared each issue's resolution, with the first and last timestamps."""
    tracker = open_tracker(spark, source)
    cleared_df = get_change_items(tracker, "resolution").filter(
        "oldvalue IS NOT NULL AND newvalue IS NULL"
    )
    metrics = {
        "reopenings": "count(*)",
        "first_reopened": "min(time)",
        "last_reopened": "max(time)",
    }
    reopenings_df = (
        get_change_groups(tracker)
        .join(cleared_df.select("groupid").distinct(), "groupid")
        .groupBy("id")
        .agg(*aliased_columns(**metrics))
    )
    return reopenings_df.join(
        with_project_code(tracker["issue"], tracker), "id"
    ).selectExpr(
        "id", "project_code", *metrics, "resolution IS NOT NULL AS resolved_now"
    )


def _next_snapshot_month(timestamp: Column) -> Column:
    """Return the month number of the first month that starts at or after ``timestamp``."""
    return month_number(timestamp - expr("INTERVAL 1 MICROSECOND")) + 1
