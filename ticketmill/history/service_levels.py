"""SLA tracking based on working time since issue creation, excluding time spent blocked."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from ticketmill import defaults
from ticketmill.functions.times import (
    MICROS_PER_HOUR,
    WorkingHours,
    timestamp_ntz_literal,
)
from ticketmill.history.changes import build_field_versions
from ticketmill.operators.ordered import apply_window_scans, exclusive_running_sum
from ticketmill.plans.lookups import with_project_code
from ticketmill.sources.tracker import Source, open_tracker


def sla_breaches(
    spark: SparkSession,
    source: Source,
    moment: datetime = defaults.REPORT_TIME,
    allowed_hours: int = 40,
    paused_status: str = "10002",
    hours: WorkingHours = WorkingHours(),
) -> DataFrame:
    """Compute each issue's running and paused working time, and when it reached ``allowed_hours``.

    The SLA clock stops at the issue's resolution or at ``moment``, whichever is earlier.
    """
    tracker = open_tracker(spark, source)
    as_of = timestamp_ntz_literal(moment)
    created = col("created")
    cutoff = least("resolutiondate", as_of)
    interval_start = greatest(
        created, when(col("version") > 0, least("valid_from", cutoff))
    )
    interval_end = greatest(created, least("valid_to", cutoff))
    working_micros = hours.micros_until(col("until")) - hours.micros_until(col("since"))
    is_paused = col("value").eqNullSafe(paused_status)
    intervals_df = (
        build_field_versions(tracker, "status", issue_columns=["resolutiondate"])
        .filter(created < as_of)
        .withColumns({"since": interval_start, "until": interval_end})
        .withColumn("worked", working_micros)
        .withColumn("running", when(is_paused, 0).otherwise(col("worked")))
        .select("id", "field", "project", "since", "version", "worked", "running")
    )
    scans = {"before": exclusive_running_sum("running")}
    hot_keys = tracker.hot_issues("changeitem")
    intervals_df = apply_window_scans(
        intervals_df, ["id", "field"], ["since", "version"], scans, hot_keys
    )

    remaining = allowed_hours * MICROS_PER_HOUR - col("before")
    breach_offset = when(
        remaining.between(1, col("running")),
        hours.micros_until(col("since")) + remaining,
    )
    sla_df = intervals_df.groupBy("id", "project").agg(
        F.sum("running").alias("running_micros"),
        F.sum(col("worked") - col("running")).alias("paused_micros"),
        hours.first_moment_at(F.min(breach_offset)).alias("breached_at"),
    )
    return with_project_code(sla_df, tracker).select(
        "id", "project_code", *sla_df.columns[2:]
    )
