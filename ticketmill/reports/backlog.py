"""Per-project backlog reports: size, age and most-voted open issues."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, desc, when

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import is_small_dimension, join_with_skew_handling
from ticketmill.operators.ranking import select_top_n_per_group
from ticketmill.plans.lookups import (
    or_none,
    get_comment_events,
    get_project_codes,
    with_constant,
    with_project_code,
)
from ticketmill.sources.tracker import Source, open_tracker

# Maps each bucket label to its inclusive upper bound in whole days.
AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_AGE_BUCKET = "366+"

STALE_AFTER = timedelta(days=90)


def backlog_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Count created, resolved and open issues per project for each day in the period.

    Issues with no creation time, or resolved before they were created, are excluded.
    """
    if first_day > last_day:
        raise ValueError("the period must not end before it starts")
    tracker = open_tracker(spark, source)
    start_sql = f"DATE '{first_day.isoformat()}'"
    end_sql = f"DATE '{last_day.isoformat()}'"
    events = (
        with_project_code(tracker["issue"], tracker)
        .filter("created <= coalesce(resolutiondate, created)")
        .selectExpr(
            "project_code",
            "stack(2, date(created), 1, date(resolutiondate), -1) AS (day, step)",
        )
        .filter(f"day <= {end_sql}")
        # Assign earlier events to the day before the period to form the opening balance.
        .selectExpr(
            "project_code", f"greatest(day, {start_sql} - 1) AS report_date", "step"
        )
    )
    date_spine = get_project_codes(tracker).selectExpr(
        "project_code",
        f"explode(sequence({start_sql}, {end_sql})) AS report_date",
        "0 AS step",
    )
    running_window = "OVER (PARTITION BY project_code ORDER BY report_date)"
    return (
        union_all([events, date_spine])
        .groupBy("project_code", "report_date")
        .agg(
            *aliased_columns(
                created_issues="count_if(step > 0)",
                resolved_issues="count_if(step < 0)",
            )
        )
        .selectExpr(
            "*",
            f"sum(created_issues - resolved_issues) {running_window} AS open_issues",
        )
        .filter(f"report_date >= {start_sql}")
    )


def open_issue_aging(
    spark: SparkSession, source: Source, moment: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Count open issues by project and age bucket, with overdue, unassigned and stale counts."""
    tracker = open_tracker(spark, source)
    bucket = when(col("created").isNull(), "unknown")
    for label, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(
            col("created")
            > timestamp_ntz_literal(moment - timedelta(days=max_days + 1)),
            label,
        )
    is_stale = col("updated").isNull() | (
        col("updated") < timestamp_ntz_literal(moment - STALE_AFTER)
    )
    return (
        with_project_code(tracker["issue"].filter("resolution IS NULL"), tracker)
        .groupBy("project_code", bucket.otherwise(OLDEST_AGE_BUCKET).alias("age_band"))
        .agg(
            count("*").alias("open_issues"),
            count_if(col("duedate") < timestamp_ntz_literal(moment)).alias("overdue"),
            count_if(col("assignee").isNull()).alias("unassigned"),
            count_if(is_stale).alias("stale"),
        )
    )


def issue_counts_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up issue, vote and watcher counts by project, type and status.

    The result includes subtotals and a grand total. ``depth`` is the number of columns a row is
    grouped by; rolled-up columns contain ``(all)``.
    """
    tracker = open_tracker(spark, source)
    metrics = {
        "issues": "count(*)",
        "resolved_issues": "count(resolution)",
        "nb_votes": "coalesce(sum(votes), 0)",
        "nb_observateurs": "coalesce(sum(watches), 0)",
    }
    # Pre-aggregate, because a rollup duplicates its input once per grouping level.
    issues = with_project_code(tracker["issue"], tracker)
    totals = issues.groupBy("project_code", "issuetype", "issuestatus").agg(
        *aliased_columns(**metrics)
    )
    totals = with_constant(totals, tracker, "issuetype", "type_tache")
    totals = with_constant(totals, tracker, "issuestatus", "status_tache")
    rollup_columns = ["project_code", "type_tache", "status_tache"]
    depth_sql = f"{len(rollup_columns)} - bit_count(grouping_id())"
    return (
        totals.select(*map(or_none, rollup_columns), *metrics)
        .rollup(*rollup_columns)
        .agg(
            *aliased_columns(
                depth=depth_sql, **{name: f"sum({name})" for name in metrics}
            )
        )
        .fillna("(all)", rollup_columns)
        .select("depth", *rollup_columns, *metrics)
    )


def top_open_issues(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` unresolved issues per project, ranked by votes, then watchers."""
    tracker = open_tracker(spark, source)
    issues = with_project_code(
        tracker["issue"].filter("resolution IS NULL"), tracker
    ).selectExpr(
        "project_code",
        "id",
        "summary AS resume",
        "coalesce(votes, 0) AS nb_votes",
        "coalesce(watches, 0) AS nb_observateurs",
    )
    order_by = [desc("nb_votes"), desc("nb_observateurs"), "id"]
    top_issues = select_top_n_per_group(
        issues, ["project_code"], order_by, limit, "issue_rank"
    )

    comments = get_comment_events(tracker).select("id")
    top_ids = top_issues.select("id")
    if is_small_dimension(tracker["project"], copies=limit):
        comments = comments.join(broadcast(top_ids), "id", "left_semi")
    else:
        comments = join_with_skew_handling(
            comments, top_ids, "id", "left_semi", tracker.hot_issues("issue_action")
        )
    return top_issues.join(comments.groupBy("id").count(), "id", "left").selectExpr(
        "project_code",
        "issue_rank",
        *issues.drop("project_code").columns,
        "coalesce(count, 0) AS n_comments",
    )
