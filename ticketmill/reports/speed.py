"""Reports on first response time, comment delay and resolution time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import hours_between, seconds_between
from ticketmill.operators.ranking import exact_percentiles
from ticketmill.plans.lookups import (
    is_service_account_author,
    get_exportable_issues,
    or_none,
    get_comment_events,
    with_constant,
    with_issue,
    with_project_code,
    with_user_name,
)
from ticketmill.sources.tracker import Source, open_tracker

DELAY_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 1000


def resolution_time_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact mean, median and p90 resolution time in hours, by project and priority.

    Issues resolved before they were created are excluded.
    """
    tracker = open_tracker(spark, source)
    resolved_issues = get_exportable_issues(tracker).filter("created <= resolutiondate")
    hours = hours_between(col("created"), col("resolutiondate"))
    durations = with_constant(
        resolved_issues, tracker, "priority", "type_urgence"
    ).select("project", or_none("type_urgence"), hours.alias("hours"))
    stats = exact_percentiles(
        durations,
        ["project", "type_urgence"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        aliased_columns(issues="count(*)", mean_hours="avg(hours)"),
        tracker.hot("issue", "project"),
    )
    return with_project_code(stats, tracker).select("project_code", *stats.columns[1:])


def first_response_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each issue's first comment that is not from its reporter or a service account.

    Response columns are null for issues with no such comment.
    """
    tracker = open_tracker(spark, source)
    human_comments = get_comment_events(tracker).filter(~is_service_account_author())
    first_comments = (
        with_issue(human_comments, tracker, "issue_action", "created", "reporter")
        .filter("time >= created AND NOT author <=> reporter")
        .groupBy("id")
        .agg(*aliased_columns(response="min(struct(time, comment_id, author))"))
        .select("id", "response.*")
    )
    hot_authors = tracker.hot("issue_action", "author")
    responses = with_user_name(
        first_comments, tracker, "author", "responder", hot_authors
    )
    return (
        with_project_code(tracker["issue"], tracker)
        .join(responses, "id", "left")
        .select(
            "id",
            "project_code",
            "comment_id",
            col("time").alias("responded_at"),
            "responder",
            seconds_between(col("created"), col("time")).alias("wait_seconds"),
        )
    )


def approx_comment_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-project percentiles of the seconds from issue creation to each comment.

    Each task builds a small quantile summary of its delays, and only the summaries are merged.
    """
    tracker = open_tracker(spark, source)
    comments = get_comment_events(tracker).select("id", "time")
    issue_comments = with_issue(comments, tracker, "issue_action", "project", "created")
    delay_seconds = seconds_between(col("created"), col("time"))
    estimates = percentile_approx(
        delay_seconds, list(DELAY_PERCENTILES.values()), DELAY_ACCURACY
    )
    stats = (
        issue_comments.filter("time >= created")
        .groupBy("project")
        .agg(count("*").alias("comments"), estimates.alias("estimates"))
    )
    percentile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(DELAY_PERCENTILES)
    ]
    return with_project_code(stats, tracker).selectExpr(
        "project_code", "comments", *percentile_exprs
    )
