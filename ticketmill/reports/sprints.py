"""Report on sprint contents and scope changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.columns import aliased_columns
from ticketmill.history.changes import get_change_items
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.plans.lookups import (
    get_change_groups,
    get_field_values,
    with_change_group,
    with_project_code,
)
from ticketmill.plans.wide import STORY_POINTS, pivot_custom_fields
from ticketmill.sources.tracker import Source, open_tracker

# Boolean columns that describe how an issue relates to a sprint.
SPRINT_RELATIONS = ["belongs", "entered", "departed", "carried"]


def sprint_report(
    spark: SparkSession, source: Source, field: str = "Sprint"
) -> DataFrame:
    """Summarize issues, story points and moves (in, out, carried over) per project and sprint.

    Membership comes from the custom ``field``, and moves from its change history. An issue is
    counted once per metric, regardless of how often it was moved.
    """
    tracker = open_tracker(spark, source)
    memberships = get_field_values(tracker, field).selectExpr(
        "issue AS id", "stringvalue AS sprint", "true AS belongs"
    )
    changes = get_change_items(tracker, field).filter("NOT oldstring <=> newstring")
    moves = with_change_group(
        changes, tracker, get_change_groups(tracker).select("groupid", "id")
    ).selectExpr(
        "id",
        """stack(2, newstring, true, false, false, oldstring, false, true, newstring <> '')
           AS (sprint, entered, departed, carried)""",
    )
    issue_sprints = (
        union_all([memberships, moves])
        .filter("id IS NOT NULL AND sprint <> ''")
        .groupBy("id", "sprint")
        .agg(
            *aliased_columns(**{flag: f"bool_or({flag})" for flag in SPRINT_RELATIONS})
        )
    )
    issues = (
        with_project_code(tracker["issue"], tracker)
        .selectExpr("id", "project_code", "resolution IS NOT NULL AS resolved")
        .join(pivot_custom_fields(tracker, {"estimate": STORY_POINTS}), "id", "left")
    )
    hot_issues = tracker.hot_issues("customfieldvalue") | tracker.hot_issues(
        "changeitem"
    )
    metrics = aliased_columns(
        issues="count_if(belongs)",
        resolved_issues="count_if(belongs AND resolved)",
        points="coalesce(sum(estimate) FILTER (WHERE belongs), 0)",
        resolved_points="coalesce(sum(estimate) FILTER (WHERE belongs AND resolved), 0)",
        moved_in="count_if(entered)",
        moved_out="count_if(departed)",
        carried_over="count_if(carried)",
    )
    return (
        join_with_skew_handling(issue_sprints, issues, "id", "inner", hot_issues)
        .groupBy("project_code", "sprint")
        .agg(*metrics)
    )
