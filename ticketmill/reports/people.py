"""User workload and activity reports.

A bot or lead may account for a third of all rows, so rows are aggregated before joining user names.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import month_number, month_start, timestamp_ntz_literal
from ticketmill.history.changes import (
    find_hot_assignees,
    get_change_items,
    count_transitions,
)
from ticketmill.operators.frames import union_all
from ticketmill.operators.skew import HotKeys
from ticketmill.plans.lookups import (
    get_activity_events,
    get_exportable_issues,
    with_project_code,
    with_user_name,
)
from ticketmill.sources.tracker import Source, open_tracker

RECENT_ACTIVITY_WINDOW = timedelta(days=90)

ROLES = ["as_creator", "as_reporter", "as_assignee", "comments", "edits"]

# An HLL sketch with 2^14 registers uses at most 16 KB and has a typical relative error of 0.8%.
SKETCH_BITS = 14


def assignee_workload(
    spark: SparkSession, source: Source, moment: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Count each assignee's open, overdue and recently resolved issues across all projects."""
    tracker = open_tracker(spark, source)
    report_time = timestamp_ntz_literal(moment)
    resolved_at = col("resolutiondate")
    is_open = col("resolution").isNull()
    is_recent = (
        resolved_at >= timestamp_ntz_literal(moment - RECENT_ACTIVITY_WINDOW)
    ) & (resolved_at < report_time)
    workloads = (
        get_exportable_issues(tracker)
        .filter("assignee IS NOT NULL")
        .groupBy(col("assignee").alias("assignee_key"))
        .agg(
            count("*").alias("assigned_issues"),
            count_distinct("project").alias("projects"),
            count_if(is_open).alias("open_issues"),
            count_if(is_open & (col("duedate") < report_time)).alias("overdue"),
            F.min(when(is_open, col("created"))).alias("oldest_open"),
            count_if(~is_open & is_recent).alias("resolved_90d"),
        )
    )
    result = with_user_name(
        workloads, tracker, "assignee_key", "responsable", HotKeys.of()
    )
    return result.select("assignee_key", "responsable", *workloads.columns[1:])


def user_role_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's counts by role and last activity time.

    Being set as reporter or assignee does not count as activity, so idle accounts show as inactive.
    """
    tracker = open_tracker(spark, source)
    # Role numbers are indexes into ROLES.
    unpivot_sql = "stack(3, 0, creator, created, 1, reporter, NULL, 2, assignee, NULL)"
    user_roles = union_all(
        [
            tracker["issue"].selectExpr(f"{unpivot_sql} AS (role, user_key, created)"),
            tracker["issue_action"].selectExpr(
                "3 AS role", "author AS user_key", "created"
            ),
            tracker["changegroup"].selectExpr(
                "4 AS role", "author AS user_key", "created"
            ),
        ]
    )
    count_exprs = {
        name: f"count_if(role = {index})" for index, name in enumerate(ROLES)
    }
    totals = user_roles.groupBy("user_key").agg(
        *aliased_columns(**count_exprs, last_active="max(created)")
    )
    return (
        tracker["app_user"]
        .join(totals, "user_key", "left")
        .select("user_key", "lower_user_name", *ROLES, "last_active")
        .fillna(0, ROLES)
    )


def assignee_handoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Count reassignments from one user to another, along with those in the reverse direction.

    Both directions are aggregated in one row per user pair to avoid a self-join.
    """
    tracker = open_tracker(spark, source)
    changes = get_change_items(tracker, "assignee").select(
        "groupid", "oldvalue", "newvalue"
    )
    pair_counts = (
        count_transitions(tracker, changes.filter("oldvalue <> newvalue"))
        .selectExpr("*", "oldvalue < newvalue AS up")
        .groupBy(
            *aliased_columns(
                low="least(oldvalue, newvalue)", high="greatest(oldvalue, newvalue)"
            )
        )
        .agg(
            *aliased_columns(ups="sum(if(up, count, 0))", issues_up="count_if(up)"),
            *aliased_columns(
                downs="sum(if(up, 0, count))", issues_down="count_if(NOT up)"
            ),
        )
    )
    handoffs = pair_counts.selectExpr(
        """stack(2, low, high, ups, issues_up, downs, high, low, downs, issues_down, ups)
           AS (from_key, to_key, handoffs, issues, reverse_handoffs)"""
    ).filter("handoffs > 0")
    hot_assignees = find_hot_assignees(tracker)
    handoffs = with_user_name(
        handoffs, tracker, "from_key", "from_name", hot_assignees, row_id="to_key"
    )
    handoffs = with_user_name(
        handoffs, tracker, "to_key", "to_name", hot_assignees, row_id="from_key"
    )
    return handoffs.select(
        "from_key",
        "to_key",
        "from_name",
        "to_name",
        "handoffs",
        "issues",
        "reverse_handoffs",
    )


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users who comment or edit, per project, monthly and over twelve months.

    Activity is scanned once to build monthly HLL sketches, which are merged over a rolling
    twelve-month window.
    """
    tracker = open_tracker(spark, source)
    # Hash the author first: HLL sketches ignore empty strings, which are valid user keys here.
    sketch = hll_sketch_agg(xxhash64("author"), SKETCH_BITS)
    monthly_activity = (
        get_activity_events(tracker, "project")
        .filter("author IS NOT NULL")
        .groupBy("project", month_number(col("time")).alias("month"))
        .agg(count("*").alias("actions"), sketch.alias("users"))
    )
    window_12m = Window.partitionBy("project").orderBy("month").rangeBetween(-11, 0)
    return with_project_code(monthly_activity, tracker).select(
        "project_code",
        month_start(col("month")).alias("month_start"),
        "actions",
        hll_sketch_estimate("users").alias("active_users"),
        hll_sketch_estimate(hll_union_agg("users").over(window_12m)).alias(
            "active_users_12m"
        ),
    )
