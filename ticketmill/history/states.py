"""Point-in-time lookups of issue field values.

A field's value is the new value of its latest change at or before the as-of time. Before its first
change, it is that change's old value. A field that never changed uses its current value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.history.changes import (
    CHANGE_ORDER,
    TRACKED_FIELDS,
    find_hot_assignees,
    get_dated_changes,
)
from ticketmill.operators.frames import union_all
from ticketmill.operators.ordered import first_non_null, latest, apply_window_scans
from ticketmill.plans.lookups import (
    get_comment_events,
    with_constant,
    with_project_code,
    with_user_name,
)
from ticketmill.sources.tracker import Source, open_tracker

STATE_COLUMNS = {
    "status": "status_id",
    "assignee": "assignee_key",
    "priority": "priority_id",
    "resolution": "resolution_id",
}


def issue_state_as_of(
    spark: SparkSession, source: Source, moment: datetime = defaults.YEAR_START
) -> DataFrame:
    """Return status, assignee, priority and resolution at ``moment`` for issues created by then."""
    tracker = open_tracker(spark, source)
    as_of = timestamp_ntz_literal(moment)
    changes_df = get_dated_changes(tracker, *TRACKED_FIELDS).withColumns(
        {"change": struct(*CHANGE_ORDER), "past": col("time") <= as_of}
    )
    agg_exprs = {}
    for field in TRACKED_FIELDS:
        agg_exprs[f"last_{field}"] = (
            f"max(change) FILTER (WHERE field = '{field}' AND past)"
        )
        agg_exprs[f"first_{field}"] = (
            f"min(change) FILTER (WHERE field = '{field}' AND NOT past)"
        )
    value_columns = [
        _value_as_of(f"last_{field}", f"first_{field}", TRACKED_FIELDS[field]).alias(
            column
        )
        for field, column in STATE_COLUMNS.items()
    ]
    states_df = (
        with_project_code(tracker["issue"].filter(col("created") <= as_of), tracker)
        .join(changes_df.groupBy("id").agg(*aliased_columns(**agg_exprs)), "id", "left")
        .select("id", "project_code", *value_columns)
    )
    enriched_df = with_user_name(
        states_df, tracker, "assignee_key", "responsable", find_hot_assignees(tracker)
    )
    enriched_df = with_constant(
        enriched_df, tracker, "issuestatus", "status_tache", "status_id"
    )
    return enriched_df.select(*states_df.columns, "status_tache", "responsable")


def comment_status_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issue's status as of each timestamped comment, and when that status was set.

    Comments and changes are unioned into one ordered sequence per issue, which avoids joining
    each comment to all of its issue's changes.
    """
    tracker = open_tracker(spark, source)
    comments_df = get_comment_events(tracker).filter("time IS NOT NULL").drop("author")
    changes_df = get_dated_changes(tracker, "status").select(
        "id", "time", struct(*CHANGE_ORDER).alias("change")
    )
    # Changes have a null comment_id, so they sort before comments with the same timestamp.
    events_df = apply_window_scans(
        union_all([comments_df, changes_df]),
        ["id"],
        ["time", "comment_id", "change"],
        {"last_change": latest("change"), "first_change": first_non_null("change")},
        tracker.hot_issues("issue_action") | tracker.hot_issues("changeitem"),
        parents=tracker["issue"].select("id", "issuestatus"),
    )
    return events_df.filter("comment_id IS NOT NULL").select(
        "comment_id",
        col("id").alias("issue_id"),
        _value_as_of("last_change", "first_change", "issuestatus").alias("status_id"),
        col("last_change.time").alias("status_since"),
    )


def _value_as_of(last_change: str, first_change: str, current_value: str) -> Column:
    """Resolve a field's as-of value. Do not use ``coalesce``: a logged null means "unset"."""
    return expr(f"""CASE WHEN {last_change} IS NOT NULL THEN {last_change}.newvalue
                 WHEN {first_change} IS NOT NULL THEN {first_change}.oldvalue
                 ELSE {current_value} END""")
