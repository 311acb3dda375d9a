"""Streaming tables derived from issue edits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketmill.functions.columns import aliased_columns
from ticketmill.history.changes import get_dated_edits, get_change_items
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.plans.elements import get_changes_with_group_id
from ticketmill.plans.lookups import get_exportable_issues, with_constant
from ticketmill.sources.tracker import Tracker
from ticketmill.streaming.following import StreamingTable, StreamingAggregateTable


def changelog(tracker: Tracker) -> DataFrame:
    """Return one row per field change of an exported issue, with the edit's id, time and author."""
    issue_ids_df = get_exportable_issues(tracker).select("id")
    hot_keys = tracker.hot_issues("changeitem")
    return join_with_skew_handling(
        get_changes_with_group_id(tracker), issue_ids_df, "id", "inner", hot_keys
    )


def current_status(tracker: Tracker) -> DataFrame:
    """Return the status set by each issue's latest status edit, and the status edit count.

    Timestamp ties are broken by the highest edit id, and ties within an edit by the highest status.
    """
    statuses_df = (
        get_change_items(tracker, "status")
        .groupBy("groupid")
        .agg(*aliased_columns(status_id="max(newvalue)"))
    )
    latest_edit_sql = "max(struct(time AS changed_at, groupid AS group_id, status_id))"
    latest_status_df = (
        statuses_df.join(get_dated_edits(tracker), "groupid")
        .groupBy("id")
        .agg(*aliased_columns(last=latest_edit_sql, status_edits="count(*)"))
        .select("id", "last.*", "status_edits")
    )
    return with_constant(
        latest_status_df, tracker, "issuestatus", "status_tache", "status_id"
    ).select(
        "id", "status_id", "status_tache", "changed_at", "status_edits", "group_id"
    )


CHANGELOG = StreamingTable(
    name="changelog",
    follows="changegroup",
    columns="""
        id BIGINT, group_id BIGINT, date TIMESTAMP_NTZ, auteur STRING,
        field STRING, oldvalue STRING, oldstring STRING, newvalue STRING, newstring STRING
    """,
    rows=changelog,
)

CURRENT_STATUS = StreamingAggregateTable(
    name="current_status",
    follows="changegroup",
    columns="""
        id BIGINT, status_id STRING, status_tache STRING,
        changed_at TIMESTAMP_NTZ, status_edits BIGINT, group_id BIGINT
    """,
    rows=current_status,
    combine={
        "status_edits": "sum(status_edits)",
        **{
            column: f"max_by({column}, (changed_at, group_id))"
            for column in ("status_id", "status_tache", "changed_at", "group_id")
        },
    },
)
