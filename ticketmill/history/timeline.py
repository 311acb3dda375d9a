"""Build an ordered event timeline for each issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from ticketmill.functions.times import micros_between
from ticketmill.operators.frames import union_all
from ticketmill.operators.ordered import row_index, lag_value, apply_window_scans
from ticketmill.plans.lookups import with_user_name
from ticketmill.sources.tracker import Source, open_tracker

# Tie-break order for events with the same timestamp.
EVENT_KINDS = ["created", "comment", "change", "resolved"]


def issue_activity_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Number each issue's creation, comments, edits and resolution, with the time between events.

    Events without a timestamp are excluded. Imported events may predate the issue's creation.
    """
    tracker = open_tracker(spark, source)

    def select_events(
        kind: str, table: str, issue_col: str, time_col: str, *extra_exprs: str
    ) -> DataFrame:
        return (
            tracker[table]
            .filter(f"{time_col} IS NOT NULL")
            .selectExpr(
                f"{issue_col} AS id",
                f"{time_col} AS event_time",
                f"{EVENT_KINDS.index(kind)} AS kind",
                "id AS source_id",
                *extra_exprs,
            )
        )

    authored_df = union_all(
        [
            select_events("created", "issue", "id", "created", "creator AS author"),
            select_events("comment", "issue_action", "issueid", "created", "author"),
            select_events("change", "changegroup", "issueid", "created", "author"),
        ]
    )
    hot_authors = (
        tracker.hot("issue", "creator")
        | tracker.hot("issue_action", "author")
        | tracker.hot("changegroup", "author")
    )
    authored_df = with_user_name(
        authored_df, tracker, "author", "actor", hot_authors, "source_id"
    )
    timeline_df = apply_window_scans(
        union_all(
            [
                authored_df.drop("author"),
                select_events("resolved", "issue", "id", "resolutiondate"),
            ]
        ),
        ["id"],
        ["event_time", "kind", "source_id"],
        {"place": row_index(), "previous_time": lag_value("event_time")},
        tracker.hot_issues("issue_action") | tracker.hot_issues("changegroup"),
        parents=tracker["issue"].select("id"),
    )
    return timeline_df.select(
        "id",
        expr("int(place + 1) AS event_no"),
        get(lit(EVENT_KINDS), "kind").alias("event_kind"),
        "source_id",
        "event_time",
        "actor",
        micros_between(col("previous_time"), col("event_time")).alias("gap_micros"),
    )
