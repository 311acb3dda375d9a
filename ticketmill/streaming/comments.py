"""Streaming tables derived from comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ticketmill.plans.export import with_lists
from ticketmill.plans.lookups import (
    is_service_account_author,
    get_exportable_issues,
    get_comment_events,
    with_issue,
    with_project_code,
)
from ticketmill.sources.tracker import Tracker
from ticketmill.streaming.following import StreamingAggregateTable


def comment_lists(tracker: Tracker) -> DataFrame:
    """Return the nested comments and comment count for each exported issue that has comments."""
    issues_df = with_lists(
        get_exportable_issues(tracker).select("id"), tracker, ["commentaires"]
    )
    return issues_df.filter("commentaires IS NOT NULL").selectExpr(
        "id", "size(commentaires) AS n_comments", "commentaires"
    )


def daily_activity(tracker: Tracker) -> DataFrame:
    """Aggregate comment activity by project and comment creation date."""
    comments_df = (
        get_comment_events(tracker).filter("time IS NOT NULL").drop("comment_id")
    )
    return (
        with_project_code(
            with_issue(comments_df, tracker, "issue_action", "project"), tracker
        )
        .groupBy("project_code", col("time").cast("date").alias("activity_date"))
        .agg(
            count("*").alias("comments"),
            count_if(is_service_account_author()).alias("service_comments"),
            F.max("time").alias("last_comment"),
        )
    )


COMMENT_LISTS = StreamingAggregateTable(
    name="comment_lists",
    follows="issue_action",
    columns="""
        id BIGINT, n_comments INT,
        commentaires ARRAY<STRUCT<
            create_date TIMESTAMP_NTZ, update_date TIMESTAMP_NTZ, auteur STRING, description STRING
        >>
    """,
    rows=comment_lists,
    combine={
        "n_comments": "int(sum(n_comments))",
        "commentaires": "sort_array(flatten(collect_list(commentaires)))",
    },
)

DAILY_ACTIVITY = StreamingAggregateTable(
    name="daily_activity",
    follows="issue_action",
    ignores=("updated", "actionbody"),
    columns="""
        project_code STRING, activity_date DATE,
        comments BIGINT, service_comments BIGINT, last_comment TIMESTAMP_NTZ
    """,
    rows=daily_activity,
    keys=("project_code", "activity_date"),
    combine={
        "comments": "sum(comments)",
        "service_comments": "sum(service_comments)",
        "last_comment": "max(last_comment)",
    },
)
