"""Element rows for an issue's four lists: the issue ``id`` followed by the element's fields.

Column names, many of them French, match those expected by downstream warehouse consumers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from ticketmill.functions.text import format_double, format_timestamp
from ticketmill.operators.sizes import fits_broadcast
from ticketmill.operators.skew import HotKeys
from ticketmill.plans.lookups import (
    get_change_groups,
    get_field_values,
    with_change_group,
    with_option,
    with_user_name,
)
from ticketmill.sources.tracker import Tracker

CHANGE_FIELDS = ["field", "oldvalue", "oldstring", "newvalue", "newstring"]


def labels(tracker: Tracker) -> DataFrame:
    return tracker["issue_label"].selectExpr("issue AS id", "labeltext AS value")


def comments(tracker: Tracker) -> DataFrame:
    comments_df = tracker["issue_action"]
    hot_authors = tracker.hot("issue_action", "author")
    return with_user_name(
        comments_df, tracker, "author", "auteur", hot_authors, "id"
    ).selectExpr(
        "issueid AS id",
        "created AS create_date",
        "updated AS update_date",
        "auteur",
        "actionbody AS description",
    )


def custom_fields(tracker: Tracker) -> DataFrame:
    """Return custom field values. For a selected option, ``value`` is its id and ``option`` its label."""
    return with_option(get_field_values(tracker), tracker).select(
        col("issue").alias("id"),
        "field",
        "option",
        coalesce_value_as_text().alias("value"),
    )


def coalesce_value_as_text() -> Column:
    """Return the first non-null of a field value's four typed columns, formatted as a string."""
    return coalesce(
        "stringvalue",
        format_double("numbervalue"),
        "textvalue",
        format_timestamp(col("datevalue")),
    )


def get_changes_with_group_id(tracker: Tracker) -> DataFrame:
    """Return the rows of :func:`changes` with their change group id as ``group_id``."""

    def with_author(df: DataFrame) -> DataFrame:
        hot_authors = tracker.hot("changegroup", "author")
        return with_user_name(df, tracker, "author", "auteur", hot_authors, "groupid")

    # If the author lookup needs a shuffle, apply it to the groups first to keep the items out of it.
    if fits_broadcast(tracker["app_user"]):
        changes_df = with_author(
            with_change_group(
                tracker["changeitem"], tracker, get_change_groups(tracker)
            )
        )
    else:
        changes_df = with_change_group(
            tracker["changeitem"], tracker, with_author(get_change_groups(tracker))
        )
    return changes_df.selectExpr(
        "id", "groupid AS group_id", "time AS date", "auteur", *CHANGE_FIELDS
    )


def changes(tracker: Tracker) -> DataFrame:
    """Return one row per changed field, with the timestamp and author of its change group."""
    return get_changes_with_group_id(tracker).drop("group_id")


class IssueListSpec(NamedTuple):
    elements: Callable[[Tracker], DataFrame]
    source_table: str


ISSUE_LISTS = {
    "etiquettes": IssueListSpec(labels, "issue_label"),
    "commentaires": IssueListSpec(comments, "issue_action"),
    "custom_fields": IssueListSpec(custom_fields, "customfieldvalue"),
    "changelog": IssueListSpec(changes, "changeitem"),
}


def get_list_elements(tracker: Tracker, list_name: str) -> DataFrame:
    """Return the elements of one list, excluding rows with a null issue id."""
    return ISSUE_LISTS[list_name].elements(tracker).filter("id IS NOT NULL")


def get_list_hot_keys(tracker: Tracker, list_name: str) -> HotKeys:
    """Return the list's hot keys: ids of issues with too many elements for a single task."""
    return tracker.hot_issues(ISSUE_LISTS[list_name].source_table)
