"""Change history for fields whose current value is a column in the issue table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill.operators.frames import union_all
from ticketmill.operators.ordered import (
    lead_value,
    latest,
    row_index,
    apply_window_scans,
)
from ticketmill.operators.skew import HotKeys
from ticketmill.plans.lookups import get_change_groups, with_change_group, with_issue
from ticketmill.sources.tracker import Source, Tracker, open_tracker

# Maps each change log field to the issue column that holds its current value.
TRACKED_FIELDS = {
    "status": "issuestatus",
    "assignee": "assignee",
    "priority": "priority",
    "resolution": "resolution",
}

# Edits can share a timestamp and set a field twice, so ids and values act as tie-breakers.
CHANGE_ORDER = ["time", "groupid", "newvalue", "oldvalue"]


def get_change_items(tracker: Tracker, *fields: str) -> DataFrame:
    """Return the change items whose field name exactly matches one of ``fields``."""
    return tracker["changeitem"].filter(col("field").isin(*fields))


def find_hot_assignees(tracker: Tracker) -> HotKeys:
    """Find hot keys, including null, among current and historical assignees."""
    assignees_df = get_change_items(tracker, "assignee").selectExpr(
        "explode(array(oldvalue, newvalue)) AS user"
    )
    return HotKeys.probe(assignees_df, "user") | tracker.hot("issue", "assignee")


def get_dated_edits(tracker: Tracker) -> DataFrame:
    """Return ``groupid``, ``id`` and ``time`` for edits with a non-null issue id and timestamp."""
    return (
        get_change_groups(tracker)
        .filter("id IS NOT NULL AND time IS NOT NULL")
        .drop("author")
    )


def get_dated_changes(tracker: Tracker, *fields: str) -> DataFrame:
    """Return change items for ``fields`` with issue ``id`` and ``time``, without deduplicating."""
    return with_change_group(
        get_change_items(tracker, *fields), tracker, get_dated_edits(tracker)
    )


def count_transitions(
    tracker: Tracker, items_df: DataFrame, *issue_columns: str
) -> DataFrame:
    """Count distinct change items per existing issue and pair of non-null old and new values."""
    non_null_df = items_df.filter("oldvalue IS NOT NULL AND newvalue IS NOT NULL")
    changes_df = with_change_group(
        non_null_df, tracker, get_change_groups(tracker).select("groupid", "id")
    )
    counts_df = changes_df.distinct().groupBy("id", "oldvalue", "newvalue").count()
    return with_issue(counts_df, tracker, "changeitem", *issue_columns)


def build_field_versions(
    tracker: Tracker, *fields: str, issue_columns: Sequence[str] = ()
) -> DataFrame:
    """Build an SCD Type 2 history per issue and field: ``value``, ``valid_from`` and ``valid_to``.

    ``version`` 0 starts at issue creation, and each distinct change starts a new version.
    ``replaced`` is the old value recorded by the next change. Each row also includes the issue's
    ``project``, ``created`` and ``issue_columns``, and the field's current value as ``present``.
    """
    stack_args = ", ".join(f"'{field}', {TRACKED_FIELDS[field]}" for field in fields)
    struct_fields = ", ".join(["project", "created", "present", *issue_columns])
    initial_df = (
        tracker["issue"]
        .selectExpr("*", f"stack({len(fields)}, {stack_args}) AS (field, present)")
        .selectExpr("id", "field", f"struct({struct_fields}) AS opening")
    )
    # Initial rows have a null time and sort first, so their issue columns can be forward-filled
    # onto the changes, avoiding a join. Changes to deleted issues end up with a null issue.
    scans = {
        "issue": latest("opening"),
        "version": row_index(),
        "valid_to": lead_value("time"),
        "replaced": lead_value("oldvalue"),
    }
    changelog_df = union_all([get_dated_changes(tracker, *fields), initial_df])
    hot_keys = tracker.hot_issues("changeitem")
    versions_df = apply_window_scans(
        changelog_df, ["id", "field"], CHANGE_ORDER, scans, hot_keys, distinct=True
    )
    return versions_df.filter("issue IS NOT NULL").selectExpr(
        "id",
        "field",
        "version",
        """CASE WHEN version > 0 THEN newvalue
                WHEN valid_to IS NOT NULL THEN replaced
                ELSE issue.present END AS value""",
        "coalesce(time, issue.created) AS valid_from",
        "valid_to",
        "replaced",
        "issue.*",
    )


def issue_field_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the history of status, assignee, priority and resolution for point-in-time joins.

    The change log is used as is: nulls, repeated values and empty or inverted intervals are kept.
    """
    return build_field_versions(
        open_tracker(spark, source), *TRACKED_FIELDS
    ).selectExpr(
        "id", "field", "int(version) AS version", "value", "valid_from", "valid_to"
    )
