"""Lookup joins on tracker tables. Null or unmatched foreign keys yield null unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ticketmill.functions.text import format_id
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_dimension, join_with_skew_handling
from ticketmill.operators.sizes import fits_broadcast
from ticketmill.operators.skew import HotKeys
from ticketmill.sources.schemas import SERVICE_ACCOUNT_PREFIX
from ticketmill.sources.tracker import Tracker


def get_project_codes(tracker: Tracker) -> DataFrame:
    """Return each project's id (aliased to the join key ``project``) and ``project_code``."""
    return tracker["project"].selectExpr("id AS project", "pkey AS project_code")


def get_exportable_issues(tracker: Tracker) -> DataFrame:
    """Return the issues eligible for export: those whose project exists."""
    return join_dimension(
        tracker["issue"], get_project_codes(tracker), "project", "left_semi"
    )


def with_project_code(df: DataFrame, tracker: Tracker) -> DataFrame:
    """Add ``project_code``, and drop the rows whose ``project`` doesn't exist."""
    return join_dimension(df, get_project_codes(tracker), "project", "inner")


def with_issue(df: DataFrame, tracker: Tracker, table: str, *columns: str) -> DataFrame:
    """Add issue ``columns`` to rows from child table ``table``, dropping unmatched rows.

    ``df`` must hold the issue id in ``id``. ``columns`` are SQL expressions.
    """
    issues = tracker["issue"].selectExpr("id", *columns)
    return join_with_skew_handling(df, issues, "id", "inner", tracker.hot_issues(table))


def with_constant(
    df: DataFrame,
    tracker: Tracker,
    kind: str,
    output_col: str,
    join_key: str | None = None,
) -> DataFrame:
    """Add the display name of an issue type, status, priority or resolution as ``output_col``.

    ``join_key`` is the column holding its id. It defaults to ``kind``, as in the issue table.
    """
    join_key = join_key or kind
    lookup_df = get_constants(tracker, kind).selectExpr(
        f"id AS {join_key}", f"pname AS {output_col}"
    )
    return join_dimension(df, lookup_df, join_key)


def get_constants(tracker: Tracker, kind: str) -> DataFrame:
    """Return the constants of one kind. Ids are unique only within a kind."""
    return tracker["issue_constant"].filter(col("kind") == kind)


def or_none(column: str) -> Column:
    """Replace nulls in a string ``column`` with a placeholder, for use as a report grouping key."""
    return coalesce(column, lit("(none)")).alias(column)


def with_user_name(
    df: DataFrame,
    tracker: Tracker,
    join_key: str,
    output_col: str,
    hot_keys: HotKeys | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Add the login name of the user referenced by ``join_key`` as ``output_col``."""
    users = tracker["app_user"].selectExpr(
        f"user_key AS {join_key}", f"lower_user_name AS {output_col}"
    )
    return join_with_skew_handling(df, users, join_key, "left", hot_keys, row_id)


def with_user_roles(issues: DataFrame, tracker: Tracker, **roles: str) -> DataFrame:
    """Add a login name column for each role, passed as ``issue_column="output_column"``.

    If the user table is too large to broadcast, each role requires a shuffle. In that case the
    lookups run on the key columns only, and the wide issue rows are shuffled once, by id.
    """
    can_broadcast = fits_broadcast(tracker["app_user"])
    df = issues if can_broadcast else tracker["issue"].select("id", *roles)
    for join_key, output_col in roles.items():
        df = with_user_name(
            df, tracker, join_key, output_col, tracker.hot("issue", join_key), "id"
        )
    return df if can_broadcast else issues.join(df.drop(*roles), "id")


def is_service_account_author() -> Column:
    """Return whether ``author`` is a service account, or null if ``author`` is null."""
    return col("author").startswith(SERVICE_ACCOUNT_PREFIX)


def with_option(
    field_values: DataFrame, tracker: Tracker, how: str = "left"
) -> DataFrame:
    """Add ``option_id`` and ``option`` to field values whose ``stringvalue`` matches an option id."""
    options = tracker["customfieldoption"].select(
        format_id(col("id")).alias("stringvalue"),
        col("id").alias("option_id"),
        col("customvalue").alias("option"),
    )
    return join_dimension(field_values, options, "stringvalue", how)


def get_field_values(tracker: Tracker, *field_names: str) -> DataFrame:
    """Return custom field values with the field name as ``field``, filtered to ``field_names`` if given.

    Values whose field has been deleted are dropped.
    """
    fields = tracker["customfield"].selectExpr("id AS customfield", "cfname AS field")
    if field_names:
        fields = fields.filter(col("field").isin(*field_names))
    return join_dimension(tracker["customfieldvalue"], fields, "customfield", "inner")


def finite_number_or_null() -> Column:
    """Return ``numbervalue``, or null if it is NaN or infinite."""
    number = col("numbervalue")
    return when(F.abs(number) < float("inf"), number)


def get_comment_events(tracker: Tracker) -> DataFrame:
    """Return comment metadata: ``comment_id``, issue ``id``, ``author`` and ``time``."""
    return tracker["issue_action"].selectExpr(
        "id AS comment_id", "issueid AS id", "author", "created AS time"
    )


def get_activity_events(tracker: Tracker, *issue_columns: str) -> DataFrame:
    """Return ``id``, ``author`` and ``time`` for timestamped comments and change groups on existing issues."""
    events = union_all(
        [get_comment_events(tracker), get_change_groups(tracker)]
    ).select("id", "author", "time")
    issues = tracker["issue"].select("id", *issue_columns)
    hot_keys = tracker.hot_issues("issue_action") | tracker.hot_issues("changegroup")
    return join_with_skew_handling(
        events.filter("time IS NOT NULL"), issues, "id", "inner", hot_keys
    )


def get_change_groups(tracker: Tracker) -> DataFrame:
    """Return change groups aliased for joins: ``groupid``, issue ``id``, ``author`` and ``time``."""
    return tracker["changegroup"].selectExpr(
        "id AS groupid", "issueid AS id", "author", "created AS time"
    )


def with_change_group(
    items: DataFrame, tracker: Tracker, groups: DataFrame
) -> DataFrame:
    """Join change items to ``groups``, derived from :func:`get_change_groups`; drop unmatched items."""
    return join_with_skew_handling(
        items, groups, "groupid", "inner", tracker.hot("changeitem", "groupid")
    )
