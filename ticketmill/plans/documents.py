"""Build the change history as nested documents: issue, change group, field, values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import union_all
from ticketmill.operators.nesting import (
    nest_in_pages,
    with_list_index,
    collect_sorted_slices,
)
from ticketmill.operators.ordered import SLICE
from ticketmill.operators.unnesting import MAX_NESTING, unnest
from ticketmill.plans.lookups import get_change_groups
from ticketmill.plans.tables import PAGE_SIZE
from ticketmill.sources.tracker import Source, Tracker, open_tracker

HISTORY_TABLE = "history"


def build_history_documents(tracker: Tracker, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build one document per issue, with arrays nested three levels deep.

    ``changes`` holds the change groups in chronological order. Each group has ``fields``, and each
    field has ``new_values``. Histories with more than ``page_size`` groups are paginated across rows.
    """
    issues_df = tracker["issue"].select("id", "project", "issuenum", "summary")
    change_groups_df = get_change_groups(tracker).selectExpr(
        "id", "time AS date", "groupid AS group_id"
    )
    indexed_df = with_list_index(
        change_groups_df,
        "id",
        tracker.hot_issues("changegroup"),
        issues_df.select("id"),
    )
    # Spark estimates each array as a single element, so without the hint it might broadcast this side.
    field_lists_df = _build_field_lists(
        tracker, change_groups_df.join(issues_df, "id")
    ).hint("merge")
    changes_df = indexed_df.join(field_lists_df, "group_id", "left")
    return nest_in_pages(
        issues_df, "id", {"changes": changes_df}, page_size, page_bytes=None
    )


def build_history_tables(
    tracker: Tracker, max_nesting: int = MAX_NESTING
) -> dict[str, DataFrame]:
    """Flatten the history documents into a parent table and one table per level, keyed by name."""
    return unnest(
        build_history_documents(tracker), HISTORY_TABLE, ("id", "group_id"), max_nesting
    )


def unnest_two_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the second-level table of :func:`build_history_tables`: one row per change group and field.

    The field's new values exceed the nesting limit, so they remain in the row as a JSON array.
    """
    tables = build_history_tables(open_tracker(spark, source), max_nesting=2)
    return tables[f"{HISTORY_TABLE}__changes__fields"].selectExpr(
        "id",
        "changes_idx AS change_idx",
        "list_idx AS field_idx",
        "group_id",
        "field",
        "new_values",
    )


def _build_field_lists(tracker: Tracker, change_groups_df: DataFrame) -> DataFrame:
    """Build each change group's ``fields``. Both aggregations and the later join share one shuffle.

    Items of a hot change group are presorted in slices if the group is in ``change_groups_df``.
    """
    items_df = tracker["changeitem"].selectExpr(
        "groupid AS group_id", "field", "newvalue"
    )
    items_df = items_df.filter("group_id IS NOT NULL")
    hot_keys = tracker.hot("changeitem", "groupid")
    chunks_df = items_df.filter(~hot_keys.contains("group_id")).selectExpr(
        "group_id", "field", "array(struct(newvalue)) AS elements"
    )
    chunk_expr = "struct(elements)"
    if (matched_hot_keys := hot_keys.among(change_groups_df, "group_id")).values:
        hot_items_df = items_df.filter(matched_hot_keys.contains("group_id"))
        hot_items_df = hot_items_df.selectExpr(
            "struct(group_id, field) AS owner", "newvalue"
        )
        slices_df = collect_sorted_slices(hot_items_df, "owner", "slice").select(
            "owner.*", "slice.*"
        )
        chunks_df = union_all([chunks_df, slices_df])
        chunk_expr = f"struct({SLICE}, elements)"
    return (
        chunks_df.repartition("group_id")
        .groupBy("group_id", "field")
        .agg(
            *aliased_columns(
                new_values=f"flatten(sort_array(collect_list({chunk_expr})).elements).newvalue"
            )
        )
        .groupBy("group_id")
        .agg(
            *aliased_columns(
                fields="sort_array(collect_list(struct(field, new_values)))"
            )
        )
    )
