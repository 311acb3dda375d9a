"""The flat export: a parent table and one child table per list.

The tables are equivalent to unnesting the nested export, but are built directly from the child
rows. No full list is ever collected, so an issue may have any number of elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.nesting import PAGE_BYTES, nest_in_pages, with_list_index
from ticketmill.operators.unnesting import child_table_name
from ticketmill.parallel import run_concurrently
from ticketmill.plans.elements import ISSUE_LISTS, get_list_elements, get_list_hot_keys
from ticketmill.plans.export import validate_project_key, build_parent_rows
from ticketmill.plans.lookups import get_exportable_issues
from ticketmill.sources.tracker import Source, Tracker, open_tracker

PARENT_TABLE = "issues"
PAGE_SIZE = 200


def get_table_names(parent_table: str = PARENT_TABLE) -> list[str]:
    """Return the parent table name followed by the child table names."""
    return [
        parent_table,
        *[child_table_name(parent_table, name) for name in ISSUE_LISTS],
    ]


def build_child_rows(
    tracker: Tracker, list_name: str, issues: DataFrame | None = None
) -> DataFrame:
    """Return one list's elements with their list indexes.

    If ``issues`` is given, only its ids are kept. Its other columns are joined to the rows in the
    same shuffle that assigns the indexes.
    """
    elements = get_list_elements(tracker, list_name)
    return with_list_index(
        elements, "id", get_list_hot_keys(tracker, list_name), issues
    )


def build_all_child_rows(
    tracker: Tracker, issues: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Run :func:`build_child_rows` for every list and return the results keyed by list name."""
    return run_concurrently(
        tracker.spark, lambda name: build_child_rows(tracker, name, issues), ISSUE_LISTS
    )


def build_project_tables(
    tracker: Tracker, project_key: str, parent_table: str = PARENT_TABLE
) -> dict[str, DataFrame]:
    """Build the five tables for one project, keyed by table name."""
    project_tracker = tracker.of_project(validate_project_key(project_key))
    return key_by_table_name(
        parent_table,
        build_parent_rows(project_tracker),
        build_all_child_rows(project_tracker),
    )


def build_all_project_tables(
    tracker: Tracker, parent_table: str = PARENT_TABLE
) -> dict[str, DataFrame]:
    """Build the five tables for all projects combined, keyed by table name."""
    child_dfs = build_all_child_rows(tracker, _get_exported_ids(tracker))
    return key_by_table_name(parent_table, build_parent_rows(tracker), child_dfs)


def key_by_table_name(
    parent_table: str, parent_df: DataFrame, child_dfs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    child_tables = {
        child_table_name(parent_table, name): df for name, df in child_dfs.items()
    }
    return {parent_table: parent_df} | child_tables


def child_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the label table for all projects, preserving null, empty and duplicate labels."""
    return _build_child_table(open_tracker(spark, source), "etiquettes")


def child_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Build the comment table for all projects, with the authors' login names."""
    return _build_child_table(open_tracker(spark, source), "commentaires")


def child_custom_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Build the custom field table for all projects, with option labels and values as strings."""
    return _build_child_table(open_tracker(spark, source), "custom_fields")


def child_changelog(spark: SparkSession, source: Source) -> DataFrame:
    """Build the changelog table for all projects, with one row per changed field."""
    return _build_child_table(open_tracker(spark, source), "changelog")


def issue_export_paged(
    spark: SparkSession,
    source: Source,
    page_size: int = PAGE_SIZE,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Build a paginated nested export of all projects for targets with a row size limit.

    An issue's first row has ``list_offset`` 0 and the first ``page_size`` elements of each list, or
    fewer if ``page_bytes`` is reached. Remaining elements go in additional rows with the same id,
    so no list is truncated.
    """
    tracker = open_tracker(spark, source)
    child_dfs = build_all_child_rows(tracker, _get_exported_ids(tracker))
    return nest_in_pages(
        build_parent_rows(tracker), "id", child_dfs, page_size, page_bytes
    )


def _build_child_table(tracker: Tracker, list_name: str) -> DataFrame:
    return build_child_rows(tracker, list_name, _get_exported_ids(tracker))


def _get_exported_ids(tracker: Tracker) -> DataFrame:
    return get_exportable_issues(tracker).select("id")
