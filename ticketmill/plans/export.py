"""The nested export: one row per issue with 22 flat columns and four lists."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill import defaults
from ticketmill.functions.text import format_json
from ticketmill.operators.joins import join_dimension
from ticketmill.operators.nesting import nest
from ticketmill.parallel import run_concurrently
from ticketmill.plans.elements import ISSUE_LISTS, get_list_elements, get_list_hot_keys
from ticketmill.plans.lookups import (
    get_constants,
    get_exportable_issues,
    with_constant,
    with_user_roles,
)
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tracker import Source, Tracker, open_tracker
from ticketmill.storage import create_scratch_folder

log = logging.getLogger(__name__)

# Maps each flat warehouse column to its source expression, in schema order.
PARENT_COLUMNS = {
    "id": "id",
    "project": "project_name",
    "project_code": "project_code",
    "numero": "issuenum",
    "type_urgence": "priority_name",
    "type_tache": "type_name",
    "sous_type_tache": "type_style",
    "resume": "summary",
    "status_tache": "status_name",
    "createur": "creator_name",
    "rapporteur": "reporter_name",
    "responsable": "assignee_name",
    "resolution": "resolution_name",
    "niveau_securite": "levelname",
    "nb_votes": "coalesce(votes, 0)",
    "nb_observateurs": "coalesce(watches, 0)",
    "description": "description",
    "priorite": "priority",
    "create_date": "created",
    "update_date": "updated",
    "resolution_date": "resolutiondate",
    "echeance_date": "duedate",
}

EXPORT_COLUMNS = [*PARENT_COLUMNS, *ISSUE_LISTS]


def validate_project_key(project_key: str | None) -> str:
    """Reject a missing key: it would match no rows, and an empty load would truncate the target."""
    if not project_key:
        raise ValueError("a project key is required")
    return project_key


def build_parent_rows(tracker: Tracker) -> DataFrame:
    """Build the flat columns for every issue whose project exists."""
    projects = tracker["project"].selectExpr(
        "id AS project", "pname AS project_name", "pkey AS project_code"
    )
    issue_types = get_constants(tracker, "issuetype").selectExpr(
        "id AS issuetype", "pname AS type_name", "pstyle AS type_style"
    )
    security_levels = tracker["security_level"].selectExpr(
        "id AS securitylevel", "levelname"
    )

    df = join_dimension(tracker["issue"], projects, "project", "inner")
    df = join_dimension(df, issue_types, "issuetype")
    df = with_constant(df, tracker, "issuestatus", "status_name")
    df = with_constant(df, tracker, "priority", "priority_name")
    df = with_constant(df, tracker, "resolution", "resolution_name")
    df = join_dimension(df, security_levels, "securitylevel")
    df = with_user_roles(
        df,
        tracker,
        creator="creator_name",
        reporter="reporter_name",
        assignee="assignee_name",
    )
    return df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in PARENT_COLUMNS.items()]
    )


def with_lists(
    issues: DataFrame, tracker: Tracker, list_names: Collection[str] = ISSUE_LISTS
) -> DataFrame:
    """Add the given lists (all four by default) to a DataFrame keyed by issue ``id``."""
    elements = run_concurrently(
        tracker.spark, lambda name: get_list_elements(tracker, name), list_names
    )
    return nest(
        issues,
        "id",
        elements,
        {name: get_list_hot_keys(tracker, name) for name in list_names},
    )


def build_nested_export(tracker: Tracker) -> DataFrame:
    """Build all 26 export columns for every issue whose project exists."""
    return with_lists(build_parent_rows(tracker), tracker)


def export_project(spark: SparkSession, source: Source, project_key: str) -> DataFrame:
    """Return one project's issues with lookups resolved and the four lists nested.

    Lists preserve duplicates and nulls, are null when empty and are sorted ascending field by
    field. Each list must fit in one row; the flat tables and the paged export have no such limit.
    """
    validate_project_key(project_key)
    project_tracker = open_tracker(spark, source).of_project(project_key)
    export_df = build_nested_export(project_tracker)
    if log.isEnabledFor(logging.INFO):
        # Every lookup key is unique, so the export has exactly one row per selected issue.
        column_count = len(export_df.columns)
        row_count = project_tracker["issue"].count()
        log.info(
            "Project %s: %d columns, %d rows extracted",
            project_key,
            column_count,
            row_count,
        )
    return export_df


def issue_export(spark: SparkSession, source: Source) -> DataFrame:
    """Build the nested export for the main project."""
    return export_project(spark, source, defaults.MAIN_PROJECT)


def issue_export_from_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Take a reusable snapshot partitioned by project, then export the main project from it."""
    snapshot = Snapshot.take(
        open_tracker(spark, source), create_scratch_folder(spark, "snapshot")
    )
    return issue_export(spark, snapshot)


def issue_export_all_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Build the nested export for all projects in a single pass over the tables."""
    return build_nested_export(open_tracker(spark, source))


def issues_parent_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the parent table referenced by the child tables: 22 flat columns, for all projects."""
    return build_parent_rows(open_tracker(spark, source))


def issue_lists_as_json(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each issue's lists to deterministic JSON for warehouses with JSON columns."""
    tracker = open_tracker(spark, source)
    nested_df = with_lists(get_exportable_issues(tracker).select("id"), tracker)
    return nested_df.select(
        "id",
        *[
            format_json(col(name), nested_df.schema[name].dataType).alias(name)
            for name in ISSUE_LISTS
        ],
    )
