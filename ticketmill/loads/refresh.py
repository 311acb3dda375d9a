"""Incrementally refresh a stored nested export."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, greatest, lit, when

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.operators.comparing import diff_by_key
from ticketmill.operators.frames import union_all
from ticketmill.plans.export import validate_project_key, build_nested_export
from ticketmill.plans.lookups import get_exportable_issues, with_project_code
from ticketmill.sinks.datasets import Dataset
from ticketmill.sinks.layered import KeyedTable
from ticketmill.sinks.partitioned import PartitionedTable
from ticketmill.sources.tracker import Source, Tracker, TrackerSubset, open_tracker
from ticketmill.storage import materialize_and_count

log = logging.getLogger(__name__)


def changed_issues_since(
    spark: SparkSession, source: Source, cutoff: datetime = defaults.LAST_EXPORT
) -> DataFrame:
    """Return the exported issues active at or after ``cutoff``, with their last activity time.

    Comments and edits don't always advance an issue's ``updated`` timestamp. ``missed_by_updated``
    flags the issues that a refresh based only on that column would skip.
    """
    tracker = open_tracker(spark, source)
    issues_df = _with_last_activity(
        with_project_code(tracker["issue"], tracker), tracker, cutoff
    )
    is_missed = coalesce(col("updated") < timestamp_ntz_literal(cutoff), lit(True))
    return issues_df.filter("last_activity IS NOT NULL").select(
        "id", "project_code", "last_activity", is_missed.alias("missed_by_updated")
    )


def upsert_export(
    tracker: Tracker, table: KeyedTable, watermark: datetime
) -> DataFrame:
    """Upsert changes into ``table``, a nested export of all projects current as of ``watermark``.

    Only missing issues and those with activity since the watermark are exported; issues no longer
    in the source are deleted. Returns the ``id`` and ``action`` of each affected issue. Runs a full
    load if the table doesn't exist yet. Renaming a user, project or constant changes no issue
    timestamps, so renames only propagate to unaffected rows on a full load.
    """
    issues_df = _with_last_activity(get_exportable_issues(tracker), tracker, watermark)
    source_df = issues_df.selectExpr("id", "last_activity IS NOT NULL AS active")
    target_df = table.read() if table.exists() else tracker["issue"].limit(0)
    action_expr = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN active IS NULL THEN 'deleted'
                     WHEN active THEN 'updated' END AS action"""
    actions_df, affected_count = materialize_and_count(
        source_df.join(target_df.selectExpr("id", "true AS stored"), "id", "full")
        .selectExpr("id", action_expr)
        .filter("action IS NOT NULL")
    )
    if not table.exists():
        table.replace_all(build_nested_export(tracker))
    elif affected_count:
        upserts_df = build_nested_export(
            TrackerSubset.of_ids(tracker, actions_df.select("id"))
        )
        table.merge(upserts_df, actions_df.filter("action = 'deleted'"))
    log.info(
        "Table %s: %d issues inserted, updated or deleted", table.name, affected_count
    )
    return actions_df


class SharedExport(PartitionedTable):
    """A nested export partitioned by project, so each project can be refreshed independently."""

    def __init__(self, dataset: Dataset, name: str):
        super().__init__(dataset, name, "project_code")

    def read(self) -> DataFrame:
        # An empty-string partition value is read back as null, and project keys are never null.
        return super().read().fillna({"project_code": ""})

    def replace_projects(self, export_df: DataFrame) -> None:
        """Overwrite the partition of every project present in ``export_df``."""
        self.replace_partitions(export_df.hint("rebalance", col("project_code")))

    def replace_project(self, project_key: str, export_df: DataFrame) -> None:
        """Overwrite a project's partition with its rows in ``export_df``, even if it has none."""
        project_df = export_df.filter(
            col("project_code") == validate_project_key(project_key)
        )
        self.replace_partitions(project_df, scope=[project_key])


def compare_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two nested exports on all columns and return the added, removed and changed issues."""
    diff_df = diff_by_key(old_df, new_df, "id", comments=array_size("commentaires"))
    delta_expr = (
        "coalesce(new_comments, 0) - coalesce(old_comments, 0) AS comment_delta"
    )
    return diff_df.selectExpr("id", "change_type", "changed_columns", delta_expr)


def _with_last_activity(
    issues_df: DataFrame, tracker: Tracker, cutoff: datetime
) -> DataFrame:
    """Add ``last_activity`` (null if before ``cutoff``). The scan filters out older child rows."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    created_since = col("created") >= cutoff_ts
    comments_df = tracker["issue_action"].filter(
        created_since | (col("updated") >= cutoff_ts)
    )
    child_activity_df = (
        union_all([comments_df, tracker["changegroup"].filter(created_since)])
        .groupBy(col("issueid").alias("id"))
        .agg(*aliased_columns(child_activity="max(greatest(created, updated))"))
    )
    last_activity = greatest("created", "updated", "child_activity")
    recent_activity = when(last_activity >= cutoff_ts, last_activity)
    return issues_df.join(child_activity_df, "id", "left").withColumn(
        "last_activity", recent_activity
    )
