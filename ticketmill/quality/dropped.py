"""Find the rows that the export's inner joins silently drop, and report the reason.

Each row gets the first ``outcome`` that applies: ``no_group`` (missing change group), ``no_issue``,
``no_project``, ``no_field`` (missing custom field), ``no_items`` (change group with no items), or
otherwise ``exported``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_dimension, join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.sinks.datasets import Dataset
from ticketmill.sources.schemas import ISSUE_ID_COLUMNS
from ticketmill.sources.tracker import Source, Tracker, open_tracker
from ticketmill.storage import materialize

log = logging.getLogger(__name__)

QUARANTINE_PREFIX = "dropped_"


def find_dropped_rows(tracker: Tracker) -> dict[str, DataFrame]:
    """Return the rows excluded from every export with their ``outcome``, keyed by source table.

    The dropped ids are computed first, from key columns only. As long as they are few enough to
    broadcast, the wide source rows are then selected without a shuffle.
    """
    issues = _flag_missing_dimension(tracker["issue"], tracker, "project", "no_project")
    dropped_issue_ids = materialize(_find_dropped_issue_ids(tracker, issues))
    flagged = {"issue": issues}
    for table, join_key in ISSUE_ID_COLUMNS.items():
        hot_keys = tracker.hot_issues(table)
        flagged[table] = _inherit_parent_outcome(
            tracker[table], join_key, dropped_issue_ids, "no_issue", hot_keys
        )
    flagged["customfieldvalue"] = _flag_missing_dimension(
        flagged["customfieldvalue"], tracker, "customfield", "no_field"
    )

    dropped_group_ids = materialize(
        _find_dropped_group_ids(tracker, flagged["changegroup"])
    )
    flagged["changegroup"] = tracker["changegroup"].join(dropped_group_ids, "id")
    hot_keys = tracker.hot("changeitem", "groupid")
    flagged["changeitem"] = _inherit_parent_outcome(
        tracker["changeitem"], "groupid", dropped_group_ids, "no_group", hot_keys
    )
    return {
        table: df.filter("outcome IS NOT NULL").select(
            *tracker[table].columns, "outcome"
        )
        for table, df in flagged.items()
    }


def export_dropped_rows(
    spark: SparkSession, source: Source, quarantine: Dataset | None = None
) -> DataFrame:
    """Quarantine dropped rows in ``dropped_<table>`` tables and return counts by table and outcome.

    The counts for each source table sum to its total row count.
    """
    tracker = open_tracker(spark, source)
    quarantine = quarantine or Dataset.scratch(spark)
    dropped = find_dropped_rows(tracker)
    quarantined_counts = quarantine.replace_tables(
        {QUARANTINE_PREFIX + t: dropped[t] for t in dropped}
    )
    log.info("Rows set aside in dataset %s: %s", quarantine.name, quarantined_counts)

    # Count every row as exported; each quarantined row then adds -1 to exported and +1 to its outcome.
    count_dfs = []
    for table in dropped:
        baseline_df = tracker[table].selectExpr("'exported' AS outcome", "1 AS rows")
        adjustments_df = quarantine.read(QUARANTINE_PREFIX + table).selectExpr(
            "stack(2, 'exported', -1, outcome, 1) AS (outcome, rows)"
        )
        count_dfs.append(
            baseline_df.union(adjustments_df).withColumn("source_table", lit(table))
        )
    grouped = union_all(count_dfs).groupBy("source_table", "outcome")
    return grouped.agg(*aliased_columns(row_count="sum(rows)")).filter("row_count > 0")


def _find_dropped_issue_ids(tracker: Tracker, issues: DataFrame) -> DataFrame:
    referenced_ids = union_all(
        tracker[t].selectExpr(f"{key} AS id") for t, key in ISSUE_ID_COLUMNS.items()
    )
    return (
        referenced_ids.distinct()
        .join(issues.selectExpr("id", "outcome", "true AS found"), "id", "left")
        .selectExpr("id", "if(found, outcome, 'no_issue') AS outcome")
        .dropna()
    )


def _find_dropped_group_ids(tracker: Tracker, groups: DataFrame) -> DataFrame:
    referenced_ids = (
        tracker["changeitem"].selectExpr("groupid AS id", "true AS used").distinct()
    )
    outcome_expr = "if(found, coalesce(outcome, if(used, NULL, 'no_items')), 'no_group') AS outcome"
    return (
        referenced_ids.join(
            groups.selectExpr("id", "outcome", "true AS found"), "id", "full"
        )
        .selectExpr("id", outcome_expr)
        .dropna()
    )


def _inherit_parent_outcome(
    df: DataFrame,
    join_key: str,
    dropped_parents: DataFrame,
    null_key_outcome: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Assign each row the outcome of the parent referenced by ``join_key``."""
    joined_df = join_with_skew_handling(
        df, dropped_parents.toDF(join_key, "outcome"), join_key, "left", hot_keys
    )
    return joined_df.withColumn(
        "outcome", expr(f"if({join_key} IS NULL, '{null_key_outcome}', outcome)")
    )


def _flag_missing_dimension(
    df: DataFrame, tracker: Tracker, dimension: str, outcome: str
) -> DataFrame:
    """Set ``outcome`` on rows with no match in ``dimension``, preserving any existing outcome."""
    dimension_keys = tracker[dimension].selectExpr(
        f"id AS {dimension}", "true AS known"
    )
    existing_outcome = "outcome" if "outcome" in df.columns else "NULL"
    return join_dimension(df, dimension_keys, dimension).withColumn(
        "outcome", expr(f"coalesce({existing_outcome}, if(known, NULL, '{outcome}'))")
    )
