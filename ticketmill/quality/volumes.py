"""Export volume metrics, computed from the source tables without building any lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import union_all
from ticketmill.operators.ranking import select_top_n
from ticketmill.operators.sizes import text_bytes
from ticketmill.plans.elements import ISSUE_LISTS
from ticketmill.plans.lookups import (
    get_change_groups,
    get_field_values,
    get_project_codes,
    with_project_code,
)
from ticketmill.plans.tables import get_table_names
from ticketmill.sources.tracker import Source, Tracker, open_tracker


def compute_issue_volumes(tracker: Tracker) -> DataFrame:
    """Compute ``text_bytes`` and a size column named after each list, for issues with a non-null ``project``.

    Text sizes are computed at scan time, so only numbers are shuffled.
    """

    def select_with_text_bytes(
        df: DataFrame, key_expr: str, extra_expr: str, *text_cols: str
    ) -> DataFrame:
        return df.select(
            expr(key_expr), expr(extra_expr), text_bytes(*text_cols).alias("text_bytes")
        )

    change_text_cols = ["oldvalue", "oldstring", "newvalue", "newstring"]
    group_volumes = (
        select_with_text_bytes(
            tracker["changeitem"], "groupid", "1 AS changelog", *change_text_cols
        )
        .groupBy("groupid")
        .agg(*aliased_columns(changelog="sum(changelog)", text_bytes="sum(text_bytes)"))
    )
    field_values = get_field_values(tracker)
    volume_dfs = [
        select_with_text_bytes(
            tracker["issue"], "id", "project", "summary", "description"
        ),
        select_with_text_bytes(
            tracker["issue_label"], "issue AS id", "1 AS etiquettes", "labeltext"
        ),
        select_with_text_bytes(
            tracker["issue_action"], "issueid AS id", "1 AS commentaires", "actionbody"
        ),
        select_with_text_bytes(
            field_values,
            "issue AS id",
            "1 AS custom_fields",
            "stringvalue",
            "textvalue",
        ),
        group_volumes.join(get_change_groups(tracker), "groupid").select(
            "id", "changelog", "text_bytes"
        ),
    ]
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)" for column in ["text_bytes", *ISSUE_LISTS]
    }
    totals = (
        union_all(volume_dfs)
        .groupBy("id")
        .agg(*aliased_columns(project="max(project)", **sum_exprs))
    )
    return totals.filter("project IS NOT NULL")


def load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's expected row counts, to reconcile against the counts a load logs.

    Returns one row per project and target table with the row count, the number of issues with no
    rows, and the maximum rows per issue. Projects without issues report zeros.
    """
    tracker = open_tracker(spark, source)
    table_stats_exprs = [
        f"""struct('{table}' AS table_name,
                   coalesce(sum({count_col}), 0) AS row_count,
                   count_if({count_col} = 0) AS issues_without,
                   coalesce(max({count_col}), 0) AS max_per_issue)"""
        for table, count_col in zip(
            get_table_names(), ["parent_rows", *ISSUE_LISTS], strict=True
        )
    ]
    issues = with_project_code(compute_issue_volumes(tracker), tracker).selectExpr(
        "*", "1L AS parent_rows"
    )
    return (
        union_all([issues, get_project_codes(tracker)])
        .groupBy("project_code")
        .agg(*aliased_columns(tables=f"array({', '.join(table_stats_exprs)})"))
        .selectExpr("project_code", "inline(tables)")
    )


def largest_issues(spark: SparkSession, source: Source, limit: int = 100) -> DataFrame:
    """Return the issues with the most exported text, the likeliest to exceed a warehouse row size limit."""
    tracker = open_tracker(spark, source)
    sizes = with_project_code(compute_issue_volumes(tracker), tracker).selectExpr(
        "id",
        "project_code",
        "text_bytes",
        f"{' + '.join(ISSUE_LISTS)} AS element_count",
    )
    return select_top_n(sizes, [-col("text_bytes"), col("id")], limit, "size_rank")
