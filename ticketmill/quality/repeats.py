"""Duplicate checks. Lists are not deduplicated, so rows posted or imported twice reach the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.digests import text_digest
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.nesting import SCALAR_VALUE_COLUMN, nest
from ticketmill.operators.skew import HotKeys
from ticketmill.plans.lookups import get_change_groups, with_project_code
from ticketmill.sources.tracker import Source, open_tracker
from ticketmill.storage import materialize

DUPLICATE_AGGREGATES = {
    "row_count": "sum(row_count)",
    "surplus_rows": "sum(surplus_rows)",
    "max_copies": "max(max_copies)",
}


def source_repeated_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find the issues with duplicate rows in each source table.

    Comments count as duplicates when they differ only by id. ``surplus_rows`` is the number of the
    issue's rows that deduplication would remove.
    """
    tracker = open_tracker(spark, source)
    group_counts = _count_duplicates(
        tracker["changeitem"], "groupid"
    ).withColumnRenamed("owner", "groupid")
    counts_by_table = {
        "issue_action": _count_duplicates(
            tracker["issue_action"].drop("id"), "issueid"
        ),
        "issue_label": _count_duplicates(tracker["issue_label"], "issue"),
        "customfieldvalue": _count_duplicates(tracker["customfieldvalue"], "issue"),
        "changeitem": _totals(
            group_counts.join(get_change_groups(tracker), "groupid"), "id"
        ),
    }
    return union_all(
        df.filter("surplus_rows > 0").selectExpr(
            f"'{table}' AS source_table", "owner AS issue_id", *DUPLICATE_AGGREGATES
        )
        for table, df in counts_by_table.items()
    )


def duplicate_issue_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find issue keys shared by multiple issues. Downstream consumers assume keys are unique.

    Keys are counted first, so id lists are built only for duplicates, and the ids of a hot key
    (e.g. one that a faulty import assigned to a large share of issues) are sorted across many tasks.
    """
    tracker = open_tracker(spark, source)
    issues = with_project_code(tracker["issue"].filter("issuenum IS NOT NULL"), tracker)
    # The formatted key is ambiguous: number -1 in project A collides with number 1 in project A-.
    keyed_df = issues.withColumn("pair", to_json(struct("project_code", "issuenum")))
    duplicate_keys = materialize(
        keyed_df.groupBy("pair", "project_code", col("issuenum").alias("numero"))
        .agg(
            *aliased_columns(
                issue_key="project_code || '-' || issuenum", issues="count(*)"
            )
        )
        .filter("issues > 1")
    )
    hot_keys = HotKeys.counted(duplicate_keys, "pair", "issues")
    ids = keyed_df.select("pair", col("id").alias(SCALAR_VALUE_COLUMN))
    ids = join_with_skew_handling(
        ids,
        duplicate_keys.select("pair"),
        "pair",
        "left_semi",
        hot_keys,
        SCALAR_VALUE_COLUMN,
    )
    return nest(
        duplicate_keys, "pair", {"issue_ids": ids}, {"issue_ids": hot_keys}
    ).drop("pair")


def _count_duplicates(df: DataFrame, parent_key: str) -> DataFrame:
    """Count duplicate rows per ``parent_key``, comparing long strings by their digests."""
    agg_exprs = aliased_columns(
        row_count="count(*)", surplus_rows="count(*) - 1", max_copies="count(*)"
    )
    group_cols = [
        text_digest(name) if dtype == "string" else name for name, dtype in df.dtypes
    ]
    return _totals(df.groupBy(*group_cols).agg(*agg_exprs), parent_key)


def _totals(counts: DataFrame, parent_key: str) -> DataFrame:
    non_null_df = counts.filter(f"{parent_key} IS NOT NULL")
    return non_null_df.groupBy(col(parent_key).alias("owner")).agg(
        *aliased_columns(**DUPLICATE_AGGREGATES)
    )
