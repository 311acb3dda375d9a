"""Check referential integrity of the export's join keys; the tracker has no foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import create_placeholder_rows, union_all
from ticketmill.sources.tracker import Source, Tracker, open_tracker

CONSTANT_KINDS = ["issuetype", "issuestatus", "priority", "resolution"]

# Maps each target (a primary key column or constant kind) to the foreign keys that reference it.
FOREIGN_KEYS = {
    "project.id": ["issue.project"],
    **{kind: [f"issue.{kind}"] for kind in CONSTANT_KINDS},
    "security_level.id": ["issue.securitylevel"],
    "app_user.user_key": [
        "issue.creator",
        "issue.reporter",
        "issue.assignee",
        "issue_action.author",
        "changegroup.author",
    ],
    "issue.id": [
        "issue_action.issueid",
        "issue_label.issue",
        "customfieldvalue.issue",
        "changegroup.issueid",
    ],
    "customfield.id": ["customfieldvalue.customfield"],
    "changegroup.id": ["changeitem.groupid"],
}

# A foreign key's slot is its index in its target's list above. Primary keys use this sentinel.
PRIMARY_KEY_SLOT = -1


def source_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling references for each foreign key.

    Each table is read once. Foreign key values are matched to primary keys in a single aggregation,
    which pre-aggregates hot keys before the shuffle and avoids a join.
    """
    tracker = open_tracker(spark, source)
    slots = range(max(map(len, FOREIGN_KEYS.values())))
    count_exprs = ", ".join(f"count_if(slot = {slot})" for slot in slots)
    value_counts = (
        _values(tracker)
        .groupBy("target", "number", "text")
        .agg(
            *aliased_columns(
                uses=f"array({count_exprs})",
                found=f"bool_or(slot = {PRIMARY_KEY_SLOT})",
            )
        )
        .selectExpr(
            "target",
            "posexplode(uses) AS (slot, rows)",
            "number IS NULL AND text IS NULL AS unset",
            "found",
        )
        .filter("rows > 0")
    )
    foreign_key_name = get(get(lit(list(FOREIGN_KEYS.values())), "target"), "slot")
    placeholder_df = create_placeholder_rows(
        spark, "reference", sum(FOREIGN_KEYS.values(), [])
    )
    return (
        union_all(
            [value_counts.withColumn("reference", foreign_key_name), placeholder_df]
        )
        .groupBy("reference")
        .agg(
            *aliased_columns(
                row_count="coalesce(sum(rows), 0)",
                null_count="coalesce(sum(rows) FILTER (WHERE unset), 0)",
                dangling_count="coalesce(sum(rows) FILTER (WHERE NOT (unset OR found)), 0)",
                dangling_values="count_if(NOT (unset OR found))",
            )
        )
    )


def _values(tracker: Tracker) -> DataFrame:
    """Unpivot all foreign and primary keys into ``target``, ``slot`` and a ``number`` or ``text`` value."""
    stack_rows_by_table: dict[str, list[str]] = {}

    def add_stack_row(table: str, key_expr: str, target_index: int, slot: int) -> None:
        is_number = (key_expr, "bigint") in tracker[table].dtypes
        number_expr, text_expr = (
            (key_expr, "string(NULL)") if is_number else ("bigint(NULL)", key_expr)
        )
        stack_rows_by_table.setdefault(table, []).append(
            f"{target_index}, {slot}, {number_expr}, {text_expr}"
        )

    for target_index, (target, foreign_keys) in enumerate(FOREIGN_KEYS.items()):
        if target in CONSTANT_KINDS:
            add_stack_row(
                "issue_constant",
                f"if(kind = '{target}', id, NULL)",
                target_index,
                PRIMARY_KEY_SLOT,
            )
        else:
            add_stack_row(*target.split("."), target_index, PRIMARY_KEY_SLOT)
        for slot, foreign_key in enumerate(foreign_keys):
            add_stack_row(*foreign_key.split("."), target_index, slot)
    return union_all(
        tracker[table].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (target, slot, number, text)"
        )
        for table, stack_rows in stack_rows_by_table.items()
    )
