"""Detect issues with inconsistent dates or change histories before they affect reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.columns import aliased_columns
from ticketmill.history.changes import TRACKED_FIELDS, build_field_versions
from ticketmill.plans.lookups import get_activity_events
from ticketmill.sources.tracker import Source, open_tracker

ISSUE_RULES = {
    "no_created": "created IS NULL",
    "updated_before_created": "updated < created",
    "resolved_before_created": "resolutiondate < created",
    "resolution_mismatch": "(resolution IS NULL) <> (resolutiondate IS NULL)",
}

# In these rules, ``time`` is the timestamp of a comment or change group.
ACTIVITY_RULES = {
    "activity_before_created": "time < created",
    "activity_after_updated": "time > updated",
}


def issue_date_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per issue and violated rule, with the number of offending source rows."""
    tracker = open_tracker(spark, source)
    issue_violations = _find_rule_violations(tracker["issue"], ISSUE_RULES).selectExpr(
        "*", "1L AS offending_rows"
    )
    activity_violations = _find_rule_violations(
        get_activity_events(tracker, "created", "updated"), ACTIVITY_RULES
    )
    return issue_violations.union(activity_violations.groupBy("id", "rule").count())


def history_consistency_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find issue fields with missing changelog entries.

    A field is reported if a change's old value differs from the previous change's new value
    (counted in ``breaks``), or if the last logged value differs from the issue's current value.
    """
    versions = build_field_versions(open_tracker(spark, source), *TRACKED_FIELDS)
    agg_exprs = aliased_columns(
        changes="count(*)",
        breaks="count_if(valid_to IS NOT NULL AND NOT value <=> replaced)",
        logged_value="max_by(value, version)",
    )
    return (
        versions.filter("version > 0")
        .groupBy("id", "field")
        .agg(*agg_exprs, *aliased_columns(present_value="any_value(present)"))
        .filter("breaks > 0 OR NOT logged_value <=> present_value")
    )


def _find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``id`` and ``rule`` for each violation. A row violates a rule when its condition is true."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    invalid_df = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return invalid_df.selectExpr(
        "id", f"stack({len(rules)}, {rule_exprs}) AS rule"
    ).dropna()
