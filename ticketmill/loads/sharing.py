"""Publish a pseudonymised copy of the history without restricted issues, free text or user keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from ticketmill.history.changes import TRACKED_FIELDS, get_change_items
from ticketmill.operators.nesting import nest
from ticketmill.plans.elements import get_list_hot_keys
from ticketmill.plans.lookups import (
    get_change_groups,
    get_comment_events,
    with_change_group,
    with_project_code,
)
from ticketmill.sinks.datasets import Dataset
from ticketmill.sources.tracker import Source, Tracker, open_tracker

SHARED_TABLE = "shared_issues"

# For demos only: anyone who knows this secret can check a guessed user key against the pseudonyms.
DEMO_SECRET = "share-1"


def build_shareable_issues(tracker: Tracker, secret: str) -> DataFrame:
    """Return the issues that have no security level, with their comment timestamps and changelog.

    A user's pseudonym is the SHA-256 of ``<secret>:<user key>``, so it is stable as long as the
    secret is unchanged. Arrays are sorted ascending by the published values, so their order leaks
    nothing about the keys.
    """
    if not secret:
        raise ValueError("a secret is required")

    def pseudonymise(column: str) -> Column:
        return sha2(concat(lit(f"{secret}:"), column), 256)

    def mask_if_assignee(column: str) -> Column:
        is_assignee = col("field") == "assignee"
        return (
            when(is_assignee, pseudonymise(column)).otherwise(col(column)).alias(column)
        )

    issues_df = with_project_code(
        tracker["issue"].filter("securitylevel IS NULL"), tracker
    ).select(
        "id",
        "project_code",
        col("created").alias("create_date"),
        col("resolutiondate").alias("resolution_date"),
        pseudonymise("creator").alias("createur"),
        pseudonymise("reporter").alias("rapporteur"),
        pseudonymise("assignee").alias("responsable"),
    )
    author_col = pseudonymise("author").alias("auteur")
    value_cols = map(mask_if_assignee, ["oldvalue", "newvalue"])
    changes_df = with_change_group(
        get_change_items(tracker, *TRACKED_FIELDS), tracker, get_change_groups(tracker)
    )
    child_dfs = {
        "commentaires": get_comment_events(tracker).select(
            "id", col("time").alias("create_date"), author_col
        ),
        "changelog": changes_df.select(
            "id", col("time").alias("date"), author_col, "field", *value_cols
        ),
    }
    return nest(
        issues_df,
        "id",
        child_dfs,
        {name: get_list_hot_keys(tracker, name) for name in child_dfs},
    )


def publish_shared_issues(tracker: Tracker, secret: str, dataset: Dataset) -> DataFrame:
    """Overwrite ``SHARED_TABLE`` with the :func:`build_shareable_issues` result; read it back."""
    dataset.replace_tables({SHARED_TABLE: build_shareable_issues(tracker, secret)})
    return dataset.read(SHARED_TABLE)


def pseudonymised_share(spark: SparkSession, source: Source) -> DataFrame:
    """Preview what the shared table exposes by publishing it to a job-scoped scratch dataset."""
    return publish_shared_issues(
        open_tracker(spark, source), DEMO_SECRET, Dataset.scratch(spark)
    )
