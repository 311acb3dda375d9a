"""Run the export from a saved SQL file, so teams can customize its columns without editing Python."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from importlib import resources
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import union_all
from ticketmill.plans.export import validate_project_key
from ticketmill.sources.saved_query import read_query, run_query
from ticketmill.sources.tracker import Source, Tracker, open_tracker

log = logging.getLogger(__name__)

# Keys for testing an edited query: one valid key, then two that must match no rows. These check
# case sensitivity and SQL injection (the last key would match every row if interpreted as SQL).
SAMPLE_PROJECT_KEYS = ("OPS", "ops", "OPS' OR 'a'='a")


def read_export_query(query_file: str | PathLike | None = None) -> str:
    """Read the SQL in ``query_file``, defaulting to the export query bundled with the package."""
    if query_file is not None:
        return read_query(query_file)
    with resources.as_file(
        resources.files(__package__) / "nested_export.sql"
    ) as bundled_path:
        return read_query(bundled_path)


def run_saved_export(tracker: Tracker, project_key: str, query: str) -> DataFrame:
    """Run an export query for one project.

    The input tables are pre-filtered to that project, so other projects' comments and changes are
    never shuffled, regardless of how the query is written.
    """
    project_tracker = tracker.of_project(validate_project_key(project_key))
    result_df = run_query(project_tracker, query, {"project_key": project_key})
    log.info(
        "Project %s: the saved query gives %d columns",
        project_key,
        len(result_df.columns),
    )
    return result_df


def issue_export_saved_query(
    spark: SparkSession,
    source: Source,
    project_keys: Sequence[str] = SAMPLE_PROJECT_KEYS,
    query_file: str | PathLike | None = None,
) -> DataFrame:
    """Run a saved query for each key and return one row per matching issue, with its list sizes."""
    unique_keys = [validate_project_key(key) for key in dict.fromkeys(project_keys)]
    query = read_export_query(query_file)
    tracker = open_tracker(spark, source)
    return union_all(
        run_saved_export(tracker, key, query) for key in unique_keys
    ).select(
        "id",
        "project_code",
        "numero",
        "resume",
        *aliased_columns(
            n_labels="array_size(etiquettes)",
            n_comments="array_size(commentaires)",
            n_fields="array_size(custom_fields)",
            n_changes="array_size(changelog)",
        ),
    )
