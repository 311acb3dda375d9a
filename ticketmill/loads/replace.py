"""The main job: export one project and replace its tables in the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketmill import defaults
from ticketmill.loads.counts import count_rows_per_table
from ticketmill.operators.inference import unnest_json
from ticketmill.operators.unnesting import MAX_NESTING, unnest
from ticketmill.plans.elements import ISSUE_LISTS
from ticketmill.plans.export import validate_project_key, build_nested_export
from ticketmill.plans.saved import read_export_query, run_saved_export
from ticketmill.plans.tables import PARENT_TABLE, build_project_tables
from ticketmill.sinks.datasets import Dataset, validate_table_name
from ticketmill.sources.database import Database
from ticketmill.sources.tracker import Source, Tracker, open_tracker
from ticketmill.storage import materialized

log = logging.getLogger(__name__)

DATASET_PREFIX = "tracker_"


def resolve_dataset_name(
    project_key: str, override: str | None = None, prefix: str = DATASET_PREFIX
) -> str:
    """Return ``override`` or a per-project name, so that projects don't overwrite each other."""
    return (override or prefix + project_key).lower()


def load_project(
    tracker: Tracker,
    project_key: str,
    dataset: Dataset,
    table: str = PARENT_TABLE,
    query: str | None = None,
    max_nesting: int = MAX_NESTING,
) -> dict[str, int]:
    """Overwrite ``table`` and its child tables with one project's export; return their row counts.

    A key that matches no rows is not an error and leaves the tables empty. If a saved ``query`` is
    given, its result is loaded instead. Arrays deeper than ``max_nesting`` stay inline as JSON.
    """
    validate_project_key(project_key)
    validate_table_name(table)
    log.info("Loading project %s into %s.%s", project_key, dataset.name, table)
    try:
        if query is not None:
            with materialized(
                run_saved_export(tracker, project_key, query)
            ) as export_df:
                row_counts = dataset.replace_tables(
                    unnest(export_df, table, max_nesting=max_nesting)
                )
        elif max_nesting > 0:
            row_counts = dataset.replace_tables(
                build_project_tables(tracker, project_key, table)
            )
        else:
            export_df = build_nested_export(tracker.of_project(project_key))
            row_counts = dataset.replace_tables(
                unnest(export_df, table, max_nesting=max_nesting)
            )
    except Exception as error:
        log.error(
            "The load of project %s into %s failed: %s",
            project_key,
            dataset.name,
            error,
        )
        raise
    return _log_row_counts(row_counts, project_key, table)


def load_database_query(
    database: Database,
    project_key: str,
    dataset: Dataset,
    query: str,
    table: str = PARENT_TABLE,
    json_columns: Sequence[str] | None = None,
    max_nesting: int = MAX_NESTING,
) -> dict[str, int]:
    """Load a project like :func:`load_project`, using a query in the database's SQL dialect.

    An existing query can be reused unchanged, but its joins run in the database. Arrays arrive as
    JSON strings in ``json_columns``, which defaults to the columns named in ``ISSUE_LISTS``. Child
    tables keep their existing columns, even if this load has no values for them.
    """
    validate_project_key(project_key)
    validate_table_name(table)
    with materialized(
        database.run_query(dataset.spark, query, project_key)
    ) as export_df:
        if json_columns is None:
            json_columns = [
                column for column in export_df.columns if column in ISSUE_LISTS
            ]
        existing_tables = dataset.tables(table) if dataset.has(table) else []
        known_schemas = {
            table + name[len(table) :]: dataset.read(name).schema
            for name in existing_tables
        }
        tables = unnest_json(export_df, table, json_columns, max_nesting, known_schemas)
        row_counts = dataset.replace_tables(tables)
    return _log_row_counts(row_counts, project_key, table)


def run_load(
    spark: SparkSession,
    source: Source,
    project_key: str,
    *,
    catalog: str | None = None,
    dataset: str | None = None,
    table: str = PARENT_TABLE,
    prefix: str = DATASET_PREFIX,
    location: str | None = None,
    query_file: str | PathLike | None = None,
    max_nesting: int = MAX_NESTING,
) -> DataFrame:
    """Validate the parameters, load one project, and return row and issue counts per table."""
    validate_project_key(project_key)
    validate_table_name(table)
    query = None if query_file is None else read_export_query(query_file)
    target = Dataset(
        spark, resolve_dataset_name(project_key, dataset, prefix), catalog, location
    )
    tracker = open_tracker(spark, source)
    table_names = list(
        load_project(tracker, project_key, target, table, query, max_nesting)
    )
    return count_rows_per_table(target, table_names).select(
        lit(target.name).alias("dataset"), "*"
    )


def issue_export_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the main project into its default dataset with :func:`run_load`."""
    return run_load(spark, source, defaults.MAIN_PROJECT)


def _log_row_counts(
    row_counts: dict[str, int], project_key: str, table: str
) -> dict[str, int]:
    if row_counts[table]:
        log.info(
            "Project %s: %d rows extracted, loaded %s",
            project_key,
            row_counts[table],
            row_counts,
        )
    else:
        log.warning(
            "Project %s: no rows extracted, the tables are now empty", project_key
        )
    return row_counts
