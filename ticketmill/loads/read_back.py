"""Read loaded tables back to rebuild nested rows or reconcile checksums against the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns, quoted
from ticketmill.loads.replace import load_project
from ticketmill.operators.frames import create_placeholder_rows, union_all
from ticketmill.operators.nesting import nest
from ticketmill.operators.unnesting import child_table_name
from ticketmill.plans.elements import ISSUE_LISTS
from ticketmill.plans.tables import (
    PARENT_TABLE,
    build_all_project_tables,
    build_project_tables,
    get_table_names,
)
from ticketmill.sinks.datasets import Dataset
from ticketmill.sources.tracker import Source, open_tracker


def read_nested(dataset: Dataset, table: str = PARENT_TABLE) -> DataFrame:
    """Rebuild the nested export from a load's five tables and their stored array positions."""
    dataset.check_complete(get_table_names(table))
    child_dfs = {
        name: dataset.read(child_table_name(table, name)) for name in ISSUE_LISTS
    }
    return nest(dataset.read(table), "id", child_dfs)


def renest_child_tables(
    spark: SparkSession, source: Source, dataset: Dataset | None = None
) -> DataFrame:
    """Load all projects as flat tables and return the array columns rebuilt from them."""
    dataset = dataset or Dataset.scratch(spark)
    dataset.replace_tables(build_all_project_tables(open_tracker(spark, source)))
    return read_nested(dataset).select("id", *ISSUE_LISTS)


def reconcile(expected_tables: Mapping[str, DataFrame], dataset: Dataset) -> DataFrame:
    """Compare each stored table with its expected rows, per issue.

    Each issue's rows are aggregated to a row count and a sum of hashes before the shuffle, so no
    text is shuffled. ``issues_differing`` is 0 for a table that is up to date.
    """
    hashed_dfs = []
    for table, expected_df in expected_tables.items():
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"{name}, {name} IS NULL" for name in map(quoted, expected_df.columns)
        )
        for df, sign in ((expected_df, 1), (dataset.read(table), -1)):
            checksum_cols = aliased_columns(
                sign=f"{sign}", hash=f"CAST(xxhash64({hash_args}) AS DECIMAL(20))"
            )
            hashed_dfs.append(
                df.select(lit(table).alias("table_name"), "id", *checksum_cols)
            )
    per_issue_df = (
        union_all(hashed_dfs)
        .groupBy("table_name", "id")
        .agg(
            *aliased_columns(
                due="count_if(sign > 0)",
                held="count_if(sign < 0)",
                gap="sum(sign * hash)",
            )
        )
    )
    return (
        union_all(
            [
                per_issue_df,
                create_placeholder_rows(dataset.spark, "table_name", expected_tables),
            ]
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                source_rows="coalesce(sum(due), 0)",
                loaded_rows="coalesce(sum(held), 0)",
                issues_differing="count_if(due <> held OR gap <> 0)",
            )
        )
    )


def load_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Load the main project into a scratch dataset and reconcile all values against the source."""
    tracker = open_tracker(spark, source)
    dataset = Dataset.scratch(spark)
    load_project(tracker, defaults.MAIN_PROJECT, dataset)
    return reconcile(build_project_tables(tracker, defaults.MAIN_PROJECT), dataset)
