"""Load each project into its own dataset, reading the source once instead of once per project.

Each of the five tables is written once for all projects, partitioned by dataset. Each dataset's
tables are then registered on their partition folders, so the number of Spark jobs doesn't depend on
the number of projects. Connector catalogs cannot register existing files, so each partition's rows
are copied into them instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, explode, expr, lit, lower

from ticketmill import storage
from ticketmill.functions.columns import aliased_columns
from ticketmill.loads.replace import DATASET_PREFIX
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import join_dimension
from ticketmill.operators.sizes import repartition_for_write
from ticketmill.parallel import run_concurrently
from ticketmill.plans.export import build_parent_rows
from ticketmill.plans.lookups import get_project_codes
from ticketmill.plans.tables import (
    PARENT_TABLE,
    build_all_child_rows,
    key_by_table_name,
)
from ticketmill.sinks.datasets import (
    SESSION_CATALOG,
    Dataset,
    resolve_catalog,
    validate_table_name,
    resolve_warehouse_folder,
)
from ticketmill.sources.tracker import Source, Tracker, open_tracker

log = logging.getLogger(__name__)


def issue_export_per_project_datasets(
    spark: SparkSession,
    source: Source,
    *,
    catalog: str | None = None,
    table: str = PARENT_TABLE,
    prefix: str = DATASET_PREFIX,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the five tables in each project's dataset and return their row counts.

    Projects without issues get empty tables. Project keys that differ only in case share a dataset.
    """
    validate_table_name(table)
    catalog = resolve_catalog(spark, catalog)
    tracker = open_tracker(spark, source)
    # Project keys may contain any character, so name each folder by the dataset's lowest project id.
    routes_df = (
        get_project_codes(tracker)
        .withColumn("dataset", lower(concat(lit(prefix), "project_code")))
        .withColumn("folder", expr("min(project) OVER (PARTITION BY dataset)"))
    )
    datasets_df = routes_df.filter("project = folder").select("dataset", "folder")
    targets = datasets_df.collect()
    tables = _build_routed_tables(tracker, routes_df, table)
    if catalog == SESSION_CATALOG:
        root = f"{resolve_warehouse_folder(spark, location)}/{table}.by_dataset/{storage.new_version()}"
    else:
        root = storage.create_scratch_folder(spark, "staging")

    def write_table(name: str) -> None:
        df = repartition_for_write(tables[name], "folder", len(targets))
        df.write.parquet(f"{root}/{name}", partitionBy="folder")

    if catalog == SESSION_CATALOG:
        run_concurrently(spark, write_table, tables)
    else:
        # Staged data also uses scratch space, so keep only one table's shuffle files at a time.
        for name in tables:
            write_table(name)
            storage.release_shuffles(spark)
    schemas = {name: df.drop("folder").schema for name, df in tables.items()}

    def publish_dataset(route: tuple[str, int]) -> None:
        dataset_name, folder_id = route
        target = Dataset(spark, dataset_name, catalog, location)
        folders = {
            t: storage.make_folder(spark, f"{root}/{t}/folder={folder_id}")
            for t in tables
        }
        if target.is_plugged_in:
            staged_tables = {
                t: spark.read.schema(schemas[t]).parquet(folders[t]) for t in tables
            }
            target.replace_tables(staged_tables)
        else:
            target.publish(schemas, folders)

    if catalog == SESSION_CATALOG:
        run_concurrently(spark, publish_dataset, targets)
    else:
        # Publish sequentially, as not every warehouse supports concurrent DDL.
        for route in targets:
            publish_dataset(route)
    log.info("Loaded %d datasets", len(targets))

    written_dfs = [
        spark.read.load(f"{root}/{name}", "parquet", "folder BIGINT").select(
            "folder", lit(name).alias("table_name"), lit(True).alias("stored")
        )
        for name in tables
    ]
    placeholder_df = datasets_df.withColumn("table_name", explode(lit(list(tables))))
    return (
        union_all([*written_dfs, placeholder_df])
        .groupBy("folder", "table_name")
        .agg(*aliased_columns(row_count="count(stored)"))
        .join(datasets_df, "folder")
        .select("dataset", "table_name", "row_count")
    )


def _build_routed_tables(
    tracker: Tracker, routes_df: DataFrame, table: str
) -> dict[str, DataFrame]:
    """Build the five tables for all projects, each with a ``folder`` partition column."""
    issues_df = join_dimension(tracker["issue"], routes_df, "project", "inner").select(
        "id", "folder"
    )
    parent_df = build_parent_rows(tracker)
    routed_df = join_dimension(
        parent_df, routes_df.select("project_code", "folder"), "project_code"
    )
    child_dfs = build_all_child_rows(tracker, issues_df)
    return key_by_table_name(
        table, routed_df.select(*parent_df.columns, "folder"), child_dfs
    )
