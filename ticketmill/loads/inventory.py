"""Report on the data loaded into a destination without reading the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ticketmill.functions.columns import aliased_columns, quoted
from ticketmill.loads.replace import DATASET_PREFIX
from ticketmill.operators.comparing import profile_columns
from ticketmill.operators.frames import union_all
from ticketmill.operators.nesting import LIST_INDEX
from ticketmill.operators.sizes import text_bytes
from ticketmill.operators.unnesting import SEPARATOR
from ticketmill.plans.tables import PARENT_TABLE, get_table_names
from ticketmill.sinks.datasets import Dataset, resolve_catalog, decode_catalog_name

SUMMARY_COLUMNS = ["project_code", "numero", "resume", "update_date"]

# Row count column for each child table, in table order.
CHILD_COUNTS = ["n_labels", "n_comments", "n_fields", "n_changes"]

# One text column for each of the five tables, in table order. Its byte size is used to verify that
# text was loaded unchanged.
MEASURED_TEXT_COLUMNS = ["description", "value", "description", "field", "newstring"]

LOAD_STATUS_SCHEMA = "dataset STRING, table_name STRING, finished BOOLEAN, row_count BIGINT, text_bytes BIGINT"


def read_stored_issues(
    spark: SparkSession, location: str | None = None, table: str = PARENT_TABLE
) -> DataFrame:
    """Return the issues of every standard export in ``location``, with their child row counts."""
    parent_table, *child_tables = get_table_names(table)
    dfs = []
    for dataset in Dataset.all_in(spark, location):
        manifest = dataset.manifests.latest(parent_table.lower())
        if manifest and list(manifest.tables) == [parent_table, *child_tables]:
            keys = lit(dataset.name).alias("dataset"), "id"
            dfs.append(dataset.read(parent_table).select(*keys, *SUMMARY_COLUMNS))
            for child_table, count_column in zip(
                child_tables, CHILD_COUNTS, strict=True
            ):
                dfs.append(
                    dataset.read(child_table)
                    .groupBy(*keys)
                    .agg(count("*").alias(count_column))
                )
    if not dfs:
        raise ValueError(
            f"no dataset in {location or 'the warehouse'} has an export {table}"
        )
    summary_exprs = {name: f"max({name})" for name in SUMMARY_COLUMNS}
    count_exprs = {name: f"coalesce(max({name}), 0)" for name in CHILD_COUNTS}
    return (
        union_all(dfs)
        .groupBy("dataset", "id")
        .agg(*aliased_columns(**summary_exprs, **count_exprs))
    )


def profile_dataset(dataset: Dataset, table: str = PARENT_TABLE) -> DataFrame:
    """Return row, null and distinct counts for every exported column of the non-empty tables.

    Child table columns up to and including ``list_idx`` only locate a row within its parent, so
    they are excluded.
    """
    profiles = []
    for name in [table, *sorted(dataset.tables(table + SEPARATOR))]:
        df = dataset.read(name)
        if name != table and LIST_INDEX in df.columns:
            df = df.drop(*df.columns[: df.columns.index(LIST_INDEX) + 1])
        if df.columns:
            profiles.append(
                profile_columns(df).select(lit(name).alias("table_name"), "*")
            )
    return union_all(profiles).filter("row_count > 0").drop("empty_count")


def build_load_status_report(
    spark: SparkSession,
    catalog: str,
    prefix: str = DATASET_PREFIX,
    table: str = PARENT_TABLE,
) -> DataFrame:
    """Report whether the latest load finished for the five tables of each dataset in a catalog.

    For finished loads, ``row_count`` and ``text_bytes`` give the size of each table.
    """
    catalog, tables = resolve_catalog(spark, catalog), get_table_names(table)
    namespaces = spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}").collect()
    names = {decode_catalog_name(name.strip("`")) for (name,) in namespaces}
    datasets = [
        Dataset(spark, name, catalog)
        for name in names
        if name.startswith(prefix.lower())
    ]
    # Query each dataset separately, as a single query plan would grow with the number of projects.
    rows = [
        row for dataset in datasets for row in _get_load_status_rows(dataset, tables)
    ]
    return spark.createDataFrame(rows, LOAD_STATUS_SCHEMA)


def _get_load_status_rows(dataset: Dataset, tables: list[str]) -> list[tuple]:
    """Return one dataset's five rows for :func:`build_load_status_report`."""
    if not dataset.is_complete(tables):
        return [(dataset.name, name, False, None, None) for name in tables]
    sizes_df = union_all(
        dataset.read(name).select(
            lit(name).alias("table_name"), text_bytes(column).alias("size")
        )
        for name, column in zip(tables, MEASURED_TEXT_COLUMNS, strict=True)
    )
    totals_df = sizes_df.groupBy("table_name").agg(count("size"), F.sum("size"))
    stats_by_table = {name: stats for name, *stats in totals_df.collect()}
    return [
        (dataset.name, name, True, *stats_by_table.get(name, (0, 0))) for name in tables
    ]
