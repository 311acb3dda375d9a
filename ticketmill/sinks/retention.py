"""Find data files that later loads have superseded.

Loads never delete files, because a reader may still be using them. This module lists the folders
that an external retention process can safely delete.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ticketmill import storage
from ticketmill.sinks.datasets import SESSION_CATALOG, resolve_warehouse_folder
from ticketmill.sinks.manifests import ManifestLog


def find_superseded_folders(
    spark: SparkSession, min_age: timedelta, location: str | None = None
) -> list[str]:
    """Return the folders unreferenced for at least ``min_age``, measured from their replacement.

    Scans the datasets in the catalog and in ``location`` (Spark's warehouse by default). A running
    load's folders are not referenced yet, so ``min_age`` must exceed the longest load duration.
    """
    cutoff = storage.format_version_timestamp(datetime.now(timezone.utc) - min_age)
    referenced = {
        storage.qualify_path(spark, folder)
        for dataset_folder in _list_dataset_folders(spark, location)
        for folder in _list_folders_referenced_since(
            ManifestLog(spark, dataset_folder), cutoff
        )
    }
    referenced_prefixes = {
        prefix
        for folder in referenced
        for prefix in accumulate(folder.split("/"), _join_path)
    }
    table_roots = {storage.VERSION_PATTERN.split(folder)[0] for folder in referenced}

    def find_unreferenced(folder: str) -> Iterator[str]:
        if folder not in referenced_prefixes:
            yield folder
        elif folder not in referenced:
            for name in storage.list_subfolders(spark, folder):
                yield from find_unreferenced(_join_path(folder, name))

    return [
        folder
        for table_root in sorted(table_roots)
        for version in storage.list_subfolders(spark, table_root)
        if storage.VERSION_PATTERN.fullmatch(f"/{version}") and version < cutoff
        for folder in find_unreferenced(_join_path(table_root, version))
    ]


def _list_dataset_folders(spark: SparkSession, location: str | None) -> set[str]:
    warehouse = resolve_warehouse_folder(spark, location)
    namespaces = spark.sql(f"SHOW NAMESPACES IN {SESSION_CATALOG}").collect()
    databases = [
        spark.catalog.getDatabase(f"{SESSION_CATALOG}.{name}") for (name,) in namespaces
    ]
    subfolders = {
        _join_path(warehouse, name)
        for name in storage.list_subfolders(spark, warehouse)
    }
    return subfolders | {unquote(database.locationUri) for database in databases}


def _list_folders_referenced_since(
    manifests: ManifestLog, timestamp: str
) -> Iterator[str]:
    """Yield the folders referenced by the manifest current at ``timestamp`` or any later one."""
    for family in manifests.families():
        versions = manifests.versions(family)
        for version in versions[max(bisect_left(versions, timestamp) - 1, 0) :]:
            for table in manifests.read(family, version).tables.values():
                yield from table.folders()


def _join_path(folder: str, name: str) -> str:
    return f"{folder}/{name}"
