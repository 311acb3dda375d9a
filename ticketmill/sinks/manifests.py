"""Dataset metadata, stored alongside the data files so that later jobs can discover the tables.

A *family* is a table and its child tables. Each change to a family appends a small JSON manifest
that fully describes it. The latest manifest is authoritative, so writing it commits all of the
family's tables atomically.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from ticketmill import storage


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with schema ``columns``, stored in ``folder`` or one folder per partition."""

    columns: str
    folder: str
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)

    def folders(self) -> list[str]:
        return [self.folder, *self.partitions.values()]


@dataclass(frozen=True)
class Manifest:
    """A family's tables, view SQL and writer metadata. A family is named after its first table."""

    dataset: str
    tables: dict[str, StoredTable]
    views: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def family(self) -> str:
        return next(iter(self.tables)).lower()


class ManifestLog:
    """The append-only manifest log of the dataset in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_manifests"

    def families(self) -> list[str]:
        return storage.list_subfolders(self._spark, self._folder)

    def versions(self, family: str) -> list[str]:
        """List the family's versions, oldest first. Each starts with its commit timestamp."""
        file_names = storage.list_file_names(self._spark, f"{self._folder}/{family}")
        return [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]

    def read(self, family: str, version: str) -> Manifest:
        content = json.loads(
            storage.read_text(self._spark, self._file(family, version))
        )
        tables = {
            name: StoredTable(**table) for name, table in content["tables"].items()
        }
        return Manifest(**content | {"tables": tables})

    def latest(self, family: str) -> Manifest | None:
        versions = self.versions(family)
        return self.read(family, versions[-1]) if versions else None

    def append(self, manifest: Manifest, version: str) -> None:
        manifest_json = json.dumps(asdict(manifest), indent=1)
        storage.write_text(
            self._spark, self._file(manifest.family, version), manifest_json
        )

    def _file(self, family: str, version: str) -> str:
        return f"{self._folder}/{family}/{version}.json"
