"""Tables that support partition-level overwrites.

New rows are written to a new folder, and the partition locations are then updated to point to it.
Other partitions are not rewritten, and a job can safely read the partitions that it overwrites.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ticketmill import storage
from ticketmill.sinks.datasets import Dataset, validate_table_name
from ticketmill.sinks.manifests import Manifest, StoredTable


class PartitionedTable:
    """A session catalog table partitioned by one column. Concurrent writers are not supported."""

    def __init__(self, dataset: Dataset, name: str, partition_by: str):
        if dataset.is_plugged_in:
            raise ValueError(
                "tables that are refreshed in parts need the session catalog"
            )
        self.spark = dataset.spark
        self.dataset = dataset
        self.name = validate_table_name(name).lower()
        self.partition_by = partition_by

    def exists(self) -> bool:
        return bool(self.dataset.manifests.versions(self.name))

    def read(self) -> DataFrame:
        return self.dataset.read(self.name)

    def manifest(self, schema: StructType | None = None) -> Manifest:
        """Return the latest manifest, checked against ``schema``, or build one for a new table."""
        latest = self.dataset.manifests.latest(self.name)
        if latest is None:
            if schema is None:
                raise ValueError(
                    f"dataset {self.dataset.name} has no table {self.name}"
                )
            table_folder = storage.make_folder(
                self.spark, self.dataset.new_folder(self.name)
            )
            table = StoredTable(
                schema.toNullable().toDDL(), table_folder, self.partition_by
            )
            return Manifest(self.dataset.name, {self.name: table})
        table = latest.tables[self.name]
        if table.partition_by != self.partition_by:
            raise ValueError(
                f"table {self.name} is not partitioned by {self.partition_by}"
            )
        stored_schema = StructType.fromDDL(table.columns)
        if schema_diff := _columns(stored_schema) ^ _columns(schema or stored_schema):
            columns = sorted({name for name, _ in schema_diff})
            raise ValueError(
                f"table {self.name} and the new rows differ in the columns {columns}"
            )
        return latest

    def replace_partitions(self, df: DataFrame, scope: Iterable = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``scope``.

        Spark's dynamic partition overwrite would keep partitions that have no incoming rows.
        """
        manifest = self.manifest(df.schema)
        folder = self.dataset.new_folder(self.name)
        df.write.partitionBy(self.partition_by).parquet(folder)
        scope_values = set(map(str, scope))
        existing = self.partitions(manifest)
        retained = {
            value: path for value, path in existing.items() if value not in scope_values
        }
        self.commit(
            manifest, retained | storage.list_partition_folders(self.spark, folder)
        )

    def partitions(self, manifest: Manifest) -> dict[str, str]:
        return manifest.tables[self.name].partitions

    def commit(self, manifest: Manifest, partitions: dict[str, str]) -> None:
        """Commit ``manifest`` with ``partitions`` as the table's full set of partition folders."""
        table = replace(manifest.tables[self.name], partitions=partitions)
        self.dataset.commit(replace(manifest, tables={self.name: table}))


def _columns(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}
