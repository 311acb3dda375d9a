"""Datasets: catalog databases whose tables are replaced without modifying or deleting files.

A load writes all its tables to new folders, commits them in a single manifest, and then updates the
table locations in the catalog, which moves no data. If a load fails while writing, the previous
tables stay intact, active readers keep their files, and a retry needs no cleanup. A session without
a metastore restores a dataset's tables from its manifests.

Connector catalogs manage storage and table replacement themselves. For those, a small state table
in the same dataset records whether the latest load completed.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ticketmill import storage
from ticketmill.functions.columns import aliased_columns, quoted
from ticketmill.operators.frames import create_placeholder_rows
from ticketmill.parallel import run_concurrently
from ticketmill.sinks.manifests import Manifest, ManifestLog, StoredTable

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"

# Table property that identifies a table's family: the name of the first (parent) table in its load.
FAMILY_PROPERTY = "ticketmill.family"

# Manifest version last registered in the catalog, keyed by (application id, dataset, family).
_registration_cache: dict[tuple[str, str, str], str] = {}


class IncompleteLoad(RuntimeError):
    """Raised when a load has replaced only some of its tables. Rerun the load if it has stopped."""


def validate_table_name(table: str | None) -> str:
    if not table or not re.fullmatch(r"\w+", table, re.ASCII):
        raise ValueError(
            f"a table name takes letters, digits and underscores, not {table!r}"
        )
    return table


def catalog_name(name: str) -> str:
    """Lowercase ``name`` and escape characters that are invalid in catalog identifiers.

    Underscores that could be mistaken for the start of an escape sequence are escaped too, so
    distinct lowercase names never collide.
    """
    escape_pattern = r"[^a-z0-9_]|_(?=u[0-9a-f]+[^a-z0-9])"
    return re.sub(escape_pattern, lambda match: f"_u{ord(match[0]):x}_", name.lower())


def decode_catalog_name(name: str) -> str:
    """Decode the output of :func:`catalog_name` back to the dataset name."""
    return re.sub(
        r"_u([0-9a-f]{1,5})_", lambda match: chr(int(match[1], 16)), name.lower()
    )


def resolve_catalog(spark: SparkSession, catalog: str | None) -> str:
    """Return ``catalog``, defaulting to the current one, and raise if it is not configured."""
    catalog = catalog or spark.catalog.currentCatalog()
    if catalog != SESSION_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        raise ValueError(
            f"there is no catalog {catalog}; set spark.sql.catalog.{catalog}"
        )
    return catalog


def resolve_warehouse_folder(spark: SparkSession, location: str | None = None) -> str:
    """Return the root folder for session catalog datasets: ``location`` or Spark's warehouse."""
    return storage.qualify_path(
        spark, location or spark.conf.get("spark.sql.warehouse.dir")
    )


class Dataset:
    """Database ``name`` in ``catalog`` (default: the current catalog), created on first write."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        catalog: str | None = None,
        location: str | None = None,
    ):
        if not name:
            raise ValueError("a dataset name is required")
        self.spark = spark
        self.name = name.lower()
        self.catalog = resolve_catalog(spark, catalog)
        self._location = location
        self._namespace = f"{quoted(self.catalog)}.{quoted(catalog_name(name))}"
        self._is_restored = self.is_plugged_in

    @classmethod
    def scratch(cls, spark: SparkSession) -> Dataset:
        """Return a uniquely named temporary dataset in the shared folder, scoped to this run."""
        location = storage.create_scratch_folder(spark, "dataset")
        return cls(spark, f"scratch_{uuid.uuid4().hex}", SESSION_CATALOG, location)

    @classmethod
    def all_in(cls, spark: SparkSession, location: str | None = None) -> list[Dataset]:
        """List the datasets stored by any job in ``location`` (default: Spark's warehouse)."""
        warehouse, names = resolve_warehouse_folder(spark, location), set()
        for folder in storage.list_subfolders(spark, warehouse):
            manifests = ManifestLog(spark, f"{warehouse}/{folder}")
            latest = filter(None, map(manifests.latest, manifests.families()))
            names |= {manifest.dataset for manifest in latest}
        return [cls(spark, name, SESSION_CATALOG, warehouse) for name in sorted(names)]

    @property
    def is_plugged_in(self) -> bool:
        """Whether the dataset is in a connector catalog, which stores and replaces tables itself."""
        return self.catalog != SESSION_CATALOG

    @cached_property
    def manifests(self) -> ManifestLog:
        return ManifestLog(self.spark, self._folder)

    def create(self) -> None:
        """Create the dataset if it does not exist."""
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}"
        if self.is_plugged_in:
            self.spark.sql(create_sql)
        else:
            self.spark.sql(f"{create_sql} LOCATION :folder", {"folder": self._folder})

    @property
    def namespace(self) -> str:
        """The qualified SQL name. Accessing it restores the tables to the catalog if needed."""
        self._restore()
        return self._namespace

    def identifier(self, table: str) -> str:
        return f"{self.namespace}.{quoted(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def tables(self, prefix: str = "") -> set[str]:
        rows = self.spark.sql(
            f"SHOW TABLES IN {self.namespace} LIKE '{prefix}*'"
        ).collect()
        return {row["tableName"] for row in rows if not row["isTemporary"]}

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def describe(self, table: str) -> dict:
        """Return a table's session catalog metadata, or an empty dict if it does not exist."""
        if not self.has(table):
            return {}
        result = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(table)} AS JSON"
        )
        return json.loads(result.collect()[0][0])

    def is_complete(self, tables: Sequence[str]) -> bool:
        """Return whether ``tables`` (parent first) all come from the same completed load."""
        if self.is_plugged_in:
            load_state = self._load_state(tables[0])
            return all(load_state.get(table) for table in tables)
        return (
            len(
                {
                    _extract_versions(self.describe(table).get("location", ""))
                    for table in tables
                }
            )
            == 1
        )

    def check_complete(self, tables: Sequence[str]) -> None:
        if not self.is_complete(tables):
            raise IncompleteLoad(
                f"the last load of dataset {self.name} has not finished"
            )

    def new_folder(self, table: str, version: str | None = None) -> str:
        """Return the path for a table version. The dot prevents collisions with managed tables."""
        return (
            f"{self._folder}/{table.lower()}.files/{version or storage.new_version()}"
        )

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace the data and schema of ``tables`` (parent first) and return their row counts.

        Child tables from an earlier load that are missing from this one are dropped from the
        catalog. All other tables in the dataset are unaffected.
        """
        observations = {validate_table_name(table): Observation() for table in tables}
        observed = {
            table: df.observe(observations[table], *aliased_columns(rows="count(*)"))
            for table, df in tables.items()
        }
        if self.is_plugged_in:
            self._replace_through_connector(observed)
        else:
            log.info("Writing %d tables to %s", len(tables), self._folder)
            version = storage.new_version()
            folders = {table: self.new_folder(table, version) for table in tables}
            run_concurrently(
                self.spark, lambda t: observed[t].write.parquet(folders[t]), tables
            )
            self.publish({table: df.schema for table, df in tables.items()}, folders)
        return {
            table: observation.get["rows"]
            for table, observation in observations.items()
        }

    def publish(
        self, schemas: Mapping[str, StructType], folders: Mapping[str, str]
    ) -> None:
        """Commit tables whose files are already written. The first table is the parent."""
        schema_ddls = {
            table: schema.toNullable().toDDL() for table, schema in schemas.items()
        }
        specs = {
            table: StoredTable(schema_ddls[table], folders[table]) for table in schemas
        }
        self.commit(Manifest(self.name, specs))

    def commit(self, manifest: Manifest) -> None:
        """Append ``manifest`` as its family's latest version and apply it to the catalog."""
        version = storage.new_version()
        self._restore()
        self.manifests.append(manifest, version)
        self._enter(manifest, version)

    def forget(self) -> None:
        """Unregister the dataset's tables from the catalog, keeping their files and manifests."""
        for family in self.manifests.families():
            if manifest := self.manifests.latest(family):
                for table in [*manifest.views, *manifest.tables]:
                    self._drop(table, self.describe(table))
                _registration_cache.pop(self._key(family), None)

    def switch(self, table: str, spec: StoredTable, family: str) -> None:
        """Set a table's location. This is atomic and keeps grants if the schema is unchanged."""
        identifier = self.identifier(table)
        metadata = self.describe(table)
        if spec.partition_by is None:
            can_reuse = (
                "partition_columns" not in metadata
                and _get_table_family(metadata) == family
            )
            can_reuse = can_reuse and _schema_matches(
                self.read(table).schema, spec.columns
            )
        else:
            can_reuse = _extract_versions(
                metadata.get("location", "")
            ) == _extract_versions(spec.folder)
        if not can_reuse:
            self._drop(table, metadata)
            partition_clause = (
                f"PARTITIONED BY ({quoted(spec.partition_by)})"
                if spec.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {identifier} ({spec.columns}) USING parquet {partition_clause} "
                f"LOCATION :folder TBLPROPERTIES ({FAMILY_PROPERTY} = :family)",
                {"folder": spec.folder, "family": family},
            )
            # This session may have cached the file listing of a table with the same name that
            # another session dropped.
            self.spark.catalog.refreshTable(identifier)
        elif spec.partition_by is None:
            self._move(table, spec.folder)
        log.debug("Table %s.%s now reads %s", self.name, table, spec.folder)

    def hand_over(self, table: str, df: DataFrame) -> None:
        """Create or replace one table through the connector."""
        df.writeTo(self.identifier(table)).createOrReplace()

    def _replace_through_connector(self, tables: Mapping[str, DataFrame]) -> None:
        parent = next(iter(tables))

        def write_load_state(names: set[str], finished: bool) -> None:
            state = create_placeholder_rows(self.spark, "table_name", sorted(names))
            self.hand_over(
                _get_state_table_name(parent),
                state.withColumn("finished", lit(finished)),
            )

        self.create()
        previous_tables = set(self._load_state(parent))
        write_load_state(previous_tables | set(tables), finished=False)
        for table, df in tables.items():
            self.hand_over(table, df)
        for table in previous_tables - set(tables):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")
        write_load_state(set(tables), finished=True)

    def _load_state(self, parent: str) -> dict[str, bool]:
        """Return the completion flag for each table loaded with ``parent`` through a connector."""
        table = _get_state_table_name(parent)
        return dict(self.read(table).collect()) if self.has(table) else {}

    def _restore(self) -> None:
        """Register tables stored by earlier jobs if the catalog is in-memory. Runs only once."""
        if self._is_restored:
            return
        self._is_restored = True
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            for family in self.manifests.families():
                for version in self.manifests.versions(family)[-1:]:
                    if version != _registration_cache.get(self._key(family)):
                        self._enter(self.manifests.read(family, version), version)

    def _enter(self, manifest: Manifest, version: str) -> None:
        """Apply ``manifest`` to the catalog.

        New partitions are added before views are updated and stale ones are dropped afterwards, so
        a view never references a missing partition.
        """
        family = manifest.family
        cached_version = _registration_cache.pop(self._key(family), None)
        is_known = cached_version in self.manifests.versions(family)
        previous = (
            self.manifests.read(family, cached_version)
            if is_known
            else Manifest(self.name, {})
        )
        self.create()
        existing_tables = self.tables(family)
        for table, spec in manifest.tables.items():
            self.switch(table, spec, family)
            old_partitions = (
                previous.tables[table].partitions if table in previous.tables else {}
            )
            changed_partitions = spec.partitions.items() - old_partitions.items()
            run_concurrently(
                self.spark,
                partial(self._point, table, spec.partition_by),
                changed_partitions,
            )
        for view, sql in manifest.views.items() - previous.views.items():
            self._define_view(view, sql)
        for table, spec in manifest.tables.items():
            if spec.partition_by:
                self._drop_other_partitions(table, spec)
        for table in existing_tables - {name.lower() for name in manifest.tables}:
            if _get_table_family(metadata := self.describe(table)) == family:
                self._drop(table, metadata)
        _registration_cache[self._key(family)] = version

    def _point(self, table: str, column: str, partition: tuple[str, str]) -> None:
        alter_sql = f"ALTER TABLE {self.identifier(table)}"
        partition_clause = f"PARTITION ({quoted(column)} = ?)"
        self.spark.sql(
            f"{alter_sql} ADD IF NOT EXISTS {partition_clause} LOCATION ?",
            list(partition),
        )
        self.spark.sql(
            f"{alter_sql} {partition_clause} SET LOCATION ?", list(partition)
        )

    def _drop_other_partitions(self, table: str, spec: StoredTable) -> None:
        identifier = self.identifier(table)
        column = quoted(spec.partition_by)
        rows = self.spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        existing_partitions = {unquote(name.partition("=")[2]) for (name,) in rows}
        for value in existing_partitions - set(spec.partitions):
            self.spark.sql(
                f"ALTER TABLE {identifier} DROP PARTITION ({column} = ?)", [value]
            )

    def _define_view(self, view: str, sql: str) -> None:
        metadata = self.describe(view)
        if metadata.get("type") == "VIEW":
            self.spark.sql(f"ALTER VIEW {self.identifier(view)} AS {sql}")
        else:
            self._drop(view, metadata)
            self.spark.sql(f"CREATE VIEW {self.identifier(view)} AS {sql}")

    def _drop(self, table: str, metadata: dict) -> None:
        """Drop a table or view from the catalog if it exists, without deleting its files."""
        if metadata.get("type") == "MANAGED":
            # Dropping a managed table deletes its files, so point it at an unused location first.
            self._move(table, self.new_folder(table))
        if metadata:
            object_type = "VIEW" if metadata["type"] == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.identifier(table)}")

    def _move(self, table: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier(table)} SET LOCATION ?", [folder])

    def _key(self, family: str) -> tuple[str, str, str]:
        return self.spark.sparkContext.applicationId, self.name, family

    @cached_property
    def _folder(self) -> str:
        if self._location is None and self.spark.catalog.databaseExists(
            self._namespace
        ):
            return unquote(self.spark.catalog.getDatabase(self._namespace).locationUri)
        return f"{resolve_warehouse_folder(self.spark, self._location)}/{catalog_name(self.name)}.db"


def _get_state_table_name(parent: str) -> str:
    return f"load_of_{parent}"


def _extract_versions(location: str) -> tuple[str, ...]:
    return tuple(storage.VERSION_PATTERN.findall(location))


def _get_table_family(metadata: dict) -> str | None:
    return metadata.get("table_properties", {}).get(FAMILY_PROPERTY)


def _schema_matches(schema: StructType, schema_ddl: str) -> bool:
    return schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
