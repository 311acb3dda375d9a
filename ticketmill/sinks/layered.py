"""Merge-on-read tables, where a change writes only its own rows, however scattered their keys are.

Each table is a view over *layers*: a base, plus one delta per subsequent change. Base rows that no
delta affects are read as is, and only the affected keys are merged with a shuffle. Compaction runs
as a separate job and writes the view's result as a new base.

Deltas have odd layer ids and bases have even ones. The view references its base by id, so a new
base supersedes all earlier layers atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from ticketmill.functions.columns import quoted
from ticketmill.operators.frames import union_all
from ticketmill.sinks.datasets import Dataset
from ticketmill.sinks.manifests import Manifest
from ticketmill.sinks.partitioned import PartitionedTable

LAYER_COLUMN = "storage_layer"
TOMBSTONE_COLUMN = "storage_deleted"


class LayeredTable:
    """A table that is the union of its layers. Any layered table can be opened with this class."""

    def __init__(self, dataset: Dataset, name: str):
        self.dataset = dataset
        self.name = name.lower()
        self._layers = PartitionedTable(dataset, f"{name}__layers", LAYER_COLUMN)

    def exists(self) -> bool:
        return self._layers.exists()

    def read(self) -> DataFrame:
        return self.dataset.read(self.name)

    def home(self) -> str:
        """Return the table's unique folder, which is assigned at creation and never changes."""
        return self._layers.manifest().tables[self._layers.name].folder

    def prepare(self, schema_ddl: str) -> None:
        """Create the table if it does not exist; otherwise validate its schema."""
        manifest = self._manifest(StructType.fromDDL(schema_ddl))
        if not self.exists():
            self._layers.commit(manifest, {})

    def add_batch(self, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch as a delta. A retried batch replaces its earlier attempt."""
        manifest = self._manifest(df.schema)
        layer_id = 2 * batch_id + 1
        if layer_id > manifest.notes["base"]:
            layers = self._layers.partitions(manifest) | self._write(layer_id, df)
            self._layers.commit(manifest, layers)

    def compact(self) -> None:
        """Merge all deltas into a new base without changing the table's contents."""
        manifest = self._layers.manifest()
        if (latest_layer_id := self._newest(manifest)) % 2:
            self._rebase(manifest, latest_layer_id + 1, self.read())

    def _resolution(self, columns: list[str]) -> str:
        """Build the SQL query that merges ``base`` and ``deltas`` into the table's rows."""
        columns_sql = ", ".join(map(quoted, columns))
        return (
            f"SELECT {columns_sql} FROM base UNION ALL SELECT {columns_sql} FROM deltas"
        )

    def _manifest(self, schema: StructType) -> Manifest:
        manifest = self._layers.manifest(
            StructType([*schema, StructField(LAYER_COLUMN, LongType())])
        )
        if manifest.notes:
            return manifest
        return self._based(
            replace(manifest, notes={"sql": self._resolution(schema.names)}), 0
        )

    def _based(self, manifest: Manifest, base_id: int) -> Manifest:
        query_prefix = f"SELECT * FROM {self.dataset.identifier(self._layers.name)} WHERE {LAYER_COLUMN}"
        deltas_sql = f"{query_prefix} > {base_id} AND {LAYER_COLUMN} % 2 = 1"
        view_sql = f"WITH base AS ({query_prefix} = {base_id}), deltas AS ({deltas_sql}) {manifest.notes['sql']}"
        return replace(
            manifest,
            views={self.name: view_sql},
            notes=manifest.notes | {"base": base_id},
        )

    def _rebase(self, manifest: Manifest, base_id: int, df: DataFrame) -> None:
        self._layers.commit(self._based(manifest, base_id), self._write(base_id, df))

    def _newest(self, manifest: Manifest) -> int:
        return max(map(int, self._layers.partitions(manifest)), default=0)

    def _write(self, layer_id: int, df: DataFrame) -> dict[str, str]:
        folder = self.dataset.new_folder(self._layers.name)
        df.write.parquet(folder)
        return {str(layer_id): folder}


class KeyedTable(LayeredTable):
    """A table with one row per key, from the latest layer containing it. Keys must not be null."""

    def __init__(self, dataset: Dataset, name: str, keys: Sequence[str] = ("id",)):
        super().__init__(dataset, name)
        self.keys = list(keys)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        manifest = self._manifest(df.schema)
        self._rebase(manifest, self._newest(manifest) // 2 * 2 + 2, df)

    def merge(self, upserts_df: DataFrame, deletes_df: DataFrame) -> None:
        """Upsert ``upserts_df`` and delete the keys that appear only in ``deletes_df``."""
        tombstones_df = deletes_df.select(*self.keys, lit(True).alias(TOMBSTONE_COLUMN))
        delta_df = union_all(
            [upserts_df.withColumn(TOMBSTONE_COLUMN, lit(False)), tombstones_df]
        )
        self.add_batch(
            (self._newest(self._manifest(delta_df.schema)) + 1) // 2, delta_df
        )

    def _resolution(self, columns: list[str]) -> str:
        columns_sql = ", ".join(
            quoted(column) for column in columns if column != TOMBSTONE_COLUMN
        )
        keys_sql = ", ".join(map(quoted, self.keys))
        return f"""
            SELECT {columns_sql} FROM base ANTI JOIN deltas USING ({keys_sql})
            UNION ALL
            SELECT {columns_sql} FROM deltas
            SEMI JOIN (SELECT {keys_sql}, max({LAYER_COLUMN}) AS {LAYER_COLUMN} FROM deltas GROUP BY {keys_sql})
                USING ({keys_sql}, {LAYER_COLUMN})
            WHERE NOT {TOMBSTONE_COLUMN}"""


class AggregatingTable(LayeredTable):
    """A table with one row per key, aggregated across all layers. Keys must not be null.

    ``combine`` maps each non-key column to a SQL aggregate, which must support re-aggregation.
    """

    def __init__(
        self,
        dataset: Dataset,
        name: str,
        keys: Sequence[str],
        combine: Mapping[str, str],
    ):
        super().__init__(dataset, name)
        self.keys = list(keys)
        self._combine = combine

    def _resolution(self, columns: list[str]) -> str:
        columns_sql, keys_sql = (
            ", ".join(map(quoted, names)) for names in (columns, self.keys)
        )
        aggregates_sql = ", ".join(
            self._combine.get(column, quoted(column)) for column in columns
        )
        return f"""
            SELECT {columns_sql} FROM base ANTI JOIN deltas USING ({keys_sql})
            UNION ALL
            SELECT {aggregates_sql}
            FROM (SELECT {columns_sql} FROM base SEMI JOIN deltas USING ({keys_sql})
                  UNION ALL SELECT {columns_sql} FROM deltas)
            GROUP BY {keys_sql}"""
