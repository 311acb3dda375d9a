"""A single interface to the tracker's tables, used as the input to every job."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill import settings
from ticketmill.operators.joins import KeySet, join_dimension
from ticketmill.operators.sizes import estimate_input_bytes
from ticketmill.operators.skew import HotKeys
from ticketmill.sources.schemas import (
    ISSUE_ID_COLUMNS,
    SCHEMAS,
    SKEWED_COLUMNS,
    conform_to_schema,
)


class Tracker:
    """Lazily loaded tables, accessed by name, and their cached hot key statistics."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = read_table
        self._read = cache(read_table)
        self._hot: dict[str, dict[str, HotKeys]] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str | PathLike) -> Tracker:
        """Read ``<folder>/<table>.parquet`` (a file or a folder) with the declared schemas."""

        def read_table(table: str) -> DataFrame:
            return spark.read.load(
                f"{folder}/{table}.parquet", "parquet", SCHEMAS[table]
            )

        return cls(spark, read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tracker:
        """Read the tables of a catalog database, given as ``name`` or ``catalog.name``."""

        def read_table(table: str) -> DataFrame:
            spark.catalog.refreshTable(f"{database}.{table}")
            return conform_to_schema(spark.table(f"{database}.{table}"), table)

        return cls(spark, read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def replace(self, **tables: DataFrame) -> Tracker:
        """Return a new tracker with the given tables overridden."""
        return Tracker(
            self.spark, lambda table: tables[table] if table in tables else self[table]
        )

    def of_project(self, project_key: str) -> Tracker:
        """Filter to the project with exactly this key. The subset is empty if none matches."""
        project_df = (
            self["project"]
            .filter(col("pkey") == project_key)
            .selectExpr("id AS project")
        )
        return TrackerSubset(
            self, join_dimension(self["issue"], project_df, "project", "left_semi")
        )

    def around_batch(self, table: str, batch_df: DataFrame) -> Tracker:
        """Return a tracker in which the child table ``table`` contains only ``batch_df``.

        The other tables are reloaded to pick up newly arrived data, and the large ones are
        prefiltered by the batch's join keys.
        """

        def read_table(name: str) -> DataFrame:
            if name == "issue":
                issue_ids = KeySet(batch_df.select(ISSUE_ID_COLUMNS[table]))
                return issue_ids.prefilter(self._open(name), "id")
            if (table, name) == ("changegroup", "changeitem"):
                return KeySet(batch_df.select("id")).prefilter(
                    self._open(name), "groupid"
                )
            return batch_df if name == table else self._open(name)

        return Tracker(self.spark, read_table)

    def hot(self, table: str, column: str) -> HotKeys:
        """Return the column's hot keys: values with too many rows for a single task.

        Skew detection is lazy and runs at most once per table, covering all its ``SKEWED_COLUMNS``.
        """
        return HotKeys(lambda: self._probes(table)[column].rows)

    def hot_issues(self, table: str) -> HotKeys:
        """Return the issue ids with too many rows in a child table for a single task."""
        return self.hot(table, ISSUE_ID_COLUMNS.get(table, "issueid"))

    def _probes(self, table: str) -> dict[str, HotKeys]:
        def with_key_columns(sample_df: DataFrame) -> DataFrame:
            if table != "changeitem":
                return sample_df
            groups_df = self["changegroup"].selectExpr("id AS groupid", "issueid")
            return sample_df.join(groups_df, "groupid", "left")

        if table not in self._hot:
            hot_keys = HotKeys.probe_together(
                self[table], SKEWED_COLUMNS[table], with_key_columns
            )
            self._hot.setdefault(table, hot_keys)
        return self._hot[table]


class TrackerSubset(Tracker):
    """A subset of issues and their child rows, filtered before any other transformation."""

    def __init__(self, whole: Tracker, issues: DataFrame, ids: KeySet | None = None):
        super().__init__(whole.spark, self._cut)
        self._ids = ids or KeySet(issues.select("id"))
        self._whole = whole
        self._issues = issues

    @classmethod
    def of_ids(cls, whole: Tracker, ids: DataFrame) -> TrackerSubset:
        """Create a subset from ``ids``, a single-column DataFrame of distinct issue ids."""
        key_set = KeySet(ids)
        return cls(whole, key_set.keep(whole["issue"], "id", HotKeys.of()), key_set)

    def _probes(self, table: str) -> dict[str, HotKeys]:
        """Detect hot keys in the subset's rows, unless filtering itself needs a salted shuffle."""
        is_large = estimate_input_bytes(
            self._whole[table]
        ) > settings.get_skew_probe_threshold(self.spark)
        if is_large and self._ids.is_small:
            return super()._probes(table)
        return self._whole._probes(table)

    def _cut(self, table: str) -> DataFrame:
        if table == "issue":
            return self._issues
        df = self._whole[table]
        if table in ISSUE_ID_COLUMNS:
            return self._ids.keep(
                df, ISSUE_ID_COLUMNS[table], self._whole.hot_issues(table)
            )
        if table == "changeitem":
            # Change items are always joined to their group, so an approximate filter is enough.
            return KeySet(self["changegroup"].select("id")).prefilter(df, "groupid")
        return df


Source = Tracker | str | PathLike


def open_tracker(spark: SparkSession, source: Source) -> Tracker:
    """Return ``source`` if it is a tracker; otherwise open the Parquet tables in that folder."""
    return (
        source if isinstance(source, Tracker) else Tracker.from_parquet(spark, source)
    )
