"""A snapshot of the tracker's tables, partitioned by project.

Comments have no project column, so exporting one project from the raw tables scans all comments.
When projects are exported individually, a snapshot does the join to projects once: each export then
reads only its own project's partitions and needs no join to select them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill import storage
from ticketmill.operators.joins import join_dimension, join_with_skew_handling
from ticketmill.operators.sizes import repartition_for_write
from ticketmill.parallel import run_concurrently
from ticketmill.sources.schemas import ISSUE_ID_COLUMNS, SCHEMAS
from ticketmill.sources.tracker import Tracker

# The id of the project that a row belongs to, or null if it has no project.
OWNER_PROJECT_COLUMN = "owner_project"

PROJECT_SCOPED_TABLES = ["issue", *ISSUE_ID_COLUMNS, "changeitem"]


class Snapshot(Tracker):
    """A snapshot stored in ``folder``. It contains every row, so any job can use it as a source."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            lambda table: self._load(table, f"{folder}/{table}").drop(
                OWNER_PROJECT_COLUMN
            ),
        )
        self.folder = folder

    @classmethod
    def take(cls, tracker: Tracker, folder: str) -> Snapshot:
        """Write a snapshot of ``tracker`` to ``folder``, which must not already contain one."""
        scoped_tables = _with_owner_project(tracker)
        project_count = tracker["project"].count()

        def write_table(table: str) -> None:
            if table in scoped_tables:
                df = repartition_for_write(
                    scoped_tables[table], OWNER_PROJECT_COLUMN, project_count
                )
                df.write.parquet(f"{folder}/{table}", partitionBy=OWNER_PROJECT_COLUMN)
            else:
                tracker[table].write.parquet(f"{folder}/{table}")

        # Write the project table last, so that exporting from an incomplete snapshot fails instead
        # of returning an empty project.
        run_concurrently(tracker.spark, write_table, SCHEMAS.keys() - {"project"})
        write_table("project")
        return cls(tracker.spark, folder)

    def of_project(self, project_key: str) -> Tracker:
        project = self["project"].filter(col("pkey") == project_key).first()

        def read_table(table: str) -> DataFrame:
            if table not in PROJECT_SCOPED_TABLES:
                return self[table]
            partition_folders = storage.list_partition_folders(
                self.spark, f"{self.folder}/{table}"
            )
            if project is None or str(project.id) not in partition_folders:
                return self.spark.createDataFrame([], SCHEMAS[table]).filter("false")
            return self._load(table, partition_folders[str(project.id)])

        return Tracker(self.spark, read_table)

    def _load(self, table: str, folder: str) -> DataFrame:
        return self.spark.read.load(folder, "parquet", SCHEMAS[table])


def _with_owner_project(tracker: Tracker) -> dict[str, DataFrame]:
    projects_df = tracker["project"].selectExpr(
        "id AS project", f"id AS {OWNER_PROJECT_COLUMN}"
    )
    scoped_tables = {"issue": join_dimension(tracker["issue"], projects_df, "project")}
    issues_df = storage.materialize(
        scoped_tables["issue"].select("id", OWNER_PROJECT_COLUMN)
    )
    for table, join_key in ISSUE_ID_COLUMNS.items():
        hot_keys = tracker.hot_issues(table)
        scoped_tables[table] = join_with_skew_handling(
            tracker[table],
            issues_df.toDF(join_key, OWNER_PROJECT_COLUMN),
            join_key,
            "left",
            hot_keys,
        )
    groups_df = scoped_tables["changegroup"].selectExpr(
        "id AS groupid", OWNER_PROJECT_COLUMN
    )
    hot_keys = tracker.hot("changeitem", "groupid")
    scoped_tables["changeitem"] = join_with_skew_handling(
        tracker["changeitem"], groups_df, "groupid", "left", hot_keys
    )
    return scoped_tables
