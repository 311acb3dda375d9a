import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.expectations import assert_matches_sql, to_sorted_tuples
from ticketmill.definitions import load_definition
from ticketmill.plans.export import export_project, issue_export_from_snapshot
from ticketmill.sources.snapshot import (
    PROJECT_SCOPED_TABLES,
    OWNER_PROJECT_COLUMN,
    Snapshot,
)


def test_snapshot_export_reads_only_its_project_partition(
    spark, tracker, messy, tmp_path
):
    export_df = issue_export_from_snapshot(spark, tracker)
    assert_matches_sql(export_df, load_definition("issue_export"), messy)
    folders = {file.split("/")[-2] for file in export_df.inputFiles()}
    assert {folder for folder in folders if OWNER_PROJECT_COLUMN in folder} == {
        f"{OWNER_PROJECT_COLUMN}=1"
    }

    snapshot = Snapshot.take(tracker, str(tmp_path))
    for project_key in ("EMPTY", "UNKNOWN"):
        assert to_sorted_tuples(export_project(spark, snapshot, project_key)) == []


def test_snapshot_preserves_rows_without_project(tracker, as_if_huge, tmp_path):
    snapshot = Snapshot.take(tracker, str(tmp_path))
    for table in PROJECT_SCOPED_TABLES:
        assert snapshot[table].count() == tracker[table].count()
        assert snapshot[table].exceptAll(tracker[table]).isEmpty()


def test_incomplete_snapshot_cannot_be_exported(spark, tracker, tmp_path):
    failing_df = tracker["issue_label"].selectExpr("issue div 0 AS issue", "labeltext")
    with pytest.raises(PySparkException):
        Snapshot.take(tracker.replace(issue_label=failing_df), str(tmp_path))
    with pytest.raises(AnalysisException):
        export_project(spark, Snapshot(spark, str(tmp_path)), "CORE")
