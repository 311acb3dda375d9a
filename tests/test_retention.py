from datetime import timedelta

from tests.expectations import to_sorted_tuples
from ticketmill import storage
from ticketmill.sinks.datasets import Dataset
from ticketmill.sinks.partitioned import PartitionedTable
from ticketmill.sinks.retention import find_superseded_folders


def test_lists_only_unreferenced_versions_and_partitions(spark, tmp_path):
    dataset = Dataset(spark, "retained", location=f"{tmp_path}/with space")
    for start in (100, 200):
        dataset.replace_tables({"whole": spark.range(start, start + 1)})
    partitioned_table = PartitionedTable(dataset, "parts", "part")
    for row_count in (3, 1):
        partitioned_table.replace_partitions(
            spark.range(row_count).selectExpr("id", "id AS part")
        )

    superseded = [
        folder
        for folder in find_superseded_folders(spark, timedelta(0))
        if "retained" in folder
    ]
    assert [to_sorted_tuples(spark.read.parquet(folder)) for folder in superseded] == [
        [(0,)],
        [(100,)],
    ]
    assert find_superseded_folders(spark, timedelta(days=36500)) == []


def test_retention_period_starts_when_version_is_superseded(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(spark, "aged", location=str(tmp_path))
    with monkeypatch.context() as patch:
        for year in (2001, 2002):
            patch.setattr(
                storage, "new_version", lambda: f"{year}0101T000000000000-00000000"
            )
            dataset.replace_tables({"t": spark.range(year, year + 1)})
    dataset.replace_tables({"t": spark.range(1)})
    superseded = find_superseded_folders(spark, timedelta(days=1), str(tmp_path))
    assert [to_sorted_tuples(spark.read.parquet(folder)) for folder in superseded] == [
        [(2001,)]
    ]
