"""Check that an incremental refresh produces the same rows as a full export."""

from datetime import datetime

import pytest

from tests.expectations import assert_matches_sql, to_sorted_tuples
from tests.messy import write_tables
from ticketmill import Tracker
from ticketmill.definitions import load_definition
from ticketmill.loads.refresh import SharedExport, compare_exports, upsert_export
from ticketmill.sinks.datasets import Dataset
from ticketmill.sinks.layered import KeyedTable

BEFORE = datetime(2024, 1, 1)
CUTOFF = datetime(2024, 6, 1)


def issue(number, **columns):
    return {"id": number, "project": 1, "created": BEFORE, "updated": BEFORE, **columns}


def test_upsert_writes_only_changed_rows(spark, dataset, tmp_path_factory):
    def write_source(**tables):
        project = [{"id": 1, "pkey": "A"}]
        return write_tables(
            tmp_path_factory.mktemp("source"), project=project, **tables
        )

    comment = {"id": 1, "issueid": 3, "created": BEFORE, "actionbody": "first"}
    old_source = write_source(
        issue=[issue(n) for n in (1, 2, 3, 4, 5, 6, 15, 25)], issue_action=[comment]
    )
    new_source = write_source(
        issue=[
            *map(issue, (1, 3, 4, 7, 15)),
            issue(2, updated=CUTOFF),
            issue(6, project=None),
        ],
        issue_action=[{**comment, "updated": CUTOFF, "actionbody": "edited"}],
        changegroup=[{"id": 1, "issueid": 4, "created": CUTOFF}],
        changeitem=[{"groupid": 1, "field": "status"}],
    )
    table = KeyedTable(dataset, "issues")
    upsert_export(Tracker.from_parquet(spark, old_source), table, CUTOFF)
    initial_files = set(table.read().inputFiles())

    actions_df = upsert_export(Tracker.from_parquet(spark, new_source), table, CUTOFF)
    assert dict(to_sorted_tuples(actions_df)) == {
        **dict.fromkeys([2, 3, 4], "updated"),
        **dict.fromkeys([5, 6, 25], "deleted"),
        7: "inserted",
    }
    assert_matches_sql(
        table.read(), load_definition("issue_export_all_projects"), new_source
    )
    written_df = spark.read.parquet(*set(table.read().inputFiles()) - initial_files)
    assert to_sorted_tuples(written_df.select("id")) == to_sorted_tuples(
        actions_df.select("id")
    )

    upsert_export(Tracker.from_parquet(spark, new_source), table, CUTOFF)
    assert_matches_sql(
        table.read(), load_definition("issue_export_all_projects"), new_source
    )


def test_replace_all_removes_existing_rows(spark, dataset):
    table = KeyedTable(dataset, "t")
    table.replace_all(spark.range(-15, 30))
    table.replace_all(spark.range(12, 14))
    assert to_sorted_tuples(table.read()) == [(12,), (13,)]


def test_sparse_merges_write_only_changed_rows_until_compaction(spark, dataset):
    def count_stored_rows():
        return dataset.read("t__layers").count()

    ids_df = spark.range(100_000)
    table = KeyedTable(dataset, "t")
    table.replace_all(ids_df.selectExpr("id", "0 AS n"))
    table.merge(
        ids_df.filter("id % 1000 = 0").selectExpr("id", "1 AS n"),
        ids_df.filter("id % 1000 = 1"),
    )
    table.merge(
        ids_df.filter("id = 1").selectExpr("id", "2 AS n"), ids_df.filter("id = 0")
    )
    expected = [(0, 99_800), (1, 99), (2, 1)]
    assert (
        to_sorted_tuples(table.read().groupBy("n").count()),
        count_stored_rows(),
    ) == (expected, 100_202)
    table.compact()
    assert (
        to_sorted_tuples(table.read().groupBy("n").count()),
        count_stored_rows(),
    ) == (expected, 99_900)


def test_refreshed_tables_are_recovered_from_manifests(spark, dataset):
    KeyedTable(dataset, "t").replace_all(spark.range(3))
    KeyedTable(dataset, "t").merge(spark.range(7, 8), spark.range(1))
    shared_df = spark.createDataFrame(
        [(1, ""), (2, "a/b")], "id INT, project_code STRING"
    )
    SharedExport(dataset, "shared").replace_projects(shared_df)
    dataset.forget()
    assert not spark.catalog.tableExists(f"{dataset.name}.t")

    reopened = Dataset(spark, dataset.name)
    KeyedTable(reopened, "t").merge(spark.range(9, 10), spark.range(1, 2))
    assert to_sorted_tuples(reopened.read("t")) == [(2,), (7,), (9,)]
    assert to_sorted_tuples(
        SharedExport(reopened, "shared").read()
    ) == to_sorted_tuples(shared_df)


def test_replace_project_does_not_rewrite_other_partitions(spark, dataset):
    def make_export(*rows):
        return spark.createDataFrame(list(rows), "id INT, project_code STRING")

    table = SharedExport(dataset, "issues")
    table.replace_projects(
        make_export((1, "A"), (2, "a"), (3, "B/%=' x"), (4, "C"), (5, "007"))
    )
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        table.replace_project("A", make_export((6, "A"), (7, "a")))
        table.replace_project("C", make_export())
        assert to_sorted_tuples(table.read()) == [
            (2, "a"),
            (3, "B/%=' x"),
            (5, "007"),
            (6, "A"),
        ]
    assert len(initial_files & set(table.read().inputFiles())) == 3


def test_merge_rejects_schema_mismatch(spark, dataset):
    table = KeyedTable(dataset, "t")
    table.replace_all(spark.range(1))
    with pytest.raises(ValueError, match="extra"):
        table.merge(spark.range(1).selectExpr("id", "1 AS extra"), spark.range(0))


def test_compare_exports_detects_null_differences_in_arrays(spark):
    def make_export(*rows):
        schema = "id INT, resume STRING, commentaires ARRAY<STRUCT<a STRING, b STRING>>"
        return spark.createDataFrame(list(rows), schema)

    unchanged = (1, None, [(None, "x")])
    old_df = make_export(
        unchanged, (2, "", [("x", None)]), (3, "r", None), (4, "r", [("x", "y")])
    )
    new_df = make_export(
        unchanged, (2, None, [(None, "x")]), (3, "r", [(None, None)]), (5, None, None)
    )
    assert to_sorted_tuples(compare_exports(old_df, new_df)) == [
        (2, "changed", ["commentaires", "resume"], 0),
        (3, "changed", ["commentaires"], 1),
        (4, "removed", None, -1),
        (5, "added", None, 0),
    ]
    with pytest.raises(ValueError, match="resume"):
        compare_exports(old_df, new_df.drop("resume"))
