"""Full-replace loads: the tables they write, the data they preserve, and failure handling."""

from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.expectations import assert_matches_sql, to_sorted_tuples
from ticketmill.definitions import load_definition
from ticketmill.loads.counts import count_rows_per_issue
from ticketmill.loads.per_project import issue_export_per_project_datasets
from ticketmill.loads.read_back import (
    load_reconciliation,
    read_nested,
    reconcile,
    renest_child_tables,
)
from ticketmill.loads.replace import (
    resolve_dataset_name,
    issue_export_load,
    load_project,
    run_load,
)
from ticketmill.loads.sharing import pseudonymised_share
from ticketmill.plans.saved import read_export_query
from ticketmill.plans.tables import get_table_names
from ticketmill.quality.dropped import export_dropped_rows
from ticketmill.sinks.datasets import Dataset, IncompleteLoad, catalog_name


def build_export_sql(*keys):
    return f"FROM ${{issue_export_all_projects}} WHERE project_code IN {list(keys)}"


@pytest.mark.parametrize(
    "job",
    [issue_export_load, renest_child_tables, load_reconciliation, pseudonymised_share],
)
def test_jobs_match_sql_definitions(spark, messy, as_if_huge, job):
    assert_matches_sql(job(spark, messy), load_definition(job.__name__), messy)


def test_resolve_dataset_name():
    assert (
        resolve_dataset_name("CORE")
        == resolve_dataset_name("CORE", "")
        == "tracker_core"
    )
    assert resolve_dataset_name("CORE", "Shared_Export") == "shared_export"


@pytest.mark.parametrize(
    "wrong", [{"project_key": ""}, {"table": ""}, {"table": "a.b"}, {"catalog": "x"}]
)
def test_parameters_are_validated_before_reading(spark, wrong):
    with pytest.raises(ValueError):
        run_load(spark, "/no/such/folder", **{"project_key": "CORE"} | wrong)


@pytest.mark.parametrize("job", [run_load, issue_export_load])
def test_dataset_argument_without_project_is_rejected(spark, messy, job):
    with pytest.raises(TypeError):
        job(spark, messy, dataset="precious")


def test_catalog_names_do_not_collide():
    names = {
        "".join(parts) for parts in product(["", "-", "_", "u", "u2d", "u5f"], repeat=6)
    }
    assert len(set(map(catalog_name, names))) == len(names)
    assert catalog_name("Tracker_UAB") == "tracker_uab"


def test_load_overwrites_previous_data_even_when_empty(tracker, messy, dataset, caplog):
    load_project(tracker, "CORE", dataset, "tickets")
    load_project(tracker, "OPS", dataset, "tickets")
    assert_matches_sql(read_nested(dataset, "tickets"), build_export_sql("OPS"), messy)

    tables = get_table_names("tickets")
    assert load_project(tracker, "UNKNOWN", dataset, "tickets") == dict.fromkeys(
        tables, 0
    )
    assert count_rows_per_issue(dataset, tables).isEmpty()
    assert [len(dataset.read(table).columns) for table in tables] == [22, 3, 6, 5, 9]
    assert "no rows extracted" in caplog.text


def test_rerun_recovers_from_interrupted_load(
    tracker, messy, dataset, monkeypatch, caplog
):
    load_project(tracker, "OPS", dataset)
    original_switch = dataset.switch

    def fail_on_comments_table(table, *args):
        if table == "issues__commentaires":
            raise ConnectionError("the catalog went away")
        original_switch(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(dataset, "switch", fail_on_comments_table)
        load_project(tracker, "CORE", dataset)
    assert "failed" in caplog.text
    with pytest.raises(IncompleteLoad):
        read_nested(dataset)
    load_project(tracker, "CORE", dataset)
    assert_matches_sql(read_nested(dataset), build_export_sql("CORE"), messy)


def test_failed_write_leaves_all_tables_unchanged(spark, dataset):
    dataset.replace_tables({"t": spark.range(1), "t__a": spark.range(2)})
    failing_df = spark.range(1).selectExpr("id div id AS id")
    with pytest.raises(PySparkException):
        dataset.replace_tables({"t": spark.range(5), "t__a": failing_df})
    assert [dataset.read(table).count() for table in ("t", "t__a")] == [1, 2]


def test_replace_overwrites_schema_and_preserves_unrelated_tables(spark, dataset):
    dataset.replace_tables({"t": spark.range(1), "t__old": spark.range(1)})
    dataset.replace_tables({"t__notes": spark.range(4)})
    dataset.replace_tables({"t": spark.range(1).selectExpr("'x' AS name")})
    assert dataset.read("t").first().asDict() == {"name": "x"}
    assert not dataset.has("t__old")
    assert dataset.read("t__notes").count() == 4


def test_replacing_managed_table_preserves_its_files(spark, dataset):
    dataset.replace_tables({"other": spark.range(1)})
    spark.range(2).write.saveAsTable(dataset.identifier("t"))
    files = dataset.read("t").inputFiles()
    dataset.replace_tables({"t": spark.range(5)})
    assert (spark.read.parquet(*files).count(), dataset.read("t").count()) == (2, 5)


def test_table_with_missing_files_can_be_replaced(spark, dataset, tmp_path):
    dataset.replace_tables({"t": spark.range(2)})
    spark.sql(f"ALTER TABLE {dataset.identifier('t')} SET LOCATION '{tmp_path}/gone'")
    dataset.replace_tables({"t": spark.range(5)})
    assert dataset.read("t").count() == 5


def test_existing_reader_sees_previous_version_after_replace(spark, dataset):
    dataset.replace_tables({"t": spark.range(2)})
    previous_df = dataset.read("t")
    dataset.replace_tables({"t": spark.range(5)})
    assert (previous_df.count(), dataset.read("t").count()) == (2, 5)


def test_reopened_dataset_reads_latest_load(spark, tmp_path):
    def open_dataset(session):
        return Dataset(session, "found_again", location=str(tmp_path))

    for row_count in (2, 5):
        writer = open_dataset(spark.newSession())
        writer.replace_tables({"t": writer.spark.range(row_count)})
        writer.forget()
        assert open_dataset(spark).read("t").count() == row_count


def test_saved_query_loads_same_tables(tracker, messy, dataset):
    load_project(tracker, "CORE", dataset, query=read_export_query())
    assert_matches_sql(read_nested(dataset), build_export_sql("CORE"), messy)


def test_zero_max_nesting_stores_arrays_as_json_columns(tracker, messy, dataset):
    assert list(load_project(tracker, "CORE", dataset, max_nesting=0)) == ["issues"]
    sql = "SELECT id, changelog FROM ${issue_lists_as_json} SEMI JOIN ${issue_export} USING (id)"
    assert_matches_sql(dataset.read("issues").select("id", "changelog"), sql, messy)


def test_creates_one_dataset_per_project(spark, messy):
    counts_df = issue_export_per_project_datasets(spark, messy)
    assert_matches_sql(
        counts_df, load_definition("issue_export_per_project_datasets"), messy
    )
    assert_matches_sql(
        read_nested(Dataset(spark, "tracker_ops")),
        build_export_sql("OPS", "ops"),
        messy,
    )
    assert_matches_sql(
        read_nested(Dataset(spark, "tracker_r-d")), build_export_sql("R-D"), messy
    )
    assert count_rows_per_issue(
        Dataset(spark, "tracker_empty"), get_table_names()
    ).isEmpty()


def test_reconcile_detects_swapped_nulls_and_missing_or_extra_rows(spark, dataset):
    schema = "id INT, a STRING, b STRING"
    source_rows = [(1, "x", None), (2, "y", "y"), (2, "y", "y"), (3, "z", "z")]
    target_rows = [
        (1, None, "x"),
        (2, "y", "y"),
        (3, "z", "z"),
        (4, "", ""),
        (4, "", ""),
    ]
    dataset.replace_tables({"t": spark.createDataFrame(target_rows, schema)})
    result_df = reconcile({"t": spark.createDataFrame(source_rows, schema)}, dataset)
    assert to_sorted_tuples(result_df) == [("t", 4, 5, 3)]


def test_dropped_rows_are_counted_and_stored_with_all_columns(
    spark, messy, as_if_huge, dataset
):
    counts_df = export_dropped_rows(spark, messy, dataset)
    assert_matches_sql(counts_df, load_definition("export_dropped_rows"), messy)
    expected_sql = """
        SELECT *, if(issueid IN (SELECT id FROM issue), 'no_project', 'no_issue') AS outcome
        FROM issue_action ANTI JOIN ${exported_issues} kept ON kept.id = issueid
    """
    assert_matches_sql(dataset.read("dropped_issue_action"), expected_sql, messy)
