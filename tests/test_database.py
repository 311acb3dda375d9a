"""Test JDBC as a source and as a catalog, using the embedded Derby that ships with Spark."""

import json
from contextlib import closing

import pytest

from tests.expectations import assert_matches_sql, run_sql, to_sorted_tuples
from ticketmill import Tracker
from ticketmill.cli import main
from ticketmill.definitions import load_definition
from ticketmill.loads.read_back import read_nested
from ticketmill.loads.replace import load_project
from ticketmill.sinks.datasets import Dataset, IncompleteLoad
from ticketmill.sources.schemas import SCHEMAS

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@pytest.fixture(scope="module")
def folder(test_data):
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="module")
def url(spark, folder, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    tracker = Tracker.from_parquet(spark, folder)
    for table in SCHEMAS:
        props = (
            {"createTableColumnTypes": "pkey VARCHAR(20)"} if table == "project" else {}
        )
        tracker[table].write.jdbc(
            "jdbc:derby:memory:tracker;create=true", table, properties=props
        )
    return "jdbc:derby:memory:tracker"


def count_other_connections(spark, url):
    query = "SELECT COUNT(*) FROM SYSCS_DIAG.TRANSACTION_TABLE WHERE type = 'UserTransaction'"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        result = connection.createStatement().executeQuery(query)
        result.next()
        return result.getInt(1) - 1


def test_cli_reads_database_config_file(spark, url, folder, tmp_path):
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url, "connections": 2}))
    assert (
        main(
            [
                "query",
                "child_labels",
                f"--database={config_path}",
                "--dataset=from_database",
            ]
        )
        == 0
    )
    result_df = spark.table("from_database.child_labels")
    assert_matches_sql(result_df, load_definition("child_labels"), folder)


@pytest.mark.parametrize(
    ("key", "found"), [("CORE", "true"), ("CORE' OR 'a'='a", "false")]
)
def test_load_query_supports_native_sql_dialect(
    spark, url, folder, tmp_path, key, found
):
    (tmp_path / "database.json").write_text(json.dumps({"url": url, "connections": 3}))
    (tmp_path / "own.sql").write_text(
        """SELECT i."id", '[{"code": "' || "pkey" || '", "done": "5%%"}]' AS "tags"
           FROM issue i JOIN project p ON p."id" = "project" WHERE "pkey" = %s;\n"""
    )
    file_args = [
        f"--database={tmp_path}/database.json",
        f"--query-file={tmp_path}/own.sql",
    ]
    options = ["--project-key", key, "--dataset=native", "--json-columns", "tags"]
    assert main(["load-query", *file_args, *options]) == 0
    ids = run_sql(
        f"SELECT id FROM ${{issue_export}} WHERE {found} ORDER BY id", folder
    )["id"]
    expected = [(issue_id, 0, "CORE", "5%") for issue_id in ids.to_pylist()]
    assert to_sorted_tuples(spark.table("native.issues__tags")) == expected
    assert main(["load-query", *file_args, *options, "--project-key=UNKNOWN"]) == 0
    assert not expected or spark.table("native.issues__tags").columns[2:] == [
        "code",
        "done",
    ]
    assert count_other_connections(spark, url) == 0


def test_replaces_tables_in_jdbc_catalog(spark, url, configured):
    with configured(
        {"spark.sql.catalog.depot": JDBC_CATALOG, "spark.sql.catalog.depot.url": url}
    ):
        dataset = Dataset(spark, "Exports", "depot")
        assert dataset.replace_tables({"t": spark.range(3)}) == {"t": 3}
        assert dataset.replace_tables(
            {"t": spark.range(1).selectExpr("id", "7 AS n")}
        ) == {"t": 1}
        assert to_sorted_tuples(spark.table("depot.exports.t")) == [(0, 7)]


def test_loads_all_tables_into_jdbc_catalog_and_detects_partial_load(
    spark, url, folder, configured, monkeypatch, capsys
):
    tracker = Tracker.from_parquet(spark, folder)
    options = {"": JDBC_CATALOG, ".url": url, ".preferTimestampNTZ": "true"}
    with configured(
        {f"spark.sql.catalog.outside{name}": value for name, value in options.items()}
    ):
        dataset = Dataset(spark, "tracker_core", "outside")
        load_project(tracker, "CORE", dataset)
        assert_matches_sql(
            read_nested(dataset), load_definition("issue_export"), folder
        )
        original_write = dataset.hand_over

        def fail_on_comments_table(table, df):
            if table == "issues__commentaires":
                raise ConnectionError("the warehouse went away")
            original_write(table, df)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(dataset, "hand_over", fail_on_comments_table)
            load_project(tracker, "OPS", dataset)
        with pytest.raises(IncompleteLoad):
            read_nested(Dataset(spark, "tracker_core", "outside"))
        assert main(["inventory", "--catalog=outside"]) == 0
        assert "tracker_core\tissues\tFalse" in capsys.readouterr().out

        load_project(tracker, "OPS", dataset, max_nesting=0)
        assert dataset.is_complete(["issues"]) and not dataset.has("issues__changelog")
