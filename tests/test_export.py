"""Test the export's parameters, query plan and saved SQL query."""

import logging
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.expectations import assert_matches_sql, run_sql, to_sorted_tuples
from tests.messy import write_tables
from ticketmill import Tracker
from ticketmill.definitions import load_definition
from ticketmill.loads.refresh import compare_exports
from ticketmill.operators import skew
from ticketmill.plans.export import export_project, build_nested_export
from ticketmill.plans.saved import (
    read_export_query,
    issue_export_saved_query,
    run_saved_export,
)
from ticketmill.plans.tables import child_custom_fields, child_labels


def test_single_issue_export_matches_expected_values(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    night = datetime(2024, 5, 1, 23)
    folder = write_tables(
        tmp_path,
        project=[{"id": 1, "pkey": "A", "pname": "Alpha"}],
        issue=[{"id": 7, "project": 1, "priority": "2", "creator": "u"}, {"id": 8}],
        issue_constant=[
            {"kind": "priority", "id": "2", "pname": "High"},
            {"kind": "issuetype", "id": "2", "pname": "Task"},
        ],
        app_user=[{"user_key": "u", "lower_user_name": "uma"}],
        issue_label=[{"issue": 7, "labeltext": "x"}, {"issue": 7}],
        issue_action=[
            {
                "id": 1,
                "issueid": 7,
                "created": night,
                "author": "gone",
                "actionbody": "last",
            },
            {"id": 2, "issueid": 7, "created": noon, "author": "u", "actionbody": "a"},
            {"id": 3, "issueid": 7, "created": noon, "author": "u", "actionbody": "Z"},
            {"id": 4, "issueid": 7, "created": noon, "author": "u", "actionbody": "Z"},
            {"id": 5, "issueid": 7, "updated": night},
            {"id": 6, "issueid": 8, "actionbody": "on an issue without a project"},
        ],
        customfield=[{"id": 1, "cfname": "Size"}],
        customfieldoption=[{"id": 10, "customvalue": "Large"}],
        customfieldvalue=[
            {"issue": 7, "customfield": 1, "stringvalue": "10", "numbervalue": 1.0},
            {"issue": 7, "customfield": 1, "numbervalue": 10.0, "textvalue": "ten"},
            {"issue": 7, "customfield": 2, "stringvalue": "of a deleted field"},
        ],
        changegroup=[{"id": 1, "issueid": 7, "author": "u"}, {"id": 2, "issueid": 7}],
        changeitem=[{"groupid": 1, "field": "status", "newvalue": "3"}],
    )
    (row,) = export_project(spark, folder, "A").collect()
    assert len(row) == 26
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "id": 7,
        "project": "Alpha",
        "project_code": "A",
        "type_urgence": "High",
        "createur": "uma",
        "nb_votes": 0,
        "nb_observateurs": 0,
        "priorite": "2",
        "etiquettes": [None, "x"],
        "commentaires": [
            (None, night, None, None),
            (noon, None, "uma", "Z"),
            (noon, None, "uma", "Z"),
            (noon, None, "uma", "a"),
            (night, None, None, "last"),
        ],
        "custom_fields": [("Size", None, "10"), ("Size", "Large", "10")],
        "changelog": [(None, "uma", "status", None, None, "3", None)],
    }


@pytest.mark.parametrize("key", [None, ""])
def test_missing_project_key_raises_before_reading(spark, key):
    with pytest.raises(ValueError, match="project key"):
        export_project(spark, "/no/such/folder", key)


@pytest.mark.parametrize("key", ["core", "CO%", "EMPTY"])
def test_export_is_empty_for_inexact_key_or_empty_project(spark, messy, key):
    assert export_project(spark, messy, key).isEmpty()


def test_logs_column_and_row_counts(spark, messy, caplog):
    with caplog.at_level(logging.INFO, "ticketmill"):
        export_project(spark, messy, "CORE")
    assert (
        f"26 columns, {run_sql(load_definition('issue_export'), messy).num_rows} rows"
        in caplog.text
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy, capsys):
    export_project(spark, messy, "CORE").explain("formatted")
    assert "EqualTo(pkey,CORE)" in capsys.readouterr().out
    child_labels(spark, messy).explain("formatted")
    assert "ReadSchema: struct<id:bigint,project:bigint>" in capsys.readouterr().out


def test_id_filter_is_pushed_down_through_number_formatting(spark, messy, capsys):
    child_custom_fields(spark, messy).filter("id = 5").explain("formatted")
    assert "EqualTo(issue,5)" in capsys.readouterr().out


def test_compare_exports_aggregates_arrays_once_and_joins_only_digests(tracker, capsys):
    compare_exports(
        build_nested_export(tracker), build_nested_export(tracker)
    ).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bSort \[", plan)) == 2
    assert (plan.count("SortMergeJoin"), plan.count("ObjectHashAggregate")) == (1, 4)


def test_skew_detection_runs_once_per_table_on_project_rows_only(
    spark, messy, as_if_huge, monkeypatch
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    find_hot_keys, calls = skew._heavy, []
    monkeypatch.setattr(
        skew, "_heavy", lambda *args: calls.append(args) or find_hot_keys(*args)
    )
    project_tracker = Tracker.from_parquet(spark, messy).of_project("OPS")
    build_nested_export(project_tracker)
    assert len(calls) == 6
    assert 1 not in project_tracker.hot_issues("issue_action").values


def test_default_query_distributes_skewed_authors(
    spark, tracker, messy, as_if_huge, configured
):
    export_df = run_saved_export(tracker, "CORE", read_export_query())
    assert_matches_sql(export_df, load_definition("issue_export"), messy)

    bot_df = spark.range(4000).selectExpr("id", "1L AS issueid", "'svc_bot' AS author")
    skewed_tracker = tracker.replace(
        issue_action=tracker["issue_action"].unionByName(bot_df, True)
    )
    query = read_export_query().rpartition("SELECT")[0] + "SELECT * FROM comments"
    with configured({"spark.sql.adaptive.enabled": "false"}):
        comments_df = run_saved_export(skewed_tracker, "CORE", query).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in comments_df.groupBy("task").agg(count("auteur")).collect()
        ]
    assert sum(partition_sizes) > 4000 > 3 * max(partition_sizes)


def test_default_query_returns_full_export(tracker, messy):
    export_df = run_saved_export(tracker, "CORE", read_export_query())
    assert_matches_sql(export_df, load_definition("issue_export"), messy)


def test_project_key_is_not_interpreted_as_sql(spark, messy):
    export_df = issue_export_saved_query(spark, messy)
    assert_matches_sql(export_df, load_definition("issue_export_saved_query"), messy)


def test_custom_query_defines_output_columns(tracker, tmp_path):
    query_path = tmp_path / "mine.sql"
    query_path.write_text(
        "SELECT id AS `cl\u00e9` FROM project WHERE pkey = :project_key", "utf-8-sig"
    )
    export_df = run_saved_export(tracker, "OPS", read_export_query(query_path))
    assert (export_df.columns, to_sorted_tuples(export_df)) == (["cl\u00e9"], [(2,)])


def test_saved_query_supports_array_aggregation_in_lateral_joins(tracker, messy):
    query = """
        SELECT id, if(size(found) > 0, sort_array(found).labeltext, NULL) AS etiquettes
        FROM issue i LEFT JOIN LATERAL (
            SELECT collect_list(struct(labeltext)) AS found FROM issue_label WHERE issue = i.id
        )
    """
    expected = "SELECT id, etiquettes FROM ${issue_export}"
    assert_matches_sql(run_saved_export(tracker, "CORE", query), expected, messy)


def test_missing_query_file_error_includes_filename(spark, messy, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="saved query .*absent.sql does not exist"
    ):
        issue_export_saved_query(spark, messy, query_file=tmp_path / "absent.sql")


def test_saved_query_does_not_modify_session_temp_views(spark, tracker):
    spark.range(3).createTempView("issue")
    try:
        run_saved_export(tracker, "OPS", "SELECT id FROM issue")
        assert spark.table("issue").count() == 3
        assert not spark.catalog.tableExists("project")
    finally:
        spark.catalog.dropTempView("issue")
