import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tests.expectations import assert_matches_sql, to_sorted_tuples
from ticketmill.cli import main
from ticketmill.definitions import load_definition
from ticketmill.sources.dump import to_dump_lines


@pytest.fixture
def run(spark, messy):
    return lambda line: main(line.replace("SOURCE", f"--source {messy}").split())


def test_load_and_verify(spark, run, tmp_path, caplog):
    target = "--catalog spark_catalog --dataset Team_Export --table tickets"
    assert run(f"load SOURCE --project-key CORE {target} --location {tmp_path}") == 0
    assert f"{spark.table('team_export.tickets').count()} rows extracted" in caplog.text
    assert (
        str(tmp_path) in spark.table("team_export.tickets__changelog").inputFiles()[0]
    )
    assert run(f"verify SOURCE --project-key CORE {target}") == 0
    assert run(f"verify SOURCE --project-key OPS {target}") == 1


def test_loaded_tables_persist_across_processes(messy, tmp_path):
    spark_conf = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2"
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {spark_conf} pyspark-shell",
    }
    options = [f"--source={messy}", "--project-key=OPS"]
    for subcommand in ("load", "verify"):
        command = [sys.executable, "-m", "ticketmill", subcommand, *options]
        result = subprocess.run(
            command, cwd=tmp_path, env=env, capture_output=True, timeout=600
        )
        assert result.returncode == 0, result.stderr
    assert b"matches the source" in result.stderr


def test_nested_load_share_and_inventory(spark, run, messy, tmp_path, capsys):
    assert run("load-nested SOURCE --project-key CORE --dataset nested") == 0
    assert_matches_sql(
        spark.table("nested.issues"), load_definition("issue_export"), messy
    )

    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("share-1\n")
    assert run(f"share SOURCE --dataset public --secret-file {tmp_path}/secret") == 0
    shared_df = spark.table("public.shared_issues")
    assert_matches_sql(shared_df, load_definition("pseudonymised_share"), messy)

    assert run(f"load SOURCE --project-key R-D --location {tmp_path}") == 0
    capsys.readouterr()
    assert run(f"inventory --location {tmp_path}") == 0
    assert capsys.readouterr().out.startswith("tracker_r-d\tR-D\t")


def test_refresh(spark, run, messy):
    assert (
        run("refresh SOURCE --dataset fresh --table everything --since 2024-10-01") == 0
    )
    assert (
        run("refresh SOURCE --dataset fresh --table everything --since 2024-10-01") == 0
    )
    assert run("compact --dataset fresh --table everything") == 0
    all_issues_df = spark.table("fresh.everything")
    assert_matches_sql(
        all_issues_df, load_definition("issue_export_all_projects"), messy
    )
    assert run("refresh-project SOURCE --dataset fresh --project-key OPS") == 0
    assert to_sorted_tuples(
        spark.table("fresh.issues").select("project_code").distinct()
    ) == [("OPS",)]


def test_follow(spark, run, tracker, messy, tmp_path):
    tracker["changegroup"].write.parquet(f"{tmp_path}/in")
    assert run(f"follow changelog SOURCE --arrivals {tmp_path}/in --dataset live") == 0
    assert_matches_sql(
        spark.table("live.changelog"), load_definition("changelog"), messy
    )


def test_parameterized_query_on_ingested_dumps(spark, run, tracker, tmp_path):
    for table in ("issue", "project"):
        to_dump_lines(tracker[table]).write.text(f"{tmp_path}/{table}")
        paths = f"--dump {tmp_path}/{table} --quarantine {tmp_path}/rejected"
        assert run(f"ingest {table} {paths} --dataset raw") == 0
    period = "--set first_day=2024-01-01 --set last_day=2024-01-01"
    assert (
        run(f"query backlog_daily --source-dataset raw --dataset reports {period}") == 0
    )
    daily_counts_df = (
        spark.table("reports.backlog_daily").groupBy("report_date").count()
    )
    assert to_sorted_tuples(daily_counts_df) == [
        (date(2024, 1, 1), tracker["project"].count())
    ]


def test_snapshot_and_quarantine(spark, run, messy, tmp_path):
    assert run(f"snapshot SOURCE --to {tmp_path}") == 0
    assert run(f"quarantine --source-snapshot {tmp_path} --dataset set_aside") == 0
    sql = "SELECT *, 'no_project' AS outcome FROM issue ANTI JOIN ${exported_issues} USING (id)"
    assert_matches_sql(spark.table("set_aside.dropped_issue"), sql, messy)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("load SOURCE --project-key=", "project key is required"),
        ("load SOURCE --project-key CORE --table=", "table name"),
        (
            "load SOURCE --project-key CORE --query-file absent.sql",
            "absent.sql does not exist",
        ),
        ("load --source /no/such/folder --project-key CORE", "/no/such/folder"),
        (
            "query label_pairs SOURCE --dataset reports --set size=3",
            "no parameter size",
        ),
    ],
)
def test_failures_are_logged_and_return_exit_code_1(run, caplog, line, message):
    assert run(line) == 1
    assert message in caplog.text


def test_exit_code_propagates_to_shell():
    command = [
        sys.executable,
        "-m",
        "ticketmill",
        "load",
        "--source=.",
        "--project-key=",
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=60
    )
    assert result.returncode == 1
    assert b"project key is required" in result.stderr
