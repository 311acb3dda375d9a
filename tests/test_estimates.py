"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tests.expectations import run_sql, to_sorted_tuples
from tests.messy import write_tables
from ticketmill.reports.people import approx_active_users
from ticketmill.reports.speed import DELAY_PERCENTILES, approx_comment_delay_percentiles


@pytest.fixture(params=["messy", "large"])
def folder(request, messy, test_data):
    return messy if request.param == "messy" else f"{test_data}/sf0.1"


def assert_active_users_are_close(spark, folder):
    exact = sorted(
        tuple(row.values()) for row in run_sql("${active_users}", folder).to_pylist()
    )
    estimated = to_sorted_tuples(approx_active_users(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_active_users_within_tolerance(spark, folder):
    assert_active_users_are_close(spark, folder)


def test_approx_active_users_when_cardinality_exceeds_sketch_registers(spark, tmp_path):
    comments = [
        {
            "id": n,
            "issueid": 1,
            "author": f"u{n % 70_001}",
            "created": datetime(2024, n % 3 + 1, 1),
        }
        for n in range(150_000)
    ]
    projects = [{"id": 1, "pkey": "A"}]
    issues = [{"id": 1, "project": 1}]
    folder = write_tables(
        tmp_path, project=projects, issue=issues, issue_action=comments
    )
    assert_active_users_are_close(spark, folder)


def test_comment_delay_percentiles_within_rank_error(spark, folder):
    exact = run_sql("${comment_delays}", folder).to_pylist()
    estimates = approx_comment_delay_percentiles(spark, folder).collect()
    estimates_by_project = {row.project_code: row for row in estimates}
    assert len(estimates_by_project) == len(exact)
    for project in exact:
        row, delays = estimates_by_project[project["project_code"]], project["delays"]
        assert row.comments == len(delays)
        for column, quantile in DELAY_PERCENTILES.items():
            assert (
                bisect_left(delays, row[column]) <= (quantile + 0.002) * len(delays) + 1
            )
            assert (
                bisect_right(delays, row[column])
                >= (quantile - 0.002) * len(delays) - 1
            )
