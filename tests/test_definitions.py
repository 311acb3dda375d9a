"""Test that every exact query matches its reference SQL definition."""

import re

import pytest

from tests.expectations import assert_matches_sql
from ticketmill.catalogue import QUERIES
from ticketmill.definitions import load_definition

APPROXIMATE_QUERIES = {
    "approx_active_users",
    "approx_comment_delay_percentiles",
    "issue_type_prediction",
    "resolution_time_prediction",
    "assignee_suggestion",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample(spark, sample, name):
    assert_matches_sql(QUERIES[name](spark, sample), load_definition(name), sample)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_messy_data_with_skew_handling(
    spark, messy, as_if_huge, capsys, name
):
    result_df = QUERIES[name](spark, messy)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
    assert_matches_sql(result_df, load_definition(name), messy)
