"""Check that the models outperform their baselines on holdout issues."""

import logging
from datetime import datetime

import numpy
import pytest
from pyspark.sql.functions import expr

from tests.expectations import assert_same_rows, run_sql, to_sorted_tuples
from tests.messy import write_tables
from ticketmill.models.assignee import FEATURE_COLUMNS, SMOOTHING, assignee_suggestion
from ticketmill.models.holdout import EmptyTrainingSetError, words
from ticketmill.models.issue_type import issue_type_prediction
from ticketmill.models.resolution_time import (
    DEFAULT_HOURS,
    train_resolution_time_model,
    predict_resolution_hours,
    resolution_time_prediction,
)

CUTOFF = datetime(2024, 1, 1)
ISSUES_BEFORE_CUTOFF_SQL = f"(FROM issue WHERE created < '{CUTOFF}')"


def query_first_column(sql, folder):
    return run_sql(sql, folder)[0].to_pylist()


def test_issue_type_model_beats_majority_class_baseline(spark, sample, caplog):
    with caplog.at_level(logging.INFO, "ticketmill"):
        predictions = (
            issue_type_prediction(spark, sample).toPandas().dropna(subset="actual_type")
        )
    (majority_type,) = query_first_column(
        f"SELECT mode(issuetype) FROM {ISSUES_BEFORE_CUTOFF_SQL}", sample
    )
    accuracy = (predictions.actual_type == predictions.predicted_type).mean()
    baseline = (predictions.actual_type == majority_type).mean()
    assert accuracy >= baseline + 0.3
    assert f"{accuracy}, baseline {baseline}" in caplog.text


def test_resolution_time_model_beats_median_baseline(spark, sample):
    predictions = (
        resolution_time_prediction(spark, sample)
        .toPandas()
        .dropna(subset="actual_hours")
    )
    (median,) = query_first_column(
        f"""SELECT median(epoch(resolutiondate - created)) / 3600 FROM issue
            WHERE resolutiondate >= created AND resolutiondate < '{CUTOFF}'""",
        sample,
    )

    def log_mae(predicted_hours):
        return abs(
            numpy.log1p(predicted_hours) - numpy.log1p(predictions.actual_hours)
        ).mean()

    assert log_mae(predictions.predicted_hours) <= 0.85 * log_mae(median)


def test_assignee_model_beats_most_frequent_assignees_baseline(spark, test_data):
    folder = f"{test_data}/sf0.1"
    rows = assignee_suggestion(spark, folder).dropna().collect()
    (baseline,) = query_first_column(
        f"""WITH busiest AS (
                SELECT project, assignee, 1 AS hit FROM {ISSUES_BEFORE_CUTOFF_SQL} WHERE assignee IS NOT NULL
                GROUP BY project, assignee
                QUALIFY row_number() OVER (PARTITION BY project ORDER BY -count(*), assignee) <= 3
            )
            SELECT count(hit) / count(assignee)
            FROM issue LEFT JOIN busiest USING (project, assignee) WHERE created >= '{CUTOFF}'""",
        folder,
    )
    assert (
        numpy.mean([row.actual_assignee in row.suggestions for row in rows])
        >= 1.5 * baseline
    )


def test_top_three_rules_per_feature_match_exhaustive_ranking(
    spark, tracker, as_if_huge
):
    def get_features(issue):
        terms = [*issue.words, *[(name, issue[name]) for name in FEATURE_COLUMNS]]
        return {None, *[(issue.project, term) for term in terms]}

    issues = (
        tracker["issue"]
        .where("created IS NOT NULL")
        .withColumn("words", words())
        .collect()
    )
    training = [
        issue
        for issue in issues
        if issue.created < CUTOFF and issue.assignee is not None
    ]
    expected = []
    for issue in (issue for issue in issues if issue.created >= CUTOFF):
        candidates = []
        for feature in get_features(issue):
            users = [
                other.assignee for other in training if feature in get_features(other)
            ]
            candidates += [
                (-users.count(user) / (len(users) + SMOOTHING), user) for user in users
            ]
        expected.append(
            (issue.id, list(dict.fromkeys(user for _, user in sorted(candidates)))[:3])
        )
    assert (
        to_sorted_tuples(assignee_suggestion(spark, tracker).drop("actual_assignee"))
        == expected
    )


@pytest.mark.parametrize(
    ("predict", "answer"),
    [
        (issue_type_prediction, "issuetype"),
        (resolution_time_prediction, "resolutiondate"),
        (assignee_suggestion, "assignee"),
    ],
)
def test_predicts_all_holdout_issues_without_label_leakage(
    spark, tracker, messy, predict, answer
):
    result_df = predict(spark, tracker)
    predictions_df = result_df.select("id", result_df.columns[-1])
    holdout_ids = query_first_column(
        f"SELECT id FROM issue WHERE created >= '{CUTOFF}' ORDER BY id", messy
    )
    assert [row[0] for row in to_sorted_tuples(predictions_df.dropna())] == holdout_ids

    masked_label = expr(f"if(created < TIMESTAMP_NTZ '{CUTOFF}', {answer}, NULL)")
    masked_tracker = tracker.replace(
        issue=tracker["issue"].withColumn(answer, masked_label)
    )
    assert_same_rows(
        predict(spark, masked_tracker).select(predictions_df.columns), predictions_df
    )


def test_models_train_on_single_example(spark, tmp_path):
    timestamps = {
        "created": datetime(2023, 1, 1),
        "resolutiondate": datetime(2023, 1, 2),
    }
    example = {"id": 1, "issuetype": "1", "assignee": "ann", **timestamps}
    folder = write_tables(
        tmp_path,
        issue=[example, {"id": 2, "project": 5, "created": CUTOFF}],
        issue_constant=[{"kind": "issuetype", "id": "1"}],
    )
    assert to_sorted_tuples(issue_type_prediction(spark, folder)) == [(2, None, "1")]
    assert to_sorted_tuples(resolution_time_prediction(spark, folder)) == [
        (2, None, pytest.approx(24))
    ]
    assert to_sorted_tuples(assignee_suggestion(spark, folder)) == [(2, None, ["ann"])]


def test_issue_type_model_raises_on_empty_training_set(spark, messy):
    with pytest.raises(EmptyTrainingSetError):
        issue_type_prediction(spark, messy, cutoff=datetime(1900, 1, 1))


def test_resolution_time_model_uses_default_on_empty_training_set(spark, messy, caplog):
    predictions_df = resolution_time_prediction(
        spark, messy, cutoff=datetime(1900, 1, 1)
    )
    assert to_sorted_tuples(predictions_df.select("predicted_hours").distinct()) == [
        (DEFAULT_HOURS,)
    ]
    assert "no issue was resolved" in caplog.text


def test_learns_distinct_factor_per_project_at_high_cardinality(spark):
    issues_df = spark.range(50_000).selectExpr(
        "id % 5000 AS project",
        "'1' AS issuetype",
        "'1' AS priority",
        "id % 5000 AS actual_hours",
    )
    predictions = to_sorted_tuples(
        predict_resolution_hours(
            issues_df.distinct(), train_resolution_time_model(issues_df)
        )
    )
    assert (numpy.diff([row[-1] for row in predictions]) > 0).all()
