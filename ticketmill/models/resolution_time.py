"""Predict the hours to resolution from an issue's project, type and priority.

Each feature has a multiplicative effect, so the model is a ridge regression on log-transformed
hours. Issues with identical feature values are averaged first: the weighted averages give the
same fit, and the issues are scanned only once.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, percentile_approx, when

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.times import hours_between, timestamp_ntz_literal
from ticketmill.models.holdout import (
    EmptyTrainingSetError,
    evaluate_predictions,
    split_train_test,
)
from ticketmill.sources.tracker import Source, open_tracker
from ticketmill.storage import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["project", "issuetype", "priority"]

# Fallback prediction when no issue has been resolved yet.
DEFAULT_HOURS = 24.0

# Regularization strength: a value's coefficient is halved when it occurs in this many issues.
SMOOTHING = 5


def train_resolution_time_model(issues_df: DataFrame) -> PipelineModel:
    """Train the model on issues labelled with ``actual_hours``.

    Every observed value, including null, gets a coefficient. Unseen values are treated as average.
    """
    observation = Observation()
    grouped_df = materialize(
        issues_df.groupBy(*FEATURE_COLUMNS)
        .agg(*aliased_columns(label="avg(log1p(actual_hours))", issues="count(*)"))
        .observe(observation, *aliased_columns(issues="sum(issues)", cells="count(*)"))
        .select(_build_feature_array(), "label", "issues")
    )
    if not observation.get["issues"]:
        raise EmptyTrainingSetError("no issue was resolved before the cutoff")
    reg_param = SMOOTHING / observation.get["issues"]
    max_vocab_size = len(FEATURE_COLUMNS) * observation.get["cells"]
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=max_vocab_size
        ),
        LinearRegression(weightCol="issues", regParam=reg_param, standardization=False),
    ]
    return Pipeline(stages=stages).fit(grouped_df)


def predict_resolution_hours(issues_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted_hours`` column."""
    predicted_hours = expr("greatest(expm1(prediction), 0D) AS predicted_hours")
    return model.transform(issues_df.select("*", _build_feature_array())).select(
        *issues_df.columns, predicted_hours
    )


def resolution_time_prediction(
    spark: SparkSession, source: Source, cutoff: datetime = defaults.YEAR_START
) -> DataFrame:
    """Train on issues resolved before ``cutoff`` and predict the hours for those created since.

    Logs the mean absolute log error, with the training median as the baseline.
    Falls back to ``DEFAULT_HOURS`` for every issue if the training set is empty.
    """
    hours = hours_between(col("created"), col("resolutiondate"))
    issues_df = open_tracker(spark, source)["issue"]
    issues_df = issues_df.withColumn("actual_hours", when(hours >= 0, hours))
    train_df = issues_df.filter(
        (hours >= 0) & (col("resolutiondate") < timestamp_ntz_literal(cutoff))
    )
    _, test_df = split_train_test(issues_df, cutoff)
    try:
        predictions_df = predict_resolution_hours(
            test_df, train_resolution_time_model(train_df)
        )
    except EmptyTrainingSetError as error:
        log.warning("Predicting %s hours for every issue: %s", DEFAULT_HOURS, error)
        predictions_df = test_df.withColumn("predicted_hours", lit(DEFAULT_HOURS))
    median_hours = train_df.agg(percentile_approx("actual_hours", 0.5)).first()[0]

    def absolute_log_error(prediction: Column) -> Column:
        return F.abs(log1p(prediction) - log1p("actual_hours"))

    return evaluate_predictions(
        predictions_df.select("id", "actual_hours", "predicted_hours"),
        "Error of the resolution time",
        absolute_log_error(col("predicted_hours")),
        absolute_log_error(lit(median_hours)),
    )


def _build_feature_array() -> Column:
    features_sql = ", ".join(
        f"concat_ws('=', '{column}', {column})" for column in FEATURE_COLUMNS
    )
    return expr(f"array({features_sql}) AS traits")
