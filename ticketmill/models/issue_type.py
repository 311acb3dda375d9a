"""Predict an issue's type from its text with naive Bayes.

MLlib's implementation uses additive smoothing, which favours frequent types unless the training
set is large. This one shrinks each word's counts towards the overall type distribution instead
(Dirichlet smoothing). Training takes one aggregation and prediction takes one join.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    log,
    log1p,
    when,
)

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.models.holdout import (
    EmptyTrainingSetError,
    evaluate_predictions,
    split_train_test,
    words,
)
from ticketmill.operators.joins import join_dimension
from ticketmill.operators.sizes import repartition_if_small
from ticketmill.plans.lookups import get_constants
from ticketmill.sources.tracker import Source, open_tracker
from ticketmill.storage import materialize

# Number of feature hashing buckets, which bounds the model size regardless of data volume.
NUM_WORD_FEATURES = 1 << 17

# Feature index of the empty token, which every issue has. Its weight is the class prior.
BIAS_FEATURE = -1

# Smoothing strength: a word gets half weight when it occurs in this many issues.
SMOOTHING = 30


class IssueTypeModel(NamedTuple):
    # The configured types seen in training, most frequent first.
    types: list[str]
    # One row per ``feature`` with its ``weights`` for those types. Weights are integers scaled by
    # 1e6, so their sum doesn't depend on row order.
    features: DataFrame
    word_features: int


def train_issue_type_model(
    issues_df: DataFrame, word_features: int = NUM_WORD_FEATURES
) -> IssueTypeModel:
    """Train the model on issues labelled with ``actual_type``."""
    features_df = _extract_features(issues_df, word_features, "actual_type AS type")
    counts_df = materialize(features_df.groupBy("feature", "type").count())
    count_aggs = aliased_columns(
        issues=f"sum(count) FILTER (WHERE feature = {BIAS_FEATURE})", words="sum(count)"
    )
    type_stats = sorted(
        counts_df.groupBy("type").agg(*count_aggs).collect(),
        key=lambda row: (-row.issues, row.type),
    )
    if not type_stats:
        raise EmptyTrainingSetError("no issue before the cutoff has a known type")

    weights = []
    for stats in type_stats:
        count = F.sum(when(col("type") == stats.type, col("count")).otherwise(0))
        pseudocount = SMOOTHING * stats.words / sum(row.words for row in type_stats)
        log_prior = when(col("feature") == BIAS_FEATURE, log(count))
        weights.append(
            (1e6 * log_prior.otherwise(log1p(count / pseudocount))).cast("bigint")
        )
    weights_df = counts_df.groupBy("feature").agg(array(*weights).alias("weights"))
    return IssueTypeModel(
        [stats.type for stats in type_stats], weights_df, word_features
    )


def predict_issue_types(
    issues_df: DataFrame, model: IssueTypeModel, *passthrough_cols: str
) -> DataFrame:
    """Return ``id``, ``passthrough_cols`` and the highest-scoring ``predicted_type`` per issue."""
    scores = array(*[F.sum(col("weights")[index]) for index in range(len(model.types))])
    predicted_type = get(
        lit(model.types), array_position(scores, array_max(scores)) - 1
    )
    features_df = _extract_features(
        issues_df, model.word_features, "id", *passthrough_cols
    )
    return (
        join_dimension(features_df, model.features, "feature", "inner")
        .groupBy("id", *passthrough_cols)
        .agg(predicted_type.alias("predicted_type"))
    )


def issue_type_prediction(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = defaults.YEAR_START,
    word_features: int = NUM_WORD_FEATURES,
) -> DataFrame:
    """Return the predicted and, if known, actual type of each issue created since ``cutoff``.

    Logs the accuracy against a majority-class baseline. Words are hashed into ``word_features``
    buckets; more buckets mean fewer collisions but a larger model.
    """
    tracker = open_tracker(spark, source)
    types_df = get_constants(tracker, "issuetype").selectExpr(
        "id AS issuetype", "id AS actual_type"
    )
    train_df, test_df = split_train_test(
        join_dimension(tracker["issue"], types_df, "issuetype"), cutoff
    )
    model = train_issue_type_model(
        train_df.filter("actual_type IS NOT NULL"), word_features
    )
    actual_type = col("actual_type")
    return evaluate_predictions(
        predict_issue_types(test_df, model, "actual_type"),
        "Accuracy of the issue type",
        actual_type == col("predicted_type"),
        actual_type == model.types[0],
    )


def _extract_features(
    issues_df: DataFrame, word_features: int, *columns: str
) -> DataFrame:
    feature_expr = (
        f"if(word = '', {BIAS_FEATURE}, pmod(hash(word), {word_features:d})) AS feature"
    )
    return (
        repartition_if_small(issues_df, "id")
        .withColumn("word", explode(words()))
        .selectExpr(*columns, feature_expr)
    )
