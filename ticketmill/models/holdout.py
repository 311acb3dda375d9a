"""Shared helpers for models that train on issues before a cutoff and are evaluated on the rest."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_distinct, avg, col, concat_ws, lit, lower, split

from ticketmill.functions.times import timestamp_ntz_literal
from ticketmill.storage import materialize

log = logging.getLogger(__name__)


class EmptyTrainingSetError(ValueError):
    """Raised when no issue before the cutoff has a label to train on."""


def split_train_test(
    issues_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split issues into those created before and since ``cutoff``, dropping null ``created``."""
    is_before_cutoff = col("created") < timestamp_ntz_literal(cutoff)
    return issues_df.filter(is_before_cutoff), issues_df.filter(~is_before_cutoff)


def words() -> Column:
    """Tokenize an issue's full summary and description into distinct lowercase words.

    The result always includes the empty token, even for an issue without text.
    """
    text = lower(concat_ws(" ", lit(""), "summary", "description"))
    return array_distinct(split(text, r"[^a-z\p{L}\p{M}\p{N}]+"))


def evaluate_predictions(
    predictions_df: DataFrame,
    metric_name: str,
    model_score: Column,
    baseline_score: Column,
) -> DataFrame:
    """Materialize ``predictions_df`` and log mean model and baseline scores from the same job."""
    observation = Observation()
    mean_scores = avg(model_score.cast("double")).alias("model"), avg(
        baseline_score.cast("double")
    ).alias("base")
    materialized_df = materialize(predictions_df.observe(observation, *mean_scores))
    log.info(
        "%s: %s, baseline %s",
        metric_name,
        observation.get["model"],
        observation.get["base"],
    )
    return materialized_df
