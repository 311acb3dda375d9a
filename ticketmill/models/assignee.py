"""Suggest assignees with association rules, e.g. "in this project, 'invoice' issues go to Kim".

A rule's antecedent is a single feature, stored in the ``clue`` column. Its confidence is the
fraction of past issues with that feature that were assigned to the user. Users are ranked by their
highest-confidence rule, so a user outside a feature's top three cannot reach the overall top three
through that feature. The model therefore needs only three rules per feature for an exact ranking.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, concat_ws, desc, explode, expr, lit

from ticketmill import defaults
from ticketmill.functions.columns import aliased_columns
from ticketmill.models.holdout import evaluate_predictions, split_train_test, words
from ticketmill.operators.joins import join_dimension, join_with_skew_handling
from ticketmill.operators.ranking import select_top_n_per_group
from ticketmill.operators.sizes import repartition_if_small
from ticketmill.operators.skew import HotKeys
from ticketmill.sources.tracker import Source, open_tracker
from ticketmill.storage import materialize

NUM_SUGGESTIONS = 3

# These columns and every word are project-scoped features. The empty word represents the project.
FEATURE_COLUMNS = ["reporter", "issuetype"]

# The only cross-project feature: a fallback so that issues in new projects still get suggestions.
WILDCARD_FEATURE = "*"

# Additive smoothing: rule confidence is halved for a feature that occurs in this many issues.
SMOOTHING = 5


def train_assignee_model(issues: DataFrame, top_n: int = NUM_SUGGESTIONS) -> DataFrame:
    """Return the ``top_n`` best ``rules`` per feature, trained on issues with an assignee."""
    return _select_top_rules(_extract_features(issues, "assignee"), "clue", top_n)


def suggest_assignees(
    issues: DataFrame,
    model: DataFrame,
    *passthrough_columns: str,
    top_n: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return each issue's ``id``, ``passthrough_columns`` and ``suggestions``, best first."""
    hot_keys = HotKeys.probe_together(issues, ["clue"], through=_extract_features)[
        "clue"
    ]
    # Spark estimates one feature row per issue, so without the hint it might broadcast the features.
    matches = join_with_skew_handling(
        _extract_features(issues, "id").hint("merge"),
        model,
        "clue",
        "inner",
        hot_keys,
        "id",
    )
    ranked_expr = "array_distinct(sort_array(flatten(collect_list(rules))).assignee)"
    suggestions = matches.groupBy("id").agg(
        *aliased_columns(suggestions=f"slice({ranked_expr}, 1, {top_n:d})")
    )
    return issues.join(suggestions, "id", "left").selectExpr(
        "id", *passthrough_columns, "coalesce(suggestions, array()) AS suggestions"
    )


def assignee_suggestion(
    spark: SparkSession, source: Source, cutoff: datetime = defaults.YEAR_START
) -> DataFrame:
    """Return the actual assignee and three suggestions for each issue created since ``cutoff``.

    Logs the hit rate against a baseline of each project's three most frequent assignees.
    """
    train_issues, test_issues = split_train_test(
        open_tracker(spark, source)["issue"], cutoff
    )
    assigned_issues = train_issues.filter("assignee IS NOT NULL")
    predictions = suggest_assignees(
        test_issues, train_assignee_model(assigned_issues), "project", "assignee"
    )
    baseline_rules = _select_top_rules(assigned_issues, "project", NUM_SUGGESTIONS)

    def is_hit(candidates_column: str) -> Column:
        return expr(f"array_contains(coalesce({candidates_column}, array()), assignee)")

    return evaluate_predictions(
        join_dimension(predictions, baseline_rules, "project"),
        "Hit rate of the assignees",
        is_hit("suggestions"),
        is_hit("rules.assignee"),
    ).selectExpr("id", "assignee AS actual_assignee", "suggestions")


def _select_top_rules(
    assignments: DataFrame, feature_column: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-confidence rules for each value of ``feature_column``.

    The ``doubt`` field holds the negated confidence, so that the best rule sorts first.
    """
    counts = assignments.groupBy(feature_column, "assignee").count()
    totals = counts.groupBy(feature_column).agg(*aliased_columns(total="sum(count)"))
    top_assignees = select_top_n_per_group(
        counts, [feature_column], [desc("count"), "assignee"], top_n, "place"
    )
    rule_expr = f"struct(-count / (total + {SMOOTHING}) AS doubt, assignee)"
    rules = (
        top_assignees.join(totals, feature_column)
        .groupBy(feature_column)
        .agg(*aliased_columns(rules=f"collect_list({rule_expr})"))
    )
    return materialize(rules)


def _extract_features(issues: DataFrame, *columns: str) -> DataFrame:
    """Return one row per issue and feature, hashed into ``clue`` to reduce shuffle size."""
    column_terms = [
        concat_ws("=", lit(f"@{column}"), column) for column in FEATURE_COLUMNS
    ]
    terms = explode(concat(array(lit(WILDCARD_FEATURE), *column_terms), words()))
    feature_expr = (
        f"if(term = '{WILDCARD_FEATURE}', 0, xxhash64(project, term)) AS clue"
    )
    return (
        repartition_if_small(issues, "id")
        .withColumn("term", terms)
        .selectExpr(*columns, feature_expr)
    )
