"""Label co-occurrence report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.pairs import find_frequent_pairs
from ticketmill.plans.elements import labels
from ticketmill.plans.lookups import get_exportable_issues
from ticketmill.sources.tracker import Source, open_tracker
from ticketmill.storage import materialize


def label_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find label pairs that co-occur on at least two issues.

    These are candidates for merging or for becoming a component. ``lift`` is the ratio of observed
    co-occurrences to the number expected if the labels were independent.
    """
    tracker = open_tracker(spark, source)
    issue_ids = get_exportable_issues(tracker).select("id")
    hot_issues = tracker.hot_issues("issue_label")
    issue_labels = join_with_skew_handling(
        labels(tracker).dropna(), issue_ids, "id", "left_semi", hot_issues
    )
    basket_items = materialize(issue_labels.distinct().toDF("basket", "item"))

    pairs = find_frequent_pairs(basket_items).toDF("label_a", "label_b", "issues_both")
    label_counts = basket_items.groupBy("item").count()
    hot_labels = tracker.hot("issue_label", "labeltext")
    for side in "ab":
        join_key = f"label_{side}"
        pairs = join_with_skew_handling(
            pairs,
            label_counts.toDF(join_key, f"issues_{side}"),
            join_key,
            "inner",
            hot_labels,
        )
    labelled_issue_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        expr("double(issues_both)")
        * labelled_issue_count
        / expr("double(issues_a) * issues_b")
    )
    return pairs.select(
        "label_a", "label_b", "issues_both", "issues_a", "issues_b", lift.alias("lift")
    )
