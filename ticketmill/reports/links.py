"""Issue relationship reports: comment mentions, parent links and duplicate links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from ticketmill.functions.columns import aliased_columns
from ticketmill.functions.text import parse_canonical_id
from ticketmill.operators.frames import union_all
from ticketmill.operators.graphs import connected_components, find_roots
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.plans.lookups import get_field_values, with_issue, with_project_code
from ticketmill.sources.tracker import Source, Tracker, open_tracker
from ticketmill.storage import materialize

PARENT_FIELD = "Parent Link"
DUPLICATE_FIELD = "Duplicate Of"

# Matches a whole token of ASCII letters, digits, underscores and hyphens ending in "-<digits>".
ISSUE_KEY_PATTERN = r"(?<![\w-])[\w-]*-[0-9]++(?![\w-])"


def issue_key_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract links from comments that mention another issue's key, such as CORE-17.

    Matching is whole-word and case-sensitive. A key shared by two issues links to both.
    """
    tracker = open_tracker(spark, source)
    candidate_keys = regexp_extract_all("actionbody", lit(ISSUE_KEY_PATTERN), 0)
    metrics = {
        "mentions": "count(*)",
        "comments": "count(DISTINCT id)",
        "first_mentioned": "min(created)",
    }
    # Materialize so that hot key detection doesn't scan the comment bodies a second time.
    mentions = materialize(
        tracker["issue_action"]
        .filter("contains(actionbody, '-')")
        .select("id", "issueid", "created", explode(candidate_keys).alias("to_key"))
        .groupBy(col("issueid").alias("from_id"), "to_key")
        .agg(*aliased_columns(**metrics))
    )
    issue_keys = with_project_code(tracker["issue"], tracker).selectExpr(
        "concat(project_code, '-', issuenum) AS to_key", "id AS to_id"
    )
    links = join_with_skew_handling(mentions, issue_keys, "to_key", "inner").filter(
        "from_id <> to_id"
    )
    links = with_issue(
        links.withColumnRenamed("from_id", "id"), tracker, "issue_action"
    )
    return links.selectExpr("id AS from_id", "to_id", "to_key", *metrics)


def extract_field_links(tracker: Tracker, field: str) -> DataFrame:
    """Return an (``id``, ``target``) edge for each ``field`` value that is another issue's id."""
    links = (
        get_field_values(tracker, field)
        .select(
            col("issue").alias("id"),
            parse_canonical_id(col("stringvalue")).alias("target"),
        )
        .filter("id <> target")
    )
    targets = tracker["issue"].selectExpr("id AS target")
    issue_links = with_issue(links, tracker, "customfieldvalue")
    valid_links = join_with_skew_handling(
        issue_links, targets, "target", "left_semi", HotKeys.probe(links, "target")
    )
    return valid_links.select("id", "target")


def issue_hierarchy(
    spark: SparkSession, source: Source, field: str = PARENT_FIELD
) -> DataFrame:
    """Return each issue's root ancestor, depth and tree size.

    If an issue has multiple parents, the smallest id is used. An issue whose ancestry contains a
    cycle keeps its ``parent_id`` but has a null root, depth and tree size.
    """
    tracker = open_tracker(spark, source)
    parents = extract_field_links(tracker, field).groupBy("id").min("target")
    descendants = find_roots(parents.toDF("node", "parent"))
    tree_sizes = (
        descendants.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(*aliased_columns(size="count(*) + 1"))
    )
    with_sizes = join_with_skew_handling(
        descendants, tree_sizes, "root", "left", HotKeys.probe(descendants, "root")
    )
    nodes = union_all([with_sizes, tree_sizes.withColumnRenamed("root", "node")])
    return (
        tracker["issue"]
        .select("id")
        .join(nodes.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id",
            "parent AS parent_id",
            "if(parent IS NULL, id, root) AS root_id",
            "if(parent IS NULL, 0, int(depth)) AS depth",
            "if(parent IS NULL, coalesce(size, 1), size) AS tree_size",
        )
    )


def duplicate_issue_groups(
    spark: SparkSession, source: Source, field: str = DUPLICATE_FIELD
) -> DataFrame:
    """Group issues transitively linked as duplicates, with each group's size and total votes.

    ``group_id`` is the smallest issue id in the group. Issues with no duplicate link are excluded.
    """
    tracker = open_tracker(spark, source)
    non_roots = connected_components(extract_field_links(tracker, field)).toDF(
        "id", "group_id"
    )
    members = non_roots.union(non_roots.select("group_id", "group_id").distinct())
    group_stats = (
        members.join(tracker["issue"].select("id", "votes"), "id")
        .groupBy("group_id")
        .agg(
            *aliased_columns(
                group_size="count(*)", group_votes="coalesce(sum(votes), 0)"
            )
        )
    )
    result = join_with_skew_handling(
        members, group_stats, "group_id", "inner", HotKeys.probe(non_roots, "group_id")
    )
    return result.select("id", "group_id", "group_size", "group_votes")
