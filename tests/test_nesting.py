import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.expectations import assert_same_rows, to_sorted_tuples
from ticketmill.operators.nesting import (
    nest,
    nest_in_pages,
    with_list_index,
    collect_sorted_slices,
)
from ticketmill.operators.skew import HotKeys
from ticketmill.operators.unnesting import unnest
from ticketmill.plans.documents import build_history_tables
from ticketmill.plans.export import build_nested_export
from ticketmill.plans.tables import build_all_project_tables
from ticketmill.storage import materialize


@pytest.fixture(scope="module")
def parents(spark):
    return spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, "three")], "id INT, name STRING"
    )


@pytest.fixture(scope="module")
def tags(spark):
    rows = [(1, "z"), (1, None), (1, "a"), (1, "a"), (3, None), (9, "orphan")]
    return spark.createDataFrame(rows, "id INT, value STRING")


@pytest.fixture(scope="module")
def documents(spark):
    schema = "id INT, meta STRUCT<size INT>, a ARRAY<STRUCT<id INT, b ARRAY<STRUCT<c ARRAY<INT>>>>>"
    nested_array = [(7, None), (8, [([1, None],), (None,)])]
    return spark.createDataFrame(
        [(1, (5,), nested_array), (2, None, []), (3, None, None)], schema
    )


def test_arrays_preserve_nulls_and_duplicates_and_are_null_when_empty(parents, tags):
    nested_df = nest(parents, "id", {"tags": tags})
    assert to_sorted_tuples(nested_df.drop("name")) == [
        (1, [None, "a", "a", "z"]),
        (2, None),
        (3, [None]),
    ]


@pytest.mark.parametrize("hot", [(), (1,)])
def test_nest_orders_elements_by_list_index(spark, parents, hot):
    tags_df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 0)], "id INT, value STRING, list_idx INT"
    )
    nested_df = nest(parents, "id", {"tags": tags_df}, {"tags": HotKeys.of(*hot)})
    assert to_sorted_tuples(nested_df)[0] == (1, "one", ["b", "a"])


def test_hot_key_sort_is_distributed_across_tasks(spark, as_if_huge, configured):
    children_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "nullif(pmod(hash(id), 3000), 7) AS value"
    )
    hot_key_df = children_df.filter("id = 0")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        nested_df = nest(spark.range(30_000), "id", {"values": children_df})
        assert (
            "rangepartitioning"
            in nested_df._jdf.queryExecution().executedPlan().toString()
        )
        assert to_sorted_tuples(nested_df)[0] == (
            0,
            [value for _, value in to_sorted_tuples(hot_key_df)],
        )
        slices_df = collect_sorted_slices(hot_key_df, "id", "slice").withColumn(
            "task", spark_partition_id()
        )
        sizes = slices_df.groupBy("task").agg(F.sum(F.size("slice.elements"))).collect()
    assert len(sizes) > 5 and max(size for _, size in sizes) < 10_000 / 3


def test_nest_ignores_hot_key_without_parent(parents, tags):
    nested_df = nest(
        parents.filter("id > 1"), "id", {"tags": tags}, {"tags": HotKeys.of(1, 3)}
    )
    assert to_sorted_tuples(nested_df) == [(2, "two", None), (3, "three", [None])]


def test_pages_split_on_byte_threshold(spark, parents):
    texts = [letter * size for letter, size in zip("abcdef", (600, 600, 5000, 1, 1, 1))]
    tags_df = spark.createDataFrame(
        [(1, text) for text in texts], "id INT, value STRING"
    )
    indexed_df = with_list_index(tags_df, "id")
    pages_df = nest_in_pages(
        parents, "id", {"tags": indexed_df}, page_size=5, page_bytes=1000
    )
    actual = to_sorted_tuples(pages_df.filter("id = 1").select("list_offset", "tags"))
    assert actual == [(0, texts[:2]), (2, texts[2:3]), (3, texts[3:5]), (5, texts[5:])]
    assert_same_rows(unnest(pages_df, "t")["t__tags"], indexed_df)


def test_long_arrays_span_pages_and_round_trip_through_unnest(parents, tags):
    indexed_df = with_list_index(tags, "id", parents=parents.select("id"))
    pages_df = nest_in_pages(parents, "id", {"tags": indexed_df}, page_size=3)
    assert to_sorted_tuples(pages_df) == [
        (1, 0, "one", [None, "a", "a"]),
        (1, 3, None, ["z"]),
        (2, 0, "two", None),
        (3, 0, "three", [None]),
    ]
    tables = unnest(pages_df, "t")
    assert_same_rows(tables["t"], parents)
    assert_same_rows(tables["t__tags"], indexed_df)


def test_unnest_defaults_to_two_levels(documents):
    tables = unnest(documents, "t")
    assert {name: df.columns for name, df in tables.items()} == {
        "t": ["id", "meta__size"],
        "t__a": ["id", "list_idx", "a__id"],
        "t__a__b": ["id", "a_idx", "list_idx", "c"],
    }
    assert to_sorted_tuples(tables["t"]) == [(1, 5), (2, None), (3, None)]
    assert to_sorted_tuples(tables["t__a"]) == [(1, 0, 7), (1, 1, 8)]
    assert to_sorted_tuples(tables["t__a__b"]) == [
        (1, 1, 0, "[1,null]"),
        (1, 1, 1, None),
    ]


def test_max_nesting_is_configurable(documents):
    assert list(unnest(documents, "t", max_nesting=0)) == ["t"]
    deepest_df = unnest(documents, "t", max_nesting=3)["t__a__b__c"]
    assert to_sorted_tuples(deepest_df) == [(1, 1, 0, 0, 1), (1, 1, 0, 1, None)]
    with pytest.raises(ValueError, match="negative"):
        unnest(documents, "t", max_nesting=-1)


def test_unnest_requires_key_for_child_rows(documents):
    with pytest.raises(ValueError, match="need a key"):
        unnest(documents.drop("id"), "t")


def test_flat_export_matches_unnested_export(tracker):
    unnested_tables = unnest(materialize(build_nested_export(tracker)), "issues")
    flat_tables = build_all_project_tables(tracker)
    assert list(unnested_tables) == list(flat_tables)
    for name, df in flat_tables.items():
        assert_same_rows(unnested_tables[name], df)


def test_history_tables_contain_all_issues_and_change_groups(tracker):
    tables = build_history_tables(tracker)
    ids_df = tracker["issue"].select("id")
    changes_df = (
        tracker["changegroup"]
        .selectExpr("issueid AS id", "id AS group_id")
        .join(ids_df, "id")
    )
    assert_same_rows(tables["history"].select("id"), ids_df)
    assert_same_rows(tables["history__changes"].select("id", "group_id"), changes_df)
