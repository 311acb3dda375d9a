"""Check that skew handling distributes hot keys across partitions without changing results."""

from datetime import datetime, timedelta
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, spark_partition_id

from tests.expectations import assert_same_rows, to_sorted_tuples
from ticketmill import settings
from ticketmill.operators import ordered
from ticketmill.operators.joins import KeySet, join_dimension, join_with_skew_handling
from ticketmill.operators.ranking import (
    exact_percentiles,
    select_top_n_per_group,
    select_top_n,
)
from ticketmill.operators.skew import HotKeys


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id div 9 END AS key"
    return spark.range(3000, numPartitions=4).selectExpr("id", key_expr)


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_probe_detects_hot_keys_including_null(skewed, as_if_huge):
    assert HotKeys.probe(skewed, "key").values == {0, None}


@pytest.mark.parametrize(("partitions", "hot"), [(8, 1), (1000, 1501)])
def test_partition_count_limits_hot_keys_when_many_keys_are_large(
    spark, as_if_huge, monkeypatch, partitions, hot
):
    monkeypatch.setattr(settings, "shuffle_partitions", lambda _: partitions)
    df = spark.range(60_000).selectExpr("if(id < 15000, -1, id % 1500) AS key")
    assert len(HotKeys.probe(df, "key").values) == hot


def test_small_inputs_are_not_probed(skewed, configured):
    with configured({settings.HOT_KEY_ROWS_CONF: "20"}):
        assert not HotKeys.probe(skewed, "key").values


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        join_with_skew_handling(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_keys_across_tasks(
    spark, skewed, as_if_huge, configured
):
    lookup_df = spark.range(400).toDF("key")
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_size(skewed.join(lookup_df, "key", "left")) > 1000
        assert (
            max_partition_size(join_with_skew_handling(skewed, lookup_df, "key")) < 600
        )


def test_oversized_dimension_is_not_broadcast(
    spark, skewed, as_if_huge, configured, capsys
):
    with configured({settings.DIMENSION_LIMIT_CONF: "1k"}):
        join_dimension(skewed, spark.range(400).toDF("key"), "key").explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("chosen", "is_small"),
    [
        ("id % 9000 = 7", True),
        ("abs(id) < 999 AND id % 3 = 0", True),
        ("id % 97 = 0", False),
    ],
)
def test_only_small_or_dense_key_sets_are_broadcast(
    spark, configured, capsys, chosen, is_small
):
    df = spark.range(-50_000, 50_000)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df = KeySet(df.filter(chosen)).keep(
            df.selectExpr("nullif(id, 1) AS key"), "key"
        )
        filtered_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_small
        assert_same_rows(filtered_df, df.filter(chosen).toDF("key"))


START = datetime(1969, 12, 20)
MEASURES = [None, -inf, *[(i - 50) ** 3 / 999 for i in range(197)], inf]

# Sort key test cases: the column type and 200 values in ascending order.
STEPS = {
    "numbers": ("INT", range(200)),
    "measures": ("DOUBLE", MEASURES),
    "days": (
        "TIMESTAMP_NTZ",
        [None, *[START + timedelta(hours=3 * n) for n in range(199)]],
    ),
    "one day": ("TIMESTAMP_NTZ", [START + timedelta(minutes=n) for n in range(200)]),
}


@pytest.mark.parametrize("steps", STEPS)
@pytest.mark.parametrize("hot", [(), (0, 1, 99)])
def test_window_scans_match_python_reference(spark, as_if_huge, hot, steps):
    rng = Random(2)
    sort_type, sort_values = STEPS[steps]
    rows = [
        (rng.choice([0, 0, 0, 1, 2, 3]), sort_value, rng.choice([None] * 9 + [i]))
        for i, sort_value in enumerate(sort_values)
    ]
    expected = []
    for key in range(4):
        group = [row for row in rows if row[0] == key]
        values = [value for *_, value in group]
        for index, row in enumerate(group):
            lag = [None, *values][index]
            lead = [*values, None][index + 1]
            last = next(
                (v for v in reversed(values[: index + 1]) if v is not None), None
            )
            first = next((v for v in values if v is not None), None)
            expected.append((*row, index, len(group), lag, lead, last, first))
    scans = {
        "place": ordered.row_index(),
        "size": ordered.group_size(),
        "before": ordered.lag_value("value"),
        "after": ordered.lead_value("value"),
        "last": ordered.latest("value"),
        "first": ordered.first_non_null("value"),
    }
    schema = f"key INT, step {sort_type}, value INT"
    df = spark.createDataFrame(rng.sample(rows, len(rows)), schema)
    result_df = ordered.apply_window_scans(
        df, ["key"], ["step"], scans, HotKeys.of(*hot)
    )
    assert to_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("hours_apart", [6, 0])
def test_hot_key_scan_is_distributed_across_tasks(
    spark, as_if_huge, configured, hours_apart
):
    time_expr = (
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, id * {hours_apart}) AS time"
    )
    df = spark.range(2000, numPartitions=20).selectExpr("0 AS key", time_expr)
    with configured({"spark.sql.adaptive.enabled": "false"}):
        result_df = ordered.apply_window_scans(
            df, ["key"], ["time"], {"place": ordered.row_index()}
        )
        assert max_partition_size(result_df.filter("place >= 0")) < 800
    assert to_sorted_tuples(result_df.select("place")) == [
        (index,) for index in range(2000)
    ]


def test_range_slices_are_balanced_and_ordered(skewed):
    slices_df = ordered.assign_range_slices(skewed.filter("key = 0"), ["key", "id"])
    slice_stats = to_sorted_tuples(
        slices_df.groupBy(ordered.SLICE).agg(F.min("id"), F.max("id"), count("*"))
    )
    assert max(size for *_, size in slice_stats) < 200
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )


@pytest.mark.parametrize("hot", [(), (0,)])
def test_exact_percentiles_match_spark_builtin(skewed, hot):
    df = skewed.filter("key IS NOT NULL").selectExpr(
        "key", "double(id * id % 97) AS value"
    )
    fractions = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    builtin_aggs = [
        percentile("value", fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    result_df = exact_percentiles(df, ["key"], "value", fractions, hot=HotKeys.of(*hot))
    assert_same_rows(result_df, df.groupBy("key").agg(*builtin_aggs))


def test_selects_top_n_overall_and_per_group(skewed):
    assert to_sorted_tuples(
        select_top_n(skewed.select("id"), [-col("id")], 2, "n")
    ) == [(1, 2999), (2, 2998)]
    top_n_df = select_top_n_per_group(
        skewed.filter("key <= 1"), ["key"], ["id"], 2, "n"
    )
    assert to_sorted_tuples(top_n_df) == [(0, 0, 1), (1, 0, 2), (10, 1, 1), (13, 1, 2)]
