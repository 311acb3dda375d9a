"""Test root finding, connected components and frequent pairs against brute-force results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.expectations import to_sorted_tuples
from ticketmill.operators.graphs import connected_components, find_roots
from ticketmill.operators.pairs import find_frequent_pairs


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = Random(3)
    parents = dict(pairwise(rng.sample(range(150), 150)))
    parents |= {200: 201, 201: 200, 210: 211, 211: 212, 212: 210}
    parents |= {
        node: rng.choice([0, 200, 210, 999, node + 1]) for node in range(300, 340)
    }

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = spark.createDataFrame(
        list(parents.items()), "node BIGINT, parent BIGINT"
    )
    assert to_sorted_tuples(find_roots(edges_df)) == [
        (n, parents[n], *find_root_and_depth(n)) for n in sorted(parents)
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(4)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(199, leaf) for leaf in range(100, 160)]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    result_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert to_sorted_tuples(result_df) == expected


def test_empty_graph_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], "node BIGINT, parent BIGINT")
    assert (
        to_sorted_tuples(find_roots(empty_df))
        == to_sorted_tuples(connected_components(empty_df))
        == []
    )


@pytest.mark.parametrize("tile_size", [4, 100])
def test_pair_counts_are_exact_for_any_tile_size(spark, tile_size):
    rng = Random(5)
    baskets = [
        rng.sample(range(40), size) for size in [38, 25, 25, 9, 5, 4, 3, 3, 2, 2, 1]
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    result_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket INT, item INT"), tile_size
    )
    assert to_sorted_tuples(result_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n > 1
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    items_df = large_basket_df.union(
        spark.createDataFrame([(1, 5), (1, 6), (1, -1)], large_basket_df.schema)
    )
    assert to_sorted_tuples(find_frequent_pairs(items_df)) == [(5, 6, 2)]
