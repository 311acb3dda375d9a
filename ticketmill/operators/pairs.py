"""Compute exact item co-occurrence counts without enumerating every pair in a very large basket.

Only pairs that share at least two baskets are needed, and such a pair always occurs outside the
largest of them. Each item is therefore excluded from pair generation in the largest of its large
baskets, called its *home* basket. Candidate pairs from other baskets are then checked against both
items' home baskets. As a result, a basket with a third of all rows generates no pairs, and the next
large basket only generates pairs of items that also appear in a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize, materialize_and_count

# Approximate maximum number of items collected into one row. Baskets with more count as large.
TILE_SIZE = 64


def find_frequent_pairs(
    basket_items_df: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` sharing at least 2 baskets, with the count in ``baskets``.

    The input must have distinct, non-null (``basket``, ``item``) rows and is read several times.
    """
    large_baskets_df, large_basket_count = materialize_and_count(
        _compute_basket_sizes(basket_items_df).filter(f"size > {tile_size}")
    )
    if not large_basket_count:
        return _count_pairs(
            _generate_pairs_within_tiles(_collect_tiles(basket_items_df, "basket"))
        ).filter("baskets >= 2")

    hot_keys = HotKeys.probe(basket_items_df, "basket")
    small_basket_items_df = join_with_skew_handling(
        basket_items_df, large_baskets_df, "basket", "left_anti", hot_keys
    )
    large_basket_items_df = materialize(
        join_with_skew_handling(
            basket_items_df, large_baskets_df, "basket", "inner", hot_keys
        )
    )
    home_baskets_df = materialize(
        large_basket_items_df.groupBy("item").agg(
            *aliased_columns(home="max(struct(size, basket)).basket")
        )
    )
    non_home_items_df = materialize(
        join_with_skew_handling(large_basket_items_df, home_baskets_df, "item", "inner")
        .filter("basket <> home")
        .select("basket", "item")
    )
    candidate_pairs_df = _generate_pairs_within_tiles(
        _collect_tiles(small_basket_items_df, "basket")
    ).union(_generate_tiled_pairs(non_home_items_df, tile_size))
    return _add_home_basket_counts(
        materialize(_count_pairs(candidate_pairs_df)),
        home_baskets_df,
        large_basket_items_df,
    ).filter("baskets >= 2")


def _add_home_basket_counts(
    pairs_df: DataFrame, home_baskets_df: DataFrame, large_basket_items_df: DataFrame
) -> DataFrame:
    """Add each item's home basket to the pair's count if it also contains the other item."""
    joined_df = pairs_df
    for side, other_side in ("ab", "ba"):
        item_column = f"item_{side}"
        home_column = f"home_{side}"
        joined_df = join_with_skew_handling(
            joined_df,
            home_baskets_df.toDF(item_column, home_column),
            item_column,
            "left",
            HotKeys.probe(pairs_df, item_column),
        )
        membership_df = large_basket_items_df.selectExpr(
            f"basket AS {home_column}",
            f"item AS item_{other_side}",
            f"basket AS met_{side}",
        )
        joined_df = joined_df.join(
            membership_df, [home_column, f"item_{other_side}"], "left"
        )
    shared_home_count = "size(array_compact(array_distinct(array(met_a, met_b))))"
    return joined_df.selectExpr(
        "item_a", "item_b", f"baskets + {shared_home_count} AS baskets"
    )


def _generate_tiled_pairs(basket_items_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs from baskets of any size, using a separate join key per pair of tiles."""
    tiled_items_df = (
        join_with_skew_handling(
            basket_items_df, _compute_basket_sizes(basket_items_df), "basket", "inner"
        )
        .withColumn("tiles", expr(f"ceil(size / {tile_size})"))
        .withColumn("tile", expr("pmod(xxhash64(item), tiles)"))
    )
    tiles_df = _collect_tiles(tiled_items_df, "basket", "tile", "tiles")
    left_tiles_df = tiles_df.filter("tile < tiles - 1").selectExpr(
        "basket",
        "tile AS low",
        "explode(sequence(tile + 1, tiles - 1)) AS high",
        "items",
    )
    right_tiles_df = tiles_df.filter("tile > 0").selectExpr(
        "basket",
        "explode(sequence(0, tile - 1)) AS low",
        "tile AS high",
        "items AS others",
    )
    cross_tile_pairs_df = (
        left_tiles_df.join(right_tiles_df.hint("merge"), ["basket", "low", "high"])
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
    return _generate_pairs_within_tiles(tiles_df).union(cross_tile_pairs_df)


def _generate_pairs_within_tiles(tiles_df: DataFrame) -> DataFrame:
    exploded_df = tiles_df.selectExpr("posexplode(items) AS (place, item_a)", "items")
    return exploded_df.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _collect_tiles(basket_items_df: DataFrame, *keys: str) -> DataFrame:
    return basket_items_df.groupBy(*keys).agg(
        *aliased_columns(items="sort_array(collect_list(item))")
    )


def _compute_basket_sizes(basket_items_df: DataFrame) -> DataFrame:
    return basket_items_df.groupBy("basket").agg(*aliased_columns(size="count(*)"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(
        *aliased_columns(baskets="count(*)")
    )
