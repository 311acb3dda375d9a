"""Top-N selection and exact percentiles that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from ticketmill.operators.ordered import group_size, row_index, apply_window_scans
from ticketmill.operators.skew import HotKeys


def select_top_n(
    df: DataFrame, sort_columns: Sequence[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``sort_columns`` ascending, with a 1-based ``rank_column``.

    Each task computes its local top N, and only those rows are merged.
    """
    keyed_df = df.select(struct(*sort_columns).alias("order"), struct("*").alias("row"))
    top_n_df = (
        keyed_df.orderBy("order")
        .limit(limit)
        .agg(sort_array(collect_list(struct("*"))))
    )
    ranked_df = top_n_df.toDF("ranking").selectExpr(
        "posexplode(ranking.row) AS (place, row)"
    )
    return ranked_df.selectExpr(f"place + 1 AS {rank_column}", "row.*")


def select_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank_column``.

    Spark applies a limit on ``row_number`` in every task before the shuffle (up to its
    ``windowGroupLimitThreshold`` of 1000), so a group's size doesn't matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit:d}")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``extra_aggs`` and interpolated ``percentiles`` (name to fraction) for each group.

    Spark's ``percentile`` holds all values of a group in one task's memory. This function ranks
    the values instead, slicing large groups, and interpolates between the two nearest ranks.
    Keys and values must not be null.
    """
    ranked_df = apply_window_scans(
        df, keys, [value_column], {"_rank": row_index(), "_size": group_size()}, hot
    )

    def build_percentile_expr(name: str, fraction: float) -> Column:
        position = f"({fraction!r}D * (_size - 1))"
        lower = f"max({value_column}) FILTER (WHERE _rank = floor({position}))"
        upper = f"max({value_column}) FILTER (WHERE _rank = ceil({position}))"
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) AS {name}"
        )

    return ranked_df.groupBy(*keys).agg(
        *extra_aggs, *[build_percentile_expr(*item) for item in percentiles.items()]
    )
