"""Skew-aware window functions that avoid sorting a very large group in a single task.

A window sends each group to one task. That works for most groups, but a hot key's rows are split
into consecutive slices. Each slice is windowed independently and adjusted with a carry value from
the other slices, such as the number of preceding rows or the previous slice's last value.

Rows ordered by a timestamp are sliced by day, and rows ordered by a double into logarithmic buckets
of about 1%. The slice id then depends only on the row, so hot and non-hot rows share one pass and
the slice summaries read only the columns they need. For other sort types, or if a slice is
oversized, the hot rows are range-partitioned instead, which always works but materializes them once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    first,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ticketmill import settings
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize, materialize_and_count

SLICE = "_slice"
SLICES_PER_PARTITION = 3

# Monotonically non-decreasing slice id expressions, keyed by the type of the first sort column.
SLICE_EXPRS_BY_TYPE = {
    "timestamp_ntz": "unix_date(date({x}))",
    "double": "int(greatest(-1e6, least(1e6, 100 * sign({x}) * log1p(abs({x})))))",
}
NULL_SLICE = -(1 << 31)

# A slice is oversized if it exceeds both the hot key threshold and this fraction of its group.
MAX_SLICE_SHARE = 0.005


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps so that it can be computed across slices."""

    # Maps the sort key to a per-slice aggregate with everything the other slices need.
    summary: Callable[[Column], Column]
    # Maps the summaries and a window over the slices to each slice's carry value.
    handover: Callable[[Column, WindowSpec], Column]
    # Maps the carry value (null for an unsliced group) and a window over the rows to the result.
    value: Callable[[Column, WindowSpec], Column]


def row_index() -> WindowScan:
    """Return a scan for the zero-based index of each row in its group."""
    return WindowScan(
        summary=lambda _: count("*"),
        handover=lambda row_count, slice_window: F.sum(row_count).over(
            _running_frame(slice_window, -1)
        ),
        value=lambda carry, window: zeroifnull(carry) + row_number().over(window) - 1,
    )


def exclusive_running_sum(column: str) -> WindowScan:
    """Return a scan for the sum of ``column`` over a group's preceding rows; 0 on the first row."""
    return WindowScan(
        summary=lambda _: F.sum(column),
        handover=lambda total, slice_window: F.sum(total).over(
            _running_frame(slice_window, -1)
        ),
        value=lambda carry, window: (
            zeroifnull(carry)
            + zeroifnull(F.sum(column).over(_running_frame(window, -1)))
        ),
    )


def group_size() -> WindowScan:
    """Return a scan for the row count of the whole group."""
    return WindowScan(
        summary=lambda _: count("*"),
        handover=lambda row_count, slice_window: F.sum(row_count).over(
            _unbounded_frame(slice_window)
        ),
        value=lambda carry, window: coalesce(
            carry, count("*").over(_unbounded_frame(window))
        ),
    )


def lag_value(column: str) -> WindowScan:
    """Return a scan for the previous row's ``column``; null on the first row."""
    return _build_offset_scan(column, "lag", max_by)


def lead_value(column: str) -> WindowScan:
    """Return a scan for the next row's ``column``; null on the last row."""
    return _build_offset_scan(column, "lead", min_by)


def latest(column: str) -> WindowScan:
    """Return a forward-fill scan: the last non-null ``column`` up to and including each row."""
    return WindowScan(
        summary=lambda sort_key: max_by(
            column, when(col(column).isNotNull(), sort_key)
        ),
        handover=lambda last_value, slice_window: last(last_value, True).over(
            _running_frame(slice_window, -1)
        ),
        value=lambda carry, window: coalesce(
            last(column, True).over(_running_frame(window)), carry
        ),
    )


def first_non_null(column: str) -> WindowScan:
    """Return a scan for the group's first non-null ``column``, even if it follows the current row."""
    return WindowScan(
        summary=lambda sort_key: min_by(
            column, when(col(column).isNotNull(), sort_key)
        ),
        handover=lambda first_value, slice_window: first(first_value, True).over(
            _unbounded_frame(slice_window)
        ),
        value=lambda carry, window: coalesce(
            carry, first(column, True).over(_unbounded_frame(window))
        ),
    )


def apply_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot_keys: HotKeys | None = None,
    *,
    parents: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``sort_columns`` ascending.

    Nulls sort first. Keys must not be null, and rows that tie on ``sort_columns`` must have equal
    values in the scanned columns. ``hot_keys`` holds values of the first key.

    Two optional steps can reuse the window's shuffle: an inner join with ``parents``, which has
    one row per value of the first key, and deduplication with ``distinct``.
    """
    key = keys[0]
    hot_keys = (hot_keys or HotKeys.probe(df, key)).without_null()
    slice_columns = [SLICE] if hot_keys.values else []
    if hot_keys.values:
        df, carries_df = _slice_hot_keys(
            df, keys, sort_columns, scans, hot_keys, distinct
        )
        if parents is not None:
            slices_df = broadcast_if_small(carries_df.select(key, SLICE).distinct())
            parents = parents.join(slices_df, key, "left").fillna({SLICE: 0})

    if parents is not None:
        df = df.join(parents, [key, *slice_columns])
    if distinct:
        df = df.repartition(key, *slice_columns).distinct()
    passthrough_columns = df.drop(SLICE).columns
    if hot_keys.values:
        df = df.join(broadcast_if_small(carries_df), [*keys, SLICE], "left")
    else:
        df = df.withColumns({f"_{name}": lit(None) for name in scans})
    window = Window.partitionBy(*keys, *slice_columns).orderBy(*sort_columns)
    scan_columns = [
        scan.value(col(f"_{name}"), window).alias(name) for name, scan in scans.items()
    ]
    return df.select(*passthrough_columns, *scan_columns)


def assign_range_slices(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``sort_columns`` into even slices, numbered ascending in ``SLICE``.

    The input partition id is the tiebreaker, so even a run of identical rows can be split.
    """
    slice_count = SLICES_PER_PARTITION * settings.shuffle_partitions(df.sparkSession)
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(slice_count, *sort_columns, "_origin")
        .select(*df.columns, spark_partition_id().alias(SLICE))
    )


def _slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot_keys: HotKeys,
    distinct: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``SLICE`` column (0 for non-hot keys) and the hot slices' carry values."""
    is_hot = hot_keys.contains(keys[0])
    if slice_template := SLICE_EXPRS_BY_TYPE.get(dict(df.dtypes)[sort_columns[0]]):
        slice_id = expr(
            f"if({sort_columns[0]} IS NULL, {NULL_SLICE}, {slice_template.format(x=sort_columns[0])})"
        )
        sliced_df = df.withColumn(SLICE, when(is_hot, slice_id).otherwise(0))
        hot_key_threshold = settings.get_hot_key_threshold(df.sparkSession)
        carries_df, oversized_count = materialize_and_count(
            _compute_slice_carries(
                sliced_df.filter(is_hot), keys, sort_columns, scans, distinct
            ),
            f"_slice_rows > greatest({hot_key_threshold}, {MAX_SLICE_SHARE} * _group_rows)",
        )
        if not oversized_count:
            return sliced_df, carries_df

    # Materialize the range slices because their boundaries are sampled, and both consumers must
    # see the same ones.
    hot_df = df.filter(is_hot).distinct() if distinct else df.filter(is_hot)
    range_sliced_df = materialize(assign_range_slices(hot_df, [*keys, *sort_columns]))
    non_hot_df = df.filter(~is_hot).withColumn(SLICE, lit(0))
    return non_hot_df.union(range_sliced_df), materialize(
        _compute_slice_carries(range_sliced_df, keys, sort_columns, scans)
    )


def _compute_slice_carries(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    scans: Mapping[str, WindowScan],
    distinct: bool = False,
) -> DataFrame:
    """Return one row per slice with a ``_<scan>`` carry per scan, plus slice and group row counts."""
    counted_df = (
        df.groupBy(df.columns).count() if distinct else df.selectExpr("*", "1 AS count")
    )
    summaries_df = counted_df.groupBy(*keys, SLICE).agg(
        F.sum("count").alias("_slice_rows"),
        *[
            scan.summary(struct(*sort_columns)).alias(name)
            for name, scan in scans.items()
        ],
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    return summaries_df.select(
        *keys,
        SLICE,
        "_slice_rows",
        F.sum("_slice_rows").over(_unbounded_frame(slice_window)).alias("_group_rows"),
        *[
            scan.handover(col(name), slice_window).alias(f"_{name}")
            for name, scan in scans.items()
        ],
    )


def _build_offset_scan(
    column: str, function_name: str, boundary_agg: Callable
) -> WindowScan:
    def get_offset_value(carry: Column, window: WindowSpec) -> Column:
        # F.lag and F.lead accept only a constant as their default.
        return call_function(function_name, col(column), lit(1), carry).over(window)

    return WindowScan(
        summary=lambda sort_key: boundary_agg(column, sort_key),
        handover=lambda boundary_value, slice_window: call_function(
            function_name, boundary_value
        ).over(slice_window),
        value=get_offset_value,
    )


def _running_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
