"""Collect child rows into sorted arrays, or assign each row its index in such an array.

A child DataFrame has a key column plus the element's fields. A single field named ``value``
produces an array of scalars; anything else produces an array of structs. Elements are sorted
ascending by each field, nulls first, so the result never depends on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    floor,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ticketmill.operators.frames import union_all
from ticketmill.operators.ordered import (
    SLICE,
    row_index,
    apply_window_scans,
    assign_range_slices,
)
from ticketmill.operators.sizes import estimate_row_bytes
from ticketmill.operators.skew import HotKeys
from ticketmill.parallel import run_concurrently

LIST_INDEX = "list_idx"
LIST_OFFSET = "list_offset"
SCALAR_VALUE_COLUMN = "value"

PAGE_BYTES = 1 << 20


def nest(
    parent_df: DataFrame,
    key: str,
    child_dfs: Mapping[str, DataFrame],
    hot_keys_by_child: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Add one array column per child DataFrame; null, not empty, for parents without children.

    Duplicates and nulls are preserved. Children with a ``list_idx`` column are ordered by it.

    Parents and children are combined in one aggregation instead of joins, so each task sorts once
    regardless of the number of arrays. A hot key's children are presorted in slices across many
    tasks, so its final task only concatenates them. Hot keys without a parent are not shuffled.
    """

    def build_child_aggregation(name: str) -> tuple[list[DataFrame], Column]:
        child_df = child_dfs[name]
        sort_columns = _get_element_sort_columns(child_dfs[name], key)
        # collect_list skips nulls, so wrap even a single field in a struct.
        element = struct(*sort_columns).alias(name)
        sorted_structs = sort_array(collect_list(name))
        hot_keys = (
            hot_keys_by_child[name]
            if hot_keys_by_child
            else HotKeys.probe(child_df, key)
        )
        input_dfs = [child_df.filter(~hot_keys.contains(key)).select(key, element)]
        row_count = count(name)
        matched_hot_keys = hot_keys.among(parent_df, key)
        if matched_hot_keys.values:
            input_dfs.append(
                collect_sorted_slices(
                    child_df.filter(matched_hot_keys.contains(key)), key, f"_{name}"
                )
            )
            slices = sort_array(collect_list(f"_{name}"))
            sorted_structs = concat(sorted_structs, flatten(slices["elements"]))
            row_count += count(f"_{name}")
        return input_dfs, when(
            row_count > 0, _to_element_array(sorted_structs, sort_columns)
        ).alias(name)

    aggregations = run_concurrently(
        parent_df.sparkSession, build_child_aggregation, child_dfs
    ).values()
    parent_structs_df = parent_df.select(key, struct("*").alias("_parent"))
    return (
        union_all(
            [
                parent_structs_df,
                *[df for input_dfs, _ in aggregations for df in input_dfs],
            ]
        )
        .groupBy(key)
        .agg(
            collect_list("_parent").alias("_parents"),
            *[array_column for _, array_column in aggregations],
        )
        .select(inline("_parents"), *child_dfs)
    )


def collect_sorted_slices(
    child_df: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Return one row per key and slice, with a struct of the slice id and its sorted ``elements``."""
    sort_columns = _get_element_sort_columns(child_df, key)
    elements = sort_array(collect_list(struct(*sort_columns))).alias("elements")
    return (
        assign_range_slices(child_df, [key, *sort_columns])
        .groupBy(key, SLICE)
        .agg(struct(SLICE, elements).alias(output_column))
        .drop(SLICE)
    )


def with_list_index(
    child_df: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Add each child's array index without collecting the array.

    If ``parents`` is given, it is inner-joined to drop unmatched children and add its columns.
    """
    fields = [column for column in child_df.columns if column != key]
    parent_columns = [] if parents is None else parents.drop(key).columns
    scans = {LIST_INDEX: row_index()}
    indexed_df = apply_window_scans(
        child_df, [key], fields, scans, hot_keys, parents=parents
    )
    return indexed_df.select(key, col(LIST_INDEX).cast("int"), *fields, *parent_columns)


def nest_in_pages(
    parent_df: DataFrame,
    key: str,
    indexed_child_dfs: Mapping[str, DataFrame],
    page_size: int,
    page_bytes: int | None = PAGE_BYTES,
) -> DataFrame:
    """Nest indexed children like :func:`nest`, but paginate each array across rows.

    A page has at most ``page_size`` elements and, excluding its last element, is smaller than
    ``page_bytes``. On continuation rows, all parent columns except the key are null.
    ``list_offset`` is the start index of a row's arrays, so 0 marks the row with the parent's data.
    """
    if page_size < 1 or (page_bytes is not None and page_bytes < 1):
        raise ValueError("page_size and page_bytes must be at least 1")
    input_dfs = [
        parent_df.select(key, lit(0).alias(LIST_OFFSET), struct("*").alias("_parent"))
    ]
    array_columns = []
    for name, child_df in indexed_child_dfs.items():
        sort_columns = _get_element_sort_columns(child_df, key)
        paginated_df = _with_page_offsets(child_df, key, page_size, page_bytes)
        input_dfs.append(
            paginated_df.select(key, LIST_OFFSET, struct(*sort_columns).alias(name))
        )
        elements = _to_element_array(sort_array(collect_list(name)), sort_columns)
        array_columns.append(when(count(name) > 0, elements).alias(name))
    pages_df = (
        union_all(input_dfs)
        .groupBy(key, LIST_OFFSET)
        .agg(first("_parent", ignorenulls=True).alias("_parent"), *array_columns)
    )
    parent_columns = [
        col("_parent")[column].alias(column) for column in parent_df.drop(key).columns
    ]
    return pages_df.select(key, LIST_OFFSET, *parent_columns, *indexed_child_dfs)


def _with_page_offsets(
    df: DataFrame, key: str, page_size: int, page_bytes: int | None
) -> DataFrame:
    """Add the start index of each element's page, splitting pages further by ``page_bytes``."""
    index = col(LIST_INDEX)
    row_bytes = estimate_row_bytes(df.drop(key, LIST_INDEX))
    df = df.withColumn(LIST_OFFSET, index - index % page_size)
    if page_bytes is None:
        return df
    page_window = Window.partitionBy(key, LIST_OFFSET).orderBy(index)
    subpage_id = floor((F.sum(row_bytes).over(page_window) - row_bytes) / page_bytes)
    subpage_start = when(
        ~col("_part").eqNullSafe(lag("_part").over(page_window)), index
    )
    return df.withColumn("_part", subpage_id).withColumn(
        LIST_OFFSET, F.max(subpage_start).over(page_window)
    )


def _get_element_sort_columns(child_df: DataFrame, key: str) -> list[str]:
    fields = [column for column in child_df.columns if column != key]
    return sorted(fields, key=lambda column: column != LIST_INDEX)


def _to_element_array(sorted_structs: Column, sort_columns: Sequence[str]) -> Column:
    """Convert sorted structs to the output array, dropping ``list_idx`` and unwrapping scalars."""
    fields = [column for column in sort_columns if column != LIST_INDEX]
    if fields == [SCALAR_VALUE_COLUMN]:
        return sorted_structs[SCALAR_VALUE_COLUMN]
    if LIST_INDEX not in sort_columns:
        return sorted_structs
    return transform(
        sorted_structs,
        lambda element: struct(*[element[name].alias(name) for name in fields]),
    )
