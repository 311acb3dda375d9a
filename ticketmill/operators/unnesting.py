"""Flatten nested documents into parent and child tables based on their schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ticketmill.functions.columns import quoted
from ticketmill.functions.text import format_json
from ticketmill.operators.nesting import LIST_INDEX, LIST_OFFSET, SCALAR_VALUE_COLUMN

SEPARATOR = "__"
MAX_NESTING = 2


def child_table_name(table_name: str, list_name: str) -> str:
    return f"{table_name}{SEPARATOR}{list_name}"


def unnest(
    documents_df: DataFrame,
    table_name: str,
    keys: Sequence[str] = ("id",),
    max_nesting: int = MAX_NESTING,
) -> dict[str, DataFrame]:
    """Return the parent table and one table per array, keyed by name, up to ``max_nesting`` levels.

    A child table is named ``<parent>__<list>``. Its columns start with the ``keys`` inherited from
    its ancestors, then ``<list>_idx`` for each enclosing array, then its zero-based ``list_idx``.
    Null and empty arrays produce no rows. Structs become ``<struct>__<field>`` columns. Maps, and
    arrays beyond the nesting limit, are serialized in place as JSON. No shuffle is required.

    Paginated documents, detected by ``list_offset``, produce the same tables as unpaginated ones.
    """
    if max_nesting < 0:
        raise ValueError("max_nesting must not be negative")
    if LIST_OFFSET in documents_df.columns and not max_nesting:
        raise ValueError(
            "lists in pages need child tables, so max_nesting must be at least 1"
        )
    if max_nesting and not set(keys) & set(documents_df.columns):
        raise ValueError(
            f"child rows need a key, but the documents have none of {list(keys)}"
        )
    return dict(_unnest_tables(documents_df, table_name, keys, {}, max_nesting))


def _unnest_tables(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    index_aliases: dict[str, str],
    remaining_depth: int,
) -> Iterator[tuple[str, DataFrame]]:
    """Recursively yield the name and flattened DataFrame of this table and its child tables.

    ``index_aliases`` maps this table's index columns to their names in its child tables.
    """
    flat_columns, array_fields = [], []
    for field in df.schema:
        for name, column, data_type in _leaves(
            field.name, _quoted_col(field.name), field.dataType
        ):
            if isinstance(data_type, ArrayType) and remaining_depth:
                array_fields.append((name, column, data_type.elementType))
            elif isinstance(data_type, ArrayType | MapType):
                flat_columns.append(format_json(column, data_type).alias(name))
            else:
                flat_columns.append(column.alias(name))
    is_paginated = not index_aliases and LIST_OFFSET in df.columns
    flat_df = df.select(*flat_columns)
    yield table_name, (
        flat_df.filter(f"{LIST_OFFSET} = 0").drop(LIST_OFFSET)
        if is_paginated
        else flat_df
    )

    key_aliases = {key: key for key in keys if key in df.columns} | index_aliases
    foreign_keys = [
        _quoted_col(source).alias(name) for source, name in key_aliases.items()
    ]
    start_offset = (col(LIST_OFFSET) if is_paginated else lit(0)).alias("_start")
    for name, column, element_type in array_fields:
        exploded_df = df.select(
            *foreign_keys, start_offset, posexplode(column).alias("_index", "_element")
        )
        child_df = exploded_df.select(
            *map(_quoted_col, key_aliases.values()),
            expr(f"_start + _index AS {LIST_INDEX}"),
            *_get_element_columns(
                name, element_type, taken=[*key_aliases.values(), LIST_INDEX]
            ),
        )
        child_index_aliases = {index: index for index in index_aliases.values()} | {
            LIST_INDEX: f"{name}_idx"
        }
        yield from _unnest_tables(
            child_df,
            child_table_name(table_name, name),
            keys,
            child_index_aliases,
            remaining_depth - 1,
        )


def _get_element_columns(
    list_name: str, element_type: DataType, taken: Sequence[str]
) -> list[Column]:
    element = col("_element")
    if isinstance(element_type, StructType):
        columns_by_name = {name: element[name] for name in element_type.names}
    else:
        columns_by_name = {SCALAR_VALUE_COLUMN: element}
    return [
        column.alias(f"{list_name}{SEPARATOR}{name}" if name in taken else name)
        for name, column in columns_by_name.items()
    ]


def _leaves(
    name: str, column: Column, data_type: DataType
) -> Iterator[tuple[str, Column, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaves(
                f"{name}{SEPARATOR}{field.name}", column[field.name], field.dataType
            )
    else:
        yield name, column, data_type


def _quoted_col(name: str) -> Column:
    return col(quoted(name))
