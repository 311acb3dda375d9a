"""Unnest documents whose arrays are JSON strings, inferring the schema from the data.

Inference scans every value in a regular aggregation, so a field present in only one row is kept.
Ambiguous types are resolved from the tables' known schemas, so that a reload with missing or
unusual values doesn't cause schema drift for downstream readers.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    parse_json,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ticketmill.functions.columns import quoted
from ticketmill.operators.nesting import SCALAR_VALUE_COLUMN
from ticketmill.operators.unnesting import MAX_NESTING, SEPARATOR, unnest
from ticketmill.storage import materialize

_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"

# JSON has no timestamp type. These patterns match the strings a database serializes timestamps to.
TIMESTAMP_PATTERNS = {
    "timestamp_ntz": _ISO_TIME + r"\z",
    "timestamp": _ISO_TIME + r"[+-]\d\d:\d\d\z",
}

# Inferred types that can't be used directly for parsing. Mixed and all-null values become strings.
_DDL_TYPE_MAPPING = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
_TYPE_OR_QUOTED_NAME = re.compile(r"`[^`]*`|\b[A-Z]+\b(?!:)")


def unnest_json(
    documents_df: DataFrame,
    table: str,
    json_columns: Sequence[str],
    max_nesting: int = MAX_NESTING,
    known: Mapping[str, StructType] | None = None,
) -> dict[str, DataFrame]:
    """Parse the JSON columns of ``documents_df`` and split it into tables with :func:`unnest`.

    The input should be materialized, as it is read twice: for schema inference and for parsing.
    ``known`` maps child table names to their declared or previous schemas. Those columns are
    preserved, and new fields are appended in alphabetical order. Malformed JSON raises an error.
    """
    known = known or {}
    parsed_df = materialize(parse_json_columns(documents_df, json_columns))
    tables = unnest(parsed_df, table, max_nesting=max_nesting)
    for name in list(tables)[1:]:
        tables[name] = _apply_known_types(tables[name], known.get(name, StructType()))
        missing_descendants = {
            descendant
            for descendant in known
            if descendant.startswith(name + SEPARATOR)
        } - set(tables)
        if missing_descendants and tables[name].isEmpty():
            for descendant in sorted(missing_descendants):
                tables[descendant] = parsed_df.sparkSession.createDataFrame(
                    [], known[descendant]
                )
    return tables


def parse_json_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given JSON string columns into arrays and structs.

    Unless a column holds only arrays or only objects, its non-array values are wrapped in
    single-element arrays. If keys differ only in case, all but the first get a numeric suffix.
    """
    json_cols = {column: col(quoted(column)) for column in columns}
    inferred_schemas = _infer_json_schemas(df, json_cols)
    mixed_cols = [
        column
        for column in columns
        if not inferred_schemas[column].startswith(("ARRAY", "OBJECT"))
    ]
    wrapped_cols = {
        column: _wrap_as_json_array(json_cols[column]) for column in mixed_cols
    }
    parsed_cols = {}
    for column, dtype in (
        inferred_schemas | _infer_json_schemas(df, wrapped_cols)
    ).items():
        dtype = "ARRAY<VOID>" if dtype == "VOID" else dtype
        schema = _TYPE_OR_QUOTED_NAME.sub(
            lambda match: _DDL_TYPE_MAPPING.get(match[0], match[0]), dtype
        )
        value = from_json(
            (json_cols | wrapped_cols)[column], schema, {"mode": "FAILFAST"}
        )
        parsed_cols[column] = value.cast(
            _disambiguate_field_names(DataType.fromDDL(schema))
        )
    return df.withColumns(parsed_cols)


def infer_timestamp_columns(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Cast string columns holding only timestamps to a timestamp type, except those in ``but``."""
    candidate_names = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in but
    ]
    string_cols = {name: col(quoted(name)) for name in candidate_names}
    candidate_casts = [
        (name, dtype) for name in string_cols for dtype in TIMESTAMP_PATTERNS
    ]
    if not candidate_casts:
        return df
    checks = []
    for name, dtype in candidate_casts:
        timestamp = when(
            string_cols[name].rlike(TIMESTAMP_PATTERNS[dtype]),
            string_cols[name].try_cast(dtype),
        )
        checks.append(
            (count(timestamp) > 0) & (count(timestamp) == count(string_cols[name]))
        )
    results = zip(candidate_casts, df.agg(*checks).first(), strict=True)
    return df.withColumns(
        {
            name: string_cols[name].cast(dtype)
            for (name, dtype), can_cast in results
            if can_cast
        }
    )


def _infer_json_schemas(
    df: DataFrame, json_cols: Mapping[str, Column]
) -> dict[str, str]:
    schema_aggs = [
        schema_of_variant_agg(parse_json(json_col)) for json_col in json_cols.values()
    ]
    return (
        dict(zip(json_cols, df.agg(*schema_aggs).first(), strict=True))
        if json_cols
        else {}
    )


def _wrap_as_json_array(json_col: Column) -> Column:
    wrapped = concat(lit("["), json_col, lit("]"))
    return when(json_col.rlike(r"\A\s*(\[|null)"), json_col).otherwise(wrapped)


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Suffix names that differ only in case, as Spark and most warehouses are case-insensitive."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    reserved_names = {name.lower() for name in data_type.names}
    fields = {}
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in fields or (suffix > 1 and name.lower() in reserved_names):
            suffix += 1
            name = f"{field.name}_{suffix}"
        fields[name.lower()] = StructField(
            name, _disambiguate_field_names(field.dataType)
        )
    return StructType(list(fields.values()))


def _apply_known_types(df: DataFrame, known: StructType) -> DataFrame:
    """Align ``df`` with ``known``: known string columns and all-null columns keep their type."""
    df = infer_timestamp_columns(
        df, but=[field.name for field in known if field.dataType == StringType()]
    )
    if not known:
        return df
    non_null_counts = dict(
        zip(df.columns, df.agg(*map(count, map(quoted, df.columns))).first())
    )
    known_cols = []
    for field in known:
        value = (
            col(quoted(field.name)) if non_null_counts.get(field.name) else lit(None)
        )
        use_known_type = field.dataType == StringType() or not non_null_counts.get(
            field.name
        )
        known_cols.append(
            (value.cast(field.dataType) if use_known_type else value).alias(field.name)
        )
    # An empty array is inferred as an array of scalars, so ignore an all-null scalar value column.
    inferred_names = [
        name
        for name in non_null_counts
        if non_null_counts[name] or name != SCALAR_VALUE_COLUMN
    ]
    new_names = [name for name in inferred_names if name not in known.names]
    replaced_names = {name.lower() for name in new_names}
    retained_cols = [
        column
        for column, name in zip(known_cols, known.names)
        if name.lower() not in replaced_names
    ]
    return df.select(*retained_cols, *map(quoted, new_names))
