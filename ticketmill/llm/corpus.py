"""Shared pre- and post-processing helpers for operators on document DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.llm import arrays
from ticketmill.llm.words import batch_ranges
from ticketmill.operators.joins import KeySet, join_with_skew_handling
from ticketmill.operators.sizes import repartition_if_small
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize

log = logging.getLogger(__name__)

# Maps column names to equal-length arrays.
Columns = Mapping[str, object]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``, for operators that require a unique key.

    Rows with a null key are dropped. Among duplicates, the row with the longest JSON representation
    is kept, with ties going to the greatest JSON string. The duplicate check reads only the key
    column, so no other columns are scanned if keys are already unique.
    """
    df = df.where(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    count = duplicate_keys.count()
    if not count:
        return df
    log.warning(
        "%d values of %s have several rows; one row of each is used", count, key
    )
    duplicate_keys = materialize(duplicate_keys)
    hot_keys = HotKeys.probe(df, key)
    row = struct("*")
    sort_key = struct(F.length(to_json(row)), to_json(row))
    deduplicated_df = (
        join_with_skew_handling(df, duplicate_keys, key, "left_semi", hot_keys)
        .select(col(key).alias("key"), row.alias("row"), sort_key.alias("preference"))
        .groupBy("key")
        .agg(max_by("row", "preference").alias("row"))
    )
    return join_with_skew_handling(
        df, duplicate_keys, key, "left_anti", hot_keys
    ).unionByName(materialize(deduplicated_df).select("row.*"))


def filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose unique ``doc_id`` is in ``selected_df``."""
    ids = KeySet(materialize(selected_df.select("doc_id")))
    wrapped_df = docs.select("doc_id", struct("*").alias("row"))
    return ids.keep(wrapped_df, "doc_id", HotKeys.of()).select("row.*")


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``schema`` columns ``func`` computes from each text.

    ``func`` receives whole texts in batches of a few MB, so memory does not grow with input size.
    """
    texts_df = repartition_if_small(docs, "doc_id").select(
        *passthrough_cols, sanitize_text()
    )
    output_schema = StructType(
        texts_df.schema.fields[:-1] + StructType.fromDDL(schema).fields
    )
    to_table = make_arrow_converter(docs.sparkSession, output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in batch_ranges(batch["text"]):
                chunk = batch.slice(offset, length)
                input_columns = dict(zip(chunk.schema.names, chunk.columns))
                yield from to_table(
                    input_columns | dict(func(chunk["text"]))
                ).to_batches()
        arrays.release_memory()

    return texts_df.mapInArrow(process_batches, output_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound group sizes."""
    to_table = make_arrow_converter(df.sparkSession, StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def make_arrow_converter(
    spark: SparkSession, schema: StructType
) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table with the types Spark expects for ``schema``."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)
