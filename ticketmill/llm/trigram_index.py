"""An inverted index from trigrams to documents, built and queried using only DataFrame functions.

Each posting is a bitmap over a *block* of 64 consecutive ids, so intersecting two posting lists is
a bitwise AND per block. Even the most frequent trigram has at most one posting per block, and
because the block is part of the key, it does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    lower,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from ticketmill.llm.corpus import sanitize_text
from ticketmill.llm.trigram_queries import MATCH_ALL, AllOf, Query, trigrams_in
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.sizes import repartition_if_small
from ticketmill.storage import materialize

# Rows with duplicate or null ids share a bit. This can cause false positives but no false negatives.
BLOCK_EXPR = "shiftright(coalesce(bigint(doc_id), 0), 6)"
BIT_MASK_EXPR = "shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))"


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``documents``) for every byte trigram of every text.

    Texts are lowercased. For repeated searches, store the result sorted by trigram. If the index is
    queried without being materialized, Spark pushes the trigram filter below the shuffle and builds
    only the required postings.
    """
    content = lower(sanitize_text()).cast("binary").alias("content")
    texts_df = repartition_if_small(docs, "doc_id").select(
        expr(BLOCK_EXPR), expr(BIT_MASK_EXPR), content
    )
    return (
        texts_df.toDF("block", "bit", "content")
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(content) - 2, 1))) AS place"
        )
        .selectExpr("string(substring(content, place, 3)) AS trigram", "block", "bit")
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("documents"))
    )


def with_candidates(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Add a ``candidate`` array with one flag per query, true if the index matches the document."""
    selective_queries = list(
        dict.fromkeys(query for query in queries if query != MATCH_ALL)
    )
    if not selective_queries:
        return docs.withColumn("candidate", lit([True] * len(queries)))

    query_trigrams = sorted(set().union(*map(trigrams_in, selective_queries)))
    postings = map_from_entries(collect_list(struct("trigram", "documents")))
    blocks_df = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", array(*map(_match_bitmap, selective_queries)).alias("matches"))
        .filter("exists(matches, documents -> documents <> 0)")
    )
    match_flags = {
        query: expr(f"coalesce(matches[{i}] & {BIT_MASK_EXPR} <> 0, false)")
        for i, query in enumerate(selective_queries)
    }
    candidate = array(*[match_flags.get(query, lit(True)) for query in queries])
    joined_df = join_with_skew_handling(
        docs.withColumn("block", expr(BLOCK_EXPR)), materialize(blocks_df), "block"
    )
    return joined_df.select(*docs.columns, candidate.alias("candidate"))


def _match_bitmap(query: Query) -> Column:
    """Return a bitmap of the documents in a block that match ``query``."""
    if isinstance(query, str):
        return zeroifnull(try_element_at("postings", lit(query)))
    bitmaps = map(_match_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)
