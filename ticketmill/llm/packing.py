"""Pack documents into training sequences, splitting only those longer than a sequence.

The result matches best-fit decreasing over the whole corpus rather than per partition: the packing
is planned from a histogram of piece lengths, and each piece is assigned a position by its rank.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from ticketmill.llm import arrays
from ticketmill.llm.best_fit import Placement, plan_best_fit
from ticketmill.llm.corpus import Columns, map_texts, deduplicate_by_key
from ticketmill.llm.offsets import with_exclusive_prefix_sum
from ticketmill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from ticketmill.operators.joins import join_dimension
from ticketmill.storage import materialize


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Return each piece's ``doc_id``, ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. Every piece but a document's first has
    ``capacity`` tokens, so texts can be any length. A null or empty text yields one piece with only
    the end token. Rows with a null id are dropped, rows sharing an id are deduplicated (see
    :func:`deduplicate_by_key`), and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    tokenize_and_split = partial(_cut, encoder.for_tasks(docs.sparkSession), capacity)
    pieces = map_texts(docs, tokenize_and_split, "first long, pieces array<binary>")
    return pieces.selectExpr(
        "doc_id", "first", "posexplode(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"if(piece = 0, 0, first + (piece - 1L) * {capacity}) AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is at most ``capacity``.

    Ties in length are broken by ``doc_id`` and ``piece``, so the result doesn't depend on
    partitioning. All other columns go through two shuffles, so drop the token ids first and let
    :func:`build_sequences` join them back.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select("length", struct("*").alias("row"))
    )
    length_counts = dict(pieces.groupBy("length").count().take(capacity + 1))
    plan = np.array(plan_best_fit(length_counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), list(Placement._fields))
    )

    order_by = [desc("length"), col("row.doc_id"), col("row.piece")]
    ranked = with_exclusive_prefix_sum(pieces, order_by, lit(1), "item")
    return (
        join_dimension(ranked, plan, "length", "inner")
        .filter("item >= first_item AND item < first_item + items")
        .selectExpr(
            "row.*",
            "first_bin + (item - first_item) DIV per_bin AS sequence_id",
            "`offset` + (item - first_item) % per_bin * length AS `offset`",
        )
    )


def build_sequences(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Return ``sequence_id``, unpadded token ``ids`` and ordered ``pieces`` for each sequence.

    Each piece has ``offset``, ``length``, ``doc_id`` and ``piece``, for building an attention mask.
    """
    pieces = materialize(split_into_pieces(docs, encoder, capacity))
    placements = pack_pieces(pieces.select("doc_id", "piece", "length"), capacity)
    fields = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = sort_array(
        collect_list(struct(struct(*fields).alias("place"), "ids"))
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        placements.join(pieces, ["doc_id", "piece", "length"])
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.place").alias("pieces")
        )
    )


def _cut(encoder: Encoder, capacity: int, texts: pa.Array) -> Columns:
    token_ids, bounds = encoder.encode(texts)
    piece_counts = -(-np.diff(bounds) // capacity)
    piece_bounds = arrays.bounds_from_sizes(piece_counts)
    piece_ends = np.repeat(bounds[1:], piece_counts) + capacity * arrays.concat_ranges(
        1 - piece_counts, piece_counts
    )
    pieces = arrays.pack_binary(token_ids, np.append(0, piece_ends))
    return {
        "first": np.diff(bounds) - (piece_counts - 1) * capacity,
        "pieces": pa.ListArray.from_arrays(piece_bounds.astype(np.int32), pieces),
    }
