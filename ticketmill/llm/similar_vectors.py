"""Group embeddings by cosine similarity using collision-counting locality-sensitive hashing (LSH).

1. Each vector is sketched by projecting it onto many lines. Identical vectors are deduplicated,
   keeping the smallest id.
2. Each sketch is assigned to one cell per space partitioning (*cut*), and oversized cells are split
   into tiles. A tile sorts its members along each line and counts window collisions for each pair.
3. Only members of pairs with enough collisions are joined to their full vectors to compute exact
   cosine similarity, so the data replicated for each cut does not grow with the dimensionality.

A tile returns each member's degree and one spanning edge rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ticketmill.functions.columns import aliased_columns
from ticketmill.llm import arrays
from ticketmill.llm.corpus import (
    Columns,
    map_groups,
    make_arrow_converter,
    deduplicate_by_key,
)
from ticketmill.llm.projections import POSITION_DTYPE, ProjectionConfig
from ticketmill.llm.tiles import TILE_KEYS, replicate_to_tiles
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import KeySet, join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize

IS_FINITE_NONZERO = """forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))
                   AND exists(embedding, x -> x <> 0)"""

SKETCH_SCHEMA = (
    "vec_id long, digest string, dimensions int, positions binary, cells binary"
)

# Count collisions for this many queries at a time so that the counts fit in the CPU cache.
QUERY_BATCH_SIZE = 128


def find_similar_vector_groups(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.999,
    lines: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate vectors, given as ``vec_id`` and ``embedding``, into components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector. Two vectors are
    linked only if their double-precision cosine similarity is at least ``cosine``. A pair exactly
    at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. ``component_id`` is the smallest id in the connected component, and ``kept`` marks
    that vector. Cells hold about ``cell_size`` vectors, and a task at most about four times that.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped and the rest
    are deduplicated by id (see :func:`deduplicate_by_key`). Empty input returns no rows.
    """
    vectors = deduplicate_by_key(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    projections = ProjectionConfig.calibrated(
        cosine, recall, lines, vectors.count() / cell_size
    )
    sketches = materialize(
        _build_sketches(vectors.filter(IS_FINITE_NONZERO), projections)
    )
    first_sketch_expr = "min(struct(vec_id, dimensions, positions, cells))"
    unique_sketches = materialize(
        sketches.groupBy("digest")
        .agg(*aliased_columns(first=first_sketch_expr, copies="count(*)"))
        .select("digest", "copies", "first.*")
    )

    tiles = _build_tiles(unique_sketches, projections, 2 * cell_size)
    tile_schema = tiles.schema.toNullable().toDDL()
    candidates = materialize(
        map_groups(
            tiles, TILE_KEYS, partial(_filter_candidates, projections), tile_schema
        )
    )
    candidate_ids = KeySet(materialize(candidates.select("vec_id").distinct()))
    candidate_vectors = candidates.join(
        candidate_ids.keep(vectors, "vec_id", HotKeys.of()).hint("merge"), "vec_id"
    )
    link_schema = "vec_id long, n_links long, root long"
    links = materialize(
        map_groups(
            candidate_vectors,
            TILE_KEYS,
            partial(_verify_candidates, projections),
            link_schema,
        )
    )

    degrees = links.groupBy("vec_id").agg(*aliased_columns(n_links="sum(n_links)"))
    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "root"
    )
    digest_groups = materialize(
        unique_sketches.join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
        .selectExpr(
            "digest",
            "copies",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, vec_id) AS root",
        )
        .filter("n_links > 0")
    )
    hot_keys = HotKeys.counted(digest_groups, "digest", "copies")
    linked = join_with_skew_handling(
        sketches, digest_groups, "digest", "inner", hot_keys, "vec_id"
    )
    return vectors.join(linked, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _build_sketches(vectors: DataFrame, projections: ProjectionConfig) -> DataFrame:
    as_table = make_arrow_converter(
        vectors.sparkSession, StructType.fromDDL(SKETCH_SCHEMA)
    )
    return vectors.mapInArrow(
        partial(_sketch_batches, projections, as_table), SKETCH_SCHEMA
    )


def _sketch_batches(
    projections: ProjectionConfig,
    as_table: Callable[[Columns], pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dimensions):
            dim_batch = batch.filter(dimensions == dim)
            vectors = _to_scaled_matrix(dim_batch["embedding"])
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            sketch = {
                "vec_id": dim_batch["vec_id"],
                "digest": [xxhash.xxh3_128_hexdigest(vector) for vector in vectors],
                "dimensions": np.full(len(dim_batch), dim),
                "positions": _pack_rows(projections.positions(unit_vectors)),
                "cells": _pack_rows(projections.cells(unit_vectors)),
            }
            yield from as_table(sketch).to_batches()


def _build_tiles(
    sketches: DataFrame, projections: ProjectionConfig, block_size: int
) -> DataFrame:
    """Assign each sketch to one cell per cut, replicating it across tiles in oversized cells."""
    cell_bytes = projections.cell_bytes
    cell_expr = f"hex(substring(cells, cut * {cell_bytes} + 1, {cell_bytes}))"
    members = sketches.selectExpr(
        "*", f"explode(sequence(0, {projections.cuts - 1})) AS cut"
    ).selectExpr(
        "vec_id",
        "copies",
        "positions",
        f"substring(cells, 1, cut * {cell_bytes}) AS earlier_cells",
        f"concat_ws(' ', dimensions, cut, {cell_expr}) AS bucket",
    )
    oversized_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > block_size)
    )
    hot_keys = HotKeys.counted(oversized_buckets, "bucket", "count")
    n_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    members = join_with_skew_handling(
        members, oversized_buckets, "bucket", "left", hot_keys, "vec_id"
    )
    return replicate_to_tiles(
        members, pmod(xxhash64("vec_id"), n_blocks), n_blocks
    ).drop("count")


def _iter_candidates(
    projections: ProjectionConfig, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield two arrays of member indices and a mask of their pairs with enough collisions.

    ``tile`` must be sorted by block. A pair counts only in the first cut where it shares a cell.
    """
    low_block, high_block = (
        tile[name][0].as_py() for name in ("low_block", "high_block")
    )
    windows = projections.windows(_unpack_rows(tile["positions"], POSITION_DTYPE))
    earlier_cells = projections.cell_numbers(
        _unpack_rows(tile["earlier_cells"], np.uint8)
    ).T
    low_block_size = int(np.count_nonzero(tile["block"].to_numpy() == low_block))
    for start in range(0, low_block_size, QUERY_BATCH_SIZE):
        queries = slice(start, min(start + QUERY_BATCH_SIZE, low_block_size))
        targets = slice(start if low_block == high_block else low_block_size, len(tile))
        is_candidate = (
            windows.collisions(queries, targets) >= projections.min_collisions
        )
        if low_block == high_block:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_candidate = is_candidate[np.ix_(rows, columns)]
        rows = rows + queries.start
        columns = columns + targets.start
        for cells in earlier_cells:
            is_candidate &= cells[rows, None] != cells[columns]
        yield rows, columns, is_candidate


def _filter_candidates(projections: ProjectionConfig, tile: pa.Table) -> pa.Table:
    """Return the tile members that are in a candidate pair and so need their full vectors."""
    tile = tile.sort_by("block")
    needs_vector = np.zeros(len(tile), bool)
    for rows, columns, is_candidate in _iter_candidates(projections, tile):
        needs_vector[rows[is_candidate.any(axis=1)]] = needs_vector[
            columns[is_candidate.any(axis=0)]
        ] = True
    return tile.filter(needs_vector)


def _verify_candidates(projections: ProjectionConfig, tile: pa.Table) -> Columns:
    """Return each linked member's degree and the smallest id connected to it within the tile."""
    tile = tile.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    n_links = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    for rows, columns, is_candidate in _iter_candidates(projections, tile):
        norm_products = np.sqrt(squared_norms[rows, None] * squared_norms[columns])
        is_linked = is_candidate & (
            vectors[rows] @ vectors[columns].T / norm_products >= projections.cosine
        )
        n_links[rows] += is_linked @ copies[columns]
        n_links[columns] += copies[rows] @ is_linked
        for row in np.flatnonzero(is_linked.any(axis=1)):
            roots_to_merge = roots[np.append(columns[is_linked[row]], rows[row])]
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = n_links > 0
    return {
        "vec_id": ids[has_links],
        "n_links": n_links[has_links],
        "root": roots[has_links],
    }


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as rows, scaled by powers of two so squaring cannot overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return arrays.pack_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _unpack_rows(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return arrays.unpack_binary(column, dtype)[0].reshape(len(column), -1)
