"""Group documents with similar word shingle sets using HyperMinHash.

1. Sketch every text and deduplicate identical shingle sets, keeping the smallest document id.
2. Generate candidates with LSH banding: each band of registers is hashed to a bucket.
3. Assign candidates that share the same smallest neighbour to a *primary* tile (``home``). This
   resolves typical groups, and links most of a very large one, with one or two copies of each set.
4. Exhaustively resolve, tile by tile, buckets that still span several components and primary tiles.
   Only members outside the largest component are compared with the rest, first by sketch alone.

Within a tile, the collision-corrected Jaccard estimate selects the pairs to verify on their full
sets, and already connected pairs are skipped. Tiles return spanning edges, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.columns import aliased_columns
from ticketmill.llm import arrays, hyperminhash
from ticketmill.llm.corpus import (
    Columns,
    filter_documents,
    map_groups,
    map_texts,
    deduplicate_by_key,
)
from ticketmill.llm.hyperminhash import BUCKETS, REGISTER_DTYPE
from ticketmill.llm.tiles import TILE_KEYS, replicate_to_tiles
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import join_with_skew_handling
from ticketmill.operators.skew import HotKeys
from ticketmill.storage import materialize

# Added to each document's shingle count, so the weight limit also bounds the documents per block.
DOCUMENT_WEIGHT = 1024
BLOCK_WEIGHT = 1 << 20

ID_AND_TEXT_EXPRS = ["bigint(doc_id) AS doc_id", "text"]
TILE_MEMBER_SCHEMA = "bucket long, low_block long, high_block long, block long, doc_id long, component long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    ``miss_rate`` is the false negative rate allowed for a pair exactly at ``similarity``. It applies
    separately to banding and to the Jaccard estimate. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"{self} needs a word per shingle, and shares between 0 and 1"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    ``block_weight`` is about half the number of shingles a task holds in memory at once.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows with a null id are dropped, rows sharing an id are deduplicated (see
    :func:`deduplicate_by_key`), and empty input returns no rows.
    """
    return _find_groups(
        deduplicate_by_key(docs.selectExpr(*ID_AND_TEXT_EXPRS)), likeness, block_weight
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`find_near_duplicate_groups` group."""
    docs = deduplicate_by_key(docs)
    groups = _find_groups(docs.selectExpr(*ID_AND_TEXT_EXPRS), likeness, BLOCK_WEIGHT)
    return filter_documents(docs, groups.filter("kept"))


def _find_groups(
    docs: DataFrame, likeness: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Implement :func:`find_near_duplicate_groups` for documents with unique ids."""
    compute_signatures = partial(_compute_signatures, likeness)
    sketches = materialize(
        map_texts(
            docs,
            compute_signatures,
            "n_shingles long, fingerprint string, registers binary",
        )
    )
    unique_sketches = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "registers")
        .agg(*aliased_columns(doc_id="min(doc_id)", copies="count(*)"))
    )
    members = materialize(_find_shared_buckets(unique_sketches, likeness))
    primary_buckets = materialize(_assign_primary_buckets(members, block_weight))
    shingle_sets = materialize(
        map_texts(
            filter_documents(docs, primary_buckets),
            compute_signatures,
            "n_shingles long, registers binary, shingles binary",
        )
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        with_shingles = tiles.join(shingle_sets.hint("merge"), "doc_id")
        edges = map_groups(
            with_shingles,
            TILE_KEYS,
            partial(_verify_candidates, likeness),
            "component long, root long",
        )
        return connected_components(edges)

    primary_components = find_components(_build_primary_tiles(primary_buckets)).toDF(
        "doc_id", "component"
    )
    assignments = primary_buckets.join(primary_components, "doc_id", "left").selectExpr(
        "doc_id", "homes[0] AS home", "coalesce(component, doc_id) AS component"
    )
    unresolved = _build_unresolved_tiles(
        members.join(assignments, "doc_id"), unique_sketches, block_weight
    )
    candidates = map_groups(
        unresolved,
        TILE_KEYS,
        partial(_filter_candidates, likeness),
        f"{TILE_MEMBER_SCHEMA}, home long",
    )
    merged_components = find_components(candidates).toDF("component", "root")
    roots = join_with_skew_handling(
        assignments, merged_components, "component", row_id="doc_id"
    ).selectExpr("doc_id", "coalesce(root, component) AS root")

    fingerprint_roots = unique_sketches.join(roots, "doc_id", "left").filter(
        "copies > 1 OR root <> doc_id"
    )
    fingerprint_roots = materialize(
        fingerprint_roots.selectExpr(
            "fingerprint", "copies", "coalesce(root, doc_id) AS root"
        )
    )
    hot_keys = HotKeys.counted(fingerprint_roots, "fingerprint", "copies")
    return join_with_skew_handling(
        sketches, fingerprint_roots, "fingerprint", "left", hot_keys, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(root, doc_id) = doc_id AS kept",
    )


def _find_shared_buckets(
    unique_sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``weight`` and ``bucket`` for each band a document shares with another.

    The low bits of a bucket id hold the band index. ``anchor`` is the bucket's smallest ``doc_id``.
    """
    band_width = hyperminhash.choose_band_width(likeness.similarity, likeness.miss_rate)
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    band_hash = f"xxhash64(substring(registers, band * {band_bytes} + 1, {band_bytes}))"
    members = unique_sketches.selectExpr(
        "*", f"explode(sequence(0, {BUCKETS // band_width - 1})) AS band"
    ).selectExpr(
        "doc_id",
        f"n_shingles + {DOCUMENT_WEIGHT} AS weight",
        f"shiftleft({band_hash}, {hyperminhash.BUCKET_BITS}) | band AS bucket",
    )
    buckets = members.groupBy("bucket").agg(
        *aliased_columns(anchor="min(doc_id)", size="count(*)")
    )
    buckets = materialize(buckets.filter("size > 1"))
    hot_keys = HotKeys.counted(buckets, "bucket", "size")
    return join_with_skew_handling(
        members, buckets.drop("size"), "bucket", "inner", hot_keys, "doc_id"
    )


def _assign_primary_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each document the primary buckets (``homes``) in which it is compared first.

    An anchor group too large for one tile is salted twice, independently. Any two tiles from
    different saltings then overlap or are a few hops apart, which connects large duplicate groups.
    """
    doc_anchors = materialize(
        members.groupBy("doc_id").agg(
            *aliased_columns(anchor="min(anchor)", weight="min(weight)")
        )
    )
    tile_counts = doc_anchors.groupBy("anchor").agg(
        *aliased_columns(tiles=f"ceil(sum(weight) / {block_weight})")
    )
    salted_keys = [
        f"xxhash64(anchor, {seed}, pmod(xxhash64(doc_id, {seed}), tiles))"
        for seed in (1, 2)
    ]
    return join_with_skew_handling(
        doc_anchors,
        materialize(tile_counts.filter("tiles > 1")),
        "anchor",
        row_id="doc_id",
    ).selectExpr(
        "doc_id",
        f"if(tiles > 1, array({', '.join(salted_keys)}), array(anchor)) AS homes",
    )


def _build_primary_tiles(primary_buckets: DataFrame) -> DataFrame:
    block_exprs = [f"0L AS {name}" for name in ("low_block", "high_block", "block")]
    return primary_buckets.selectExpr(
        "explode(homes) AS bucket", *block_exprs, "doc_id", "doc_id AS component"
    )


def _build_unresolved_tiles(
    members: DataFrame, unique_sketches: DataFrame, block_weight: int
) -> DataFrame:
    """Build sketch tiles covering every pair in a bucket that could still merge two components."""
    component_stats = members.groupBy("bucket", "component").agg(
        *aliased_columns(
            weight="sum(weight)", size="count(*)", low="min(home)", high="max(home)"
        )
    )
    buckets = component_stats.groupBy("bucket").agg(
        *aliased_columns(
            is_open="count(*) > 1 AND min(low) <> max(high)",
            size="sum(size)",
            main="max(struct(weight, component)).component",
            main_blocks=f"ceil(max(weight) / {block_weight})",
            rest_blocks=f"ceil((sum(weight) - max(weight)) / {block_weight})",
        )
    )
    buckets = materialize(buckets.filter("is_open"))
    hot_keys = HotKeys.counted(buckets, "bucket", "size")
    with_sketches = join_with_skew_handling(
        members, buckets, "bucket", "inner", hot_keys, "doc_id"
    ).join(
        unique_sketches.select("doc_id", "n_shingles", "registers").hint("merge"),
        "doc_id",
    )
    # The largest component's blocks are numbered last and are never paired with each other.
    block_expr = """if(component = main, rest_blocks + pmod(xxhash64(doc_id), main_blocks),
                                    pmod(xxhash64(doc_id), rest_blocks))"""
    partner_count_expr = "rest_blocks + if(component = main, 0, main_blocks)"
    return replicate_to_tiles(
        with_sketches, expr(block_expr), expr(partner_count_expr)
    ).select(
        *TILE_KEYS, "block", "doc_id", "component", "home", "n_shingles", "registers"
    )


def _compute_signatures(likeness: SimilarityConfig, texts: pa.Array) -> Columns:
    hashes, bounds = hyperminhash.build_shingle_sets(texts, likeness.shingle_words)
    registers = hyperminhash.build_sketches(hashes, bounds)
    return {
        "n_shingles": np.diff(bounds),
        "fingerprint": [
            xxhash.xxh3_128_hexdigest(shingles)
            for shingles in np.split(hashes, bounds[1:-1])
        ],
        "registers": arrays.pack_binary(
            registers.ravel(), np.arange(len(bounds)) * BUCKETS
        ),
        "shingles": arrays.pack_binary(hashes, bounds),
    }


def _iter_candidates(
    likeness: SimilarityConfig, tile: pa.Table, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices of a tile with the indices of their candidate matches, based on sketches.

    The caller may merge ``components`` between iterations. Outside primary tiles, a pair is compared
    only if its primary buckets differ, and only in the first band it shares.
    """
    registers = arrays.unpack_binary(tile["registers"], REGISTER_DTYPE)[0].reshape(
        -1, BUCKETS
    )
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    bucket, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    primary_buckets = tile["home"].to_numpy() if "home" in tile.column_names else None
    if primary_buckets is not None:
        band_width = hyperminhash.choose_band_width(
            likeness.similarity, likeness.miss_rate
        )
        band = bucket % BUCKETS
        prior_bands = registers[:, : band * band_width].reshape(
            len(tile), band, band_width
        )
        prior_bands = (prior_bands * arrays.hash_multipliers(band_width)).sum(axis=2)

    right_rows = np.flatnonzero(blocks == high_block)
    for row in np.flatnonzero(blocks == low_block):
        candidates = (
            right_rows[right_rows > row] if low_block == high_block else right_rows
        )
        candidates = candidates[components[candidates] != components[row]]
        if primary_buckets is not None:
            candidates = candidates[primary_buckets[candidates] != primary_buckets[row]]
            candidates = candidates[
                (prior_bands[candidates] != prior_bands[row]).all(axis=1)
            ]
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            may_match = hyperminhash.may_reach_threshold(
                *estimates, likeness.similarity, likeness.miss_rate
            )
            if may_match.any():
                yield row, candidates[may_match]


def _filter_candidates(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the rows of a tile that need verification on their full shingle sets."""
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidates(
        likeness, tile, tile["component"].to_numpy()
    ):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _verify_candidates(likeness: SimilarityConfig, tile: pa.Table) -> Columns:
    """Verify pairs by exact Jaccard similarity and map merged components to their smallest id."""
    hashes, bounds = arrays.unpack_binary(tile["shingles"], np.uint64)
    sizes = np.diff(bounds)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    threshold = Fraction(likeness.similarity).limit_denominator(1_000_000)
    components = tile["component"].to_numpy()
    roots = components.copy()
    for row, candidates in _iter_candidates(likeness, tile, roots):
        in_row = np.zeros(len(vocabulary), bool)
        in_row[codes[bounds[row] : bounds[row + 1]]] = True
        candidate_codes = codes[
            arrays.concat_ranges(bounds[candidates], sizes[candidates])
        ]
        intersection = arrays.segment_sums(
            in_row[candidate_codes], arrays.bounds_from_sizes(sizes[candidates])
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            matched_roots = roots[np.append(matches, row)]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_merged = roots != components
    return {"component": components[is_merged], "root": roots[is_merged]}
