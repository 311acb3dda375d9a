"""Split pairwise comparisons within arbitrarily large buckets into tasks of bounded size.

Each bucket is partitioned into blocks. A tile is a pair of blocks, or a block paired with itself. A
task receives a tile's members rather than their pairs, and returns at most one row per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

TILE_KEYS = ["bucket", "low_block", "high_block"]


def replicate_to_tiles(
    members: DataFrame, block: Column, n_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with the first ``n_partner_blocks``.

    Adds the ``block``, ``low_block`` and ``high_block`` columns.
    """
    partner_block = explode(sequence(lit(0).cast("long"), n_partner_blocks - 1))
    return (
        members.select("*", block.alias("block"), partner_block.alias("partner"))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )
