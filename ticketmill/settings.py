"""Performance settings, read from the Spark session so they can be set per job with ``--conf``.

They affect only how results are computed, never the results themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.ticketmill.hotKeyRows"
SKEW_PROBE_THRESHOLD_CONF = "spark.ticketmill.probeAbove"
DIMENSION_LIMIT_CONF = "spark.ticketmill.dimensionLimit"

_SIZE_PATTERN = re.compile(r"(-?\d+)\s*([kmgt]?)b?")
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_skew_probe_threshold(spark: SparkSession) -> int:
    """Return the input size in bytes up to which hot key detection is skipped.

    A single task reads that much data anyway.
    """
    return _parse_byte_size(spark.conf.get(SKEW_PROBE_THRESHOLD_CONF, "8m"))


def get_dimension_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes for dimension tables (projects, constants, options)."""
    return _parse_byte_size(spark.conf.get(DIMENSION_LIMIT_CONF, "32m"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast threshold in bytes, used for tables that grow over time."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(size: str) -> int:
    match = _SIZE_PATTERN.fullmatch(size.strip().lower())
    if match is None:
        raise ValueError(f"{size!r} is not a size such as 8m or 1g")
    return int(match[1]) * _UNITS[match[2]]
