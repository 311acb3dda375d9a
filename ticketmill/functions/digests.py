"""Hash large values so they can be compared without shuffling their full contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sha2, unhex
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ticketmill.functions.columns import quoted
from ticketmill.functions.text import format_json

DIGEST_BYTES = 32


def text_digest(column: str) -> Column:
    """Return the SHA-256 digest of a string, or its raw bytes if it is shorter than a digest."""
    text = quoted(column)
    return expr(
        f"if(octet_length({text}) < {DIGEST_BYTES}, binary({text}), unhex(sha2({text}, 256)))"
    )


def value_digest(column: str, data_type: DataType) -> Column:
    """Return a compact form of the column for equality comparisons, preserving nulls."""
    value = col(quoted(column))
    if isinstance(data_type, ArrayType | StructType):
        return unhex(sha2(format_json(value, data_type), 256))
    return text_digest(column) if isinstance(data_type, StringType) else value
