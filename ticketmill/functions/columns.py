"""Helpers for aliasing columns and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
