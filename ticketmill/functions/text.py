"""Format numbers, timestamps and nested values to match the tracker's database."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, struct, to_json, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

# Before Java 19, a double's string form round-trips but may have too many digits (2e23 becomes
# 1.9999999999999998E23), and for large integers may not be the nearest decimal. Instead, extract
# 18 significant digits (exact for those integers) and the base-10 exponent of the leading digit.
_DIGITS_SQL = f"""
CASE WHEN abs({{x}}) >= 1e16 AND abs({{x}}) < 1e36 THEN transform(
         array(string(CAST(bigint(abs({{x}}) / {2**60}D) AS DECIMAL(18)) * {2**60}BD
                      + bigint(abs({{x}}) % {2**60}D))),
         whole -> named_struct('digits', bigint(rpad(whole, 18, '0')), 'power', length(whole) - 1))
     ELSE transform(
         array(split(replace(format_string('%.17e', abs({{x}})), '.', ''), 'e')),
         parts -> named_struct('digits', bigint(parts[0]), 'power', int(parts[1])))
END
"""

# Round to 1, 2, ... 17 significant digits and take the first candidate that round-trips. Also try
# each with its last digit incremented, because doubles are spaced wider just above a power of two.
_SHORTEST_DECIMAL_SQL = f"""
transform({_DIGITS_SQL}, exact -> filter(
    transform(
        array({", ".join(f"{10**power}L" for power in range(17, 0, -1) for _ in range(2))}),
        (unit, turn) -> ((exact.digits + unit DIV 2) DIV unit + turn % 2) * unit
                        || 'e' || (exact.power - 17)),
    text -> double(text) = abs({{x}}))[0])
"""

_SHORTEST_TEXT_SQL = f"""
transform({_SHORTEST_DECIMAL_SQL}, text -> if(
    abs({{x}}) < 1e15 AND abs({{x}}) >= 1e-4,
    trim(TRAILING '0' FROM string(CAST(text AS DECIMAL(38, 21)))),
    regexp_replace(regexp_replace(text, '0*e.*', ''), '^(.)(?=.)', '$1.')
        || format_string('e%+03d', int(substring_index(text, 'e', -1)) + instr(text, 'e') - 2)
))[0]
"""

# Fast path: a string of up to 15 digits is already the shortest, so most values skip the search.
_FORMAT_DOUBLE_SQL = f"""
CASE
    WHEN {{x}} IS NULL OR isnan({{x}}) OR abs({{x}}) = double('Infinity') THEN string({{x}})
    WHEN {{x}} = 0 THEN replace(string({{x}}), '.0', '')
    WHEN abs({{x}}) < 1e15 AND {{x}} = rint({{x}}) THEN string(bigint({{x}}))
    WHEN abs({{x}}) < 1e7 AND abs({{x}}) >= 1e-3 AND length(string({{x}})) <= 16 THEN string({{x}})
    ELSE if({{x}} < 0, '-', '') || {_SHORTEST_TEXT_SQL}
END
"""


def format_double_sql(column: str) -> str:
    """Return the SQL expression for :func:`format_double`."""
    return _FORMAT_DOUBLE_SQL.format(x=f"`{column}`")


def format_double(column: str) -> Column:
    """Format a double as the shortest decimal string that round-trips.

    Zero and magnitudes in [0.0001, 1e15) have no exponent (``5``, ``-0.25``, ``10000000``);
    other values look like ``1e+15``, ``2.5e-05``, ``-0``, ``NaN`` or ``-Infinity``.
    """
    return expr(format_double_sql(column))


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``2024-01-02 03:04:05.6``, omitting a zero fraction and trailing fractional zeros."""
    return timestamp.cast("string")


def format_id(identifier: Column) -> Column:
    """Cast an id to a string to match string ids. Casting those to numbers would accept '010'."""
    return identifier.cast("bigint").cast("string")


def parse_canonical_id(text: Column) -> Column:
    """Parse a canonical integer id. Return null for anything else, such as '010' or '10.0'."""
    # Failed casts are slow, so check the format with a regex first.
    return when(text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint"))


def format_json(value: Column, data_type: DataType) -> Column:
    """Serialise an array, struct or map as compact JSON, preserving null fields and microseconds."""
    return to_json(_with_iso_times(value, data_type), {"ignoreNullFields": "false"})


def _with_iso_times(value: Column, data_type: DataType) -> Column:
    if "timestamp_ntz" not in data_type.simpleString():
        return value
    if isinstance(data_type, TimestampNTZType):
        return replace(format_timestamp(value), lit(" "), lit("T"))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _with_iso_times(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _with_iso_times(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
