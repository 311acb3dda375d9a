r"""Read and write database dumps in PostgreSQL's ``COPY`` text format.

Dumps are UTF-8, with one record per line and no header. Values are tab-delimited, ``\N`` is null,
and backslash is the escape character. Values never contain raw newlines, so dumps are splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    is_valid_utf8,
    lit,
    nullif,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ticketmill.functions.columns import quoted

NULL_MARKER = r"\N"

# Characters that must be escaped. The backslash comes first to avoid double escaping.
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Additional escape sequences that a database may emit.
OPTIONAL_ESCAPES = {"\b": r"\b", "\f": r"\f", "\v": r"\v"}

RAW_LINE_COLUMN = "_line"
PARSE_ERROR_COLUMN = "_problem"


def to_dump_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as one dump line, ready for ``write.text``."""
    values = []
    for name in df.columns:
        text = col(quoted(name)).cast("string")
        for character, escape in ESCAPES.items():
            text = _replace(text, character, escape)
        values.append(coalesce(text, lit(NULL_MARKER)))
    return df.select(concat_ws("\t", *values).alias("value"))


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dump with the given ``schema``, adding ``RAW_LINE_COLUMN`` and ``PARSE_ERROR_COLUMN``.

    The parse error is null for valid records. Malformed records never raise; they keep any values
    that could be parsed.
    """
    fields = StructType.fromDDL(schema).fields
    lines_df = spark.read.text(path, lineSep="\n").toDF(RAW_LINE_COLUMN)
    # Wrap the split in a generator so that it runs once per line. With a plain column, a filter on
    # the parse error would re-evaluate the split for every field that it validates.
    split_df = lines_df.withColumn(
        "_texts", explode_outer(array(split(RAW_LINE_COLUMN, "\t")))
    )

    values, field_errors = [], []
    for index, field in enumerate(fields):
        text = nullif(get("_texts", index), lit(NULL_MARKER))
        value, is_malformed = _parse_field(text, field)
        values.append(value.alias(field.name))
        field_errors.append(
            when(
                is_malformed,
                f"{field.name} is no valid {field.dataType.simpleString()}",
            )
        )
    parse_error = coalesce(
        when(~is_valid_utf8(RAW_LINE_COLUMN), "not UTF-8"),
        when(size("_texts") != len(fields), f"not {len(fields)} values"),
        *field_errors,
    )
    return split_df.select(
        *values, RAW_LINE_COLUMN, parse_error.alias(PARSE_ERROR_COLUMN)
    )


def _parse_field(text: Column, field: StructField) -> tuple[Column, Column]:
    """Return the parsed value of ``text`` and a flag indicating whether it is malformed."""
    if not isinstance(field.dataType, StringType):
        value = text.try_cast(field.dataType)
        return value, text.isNotNull() & value.isNull()

    # Values never contain a raw tab, so it is safe to use one in the placeholder that masks escaped
    # backslashes while the other escape sequences are replaced.
    backslash_placeholder = "\\\t"
    masked = value = _replace(text, ESCAPES["\\"], backslash_placeholder)
    escape_letters = ""
    for character, escape in (ESCAPES | OPTIONAL_ESCAPES).items():
        if character != "\\":
            value = _replace(value, escape, character)
            escape_letters += escape[1]
    has_escapes = text.contains("\\")
    unescaped = when(
        has_escapes, _replace(value, backslash_placeholder, "\\")
    ).otherwise(text)
    return unescaped, has_escapes & masked.rlike(rf"\\(?![\t{escape_letters}])")


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
