"""Many-to-one joins that broadcast tables under a size threshold and otherwise salt hot keys."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from ticketmill import settings
from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.sizes import estimate_size_bytes, fits_broadcast
from ticketmill.operators.skew import HotKeys

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
MAX_SALTS = 4096

# Each bitmap word covers 64 ids and is stored with its word index.
BYTES_PER_WORD = 16


def is_small_dimension(dimension_df: DataFrame, copies: int = 1) -> bool:
    """Return whether the given number of ``copies`` of a dimension table can be broadcast."""
    return copies * estimate_size_bytes(dimension_df) <= settings.get_dimension_limit(
        dimension_df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small. Use only for unskewed joins, where a shuffle is also safe."""
    return broadcast(df) if is_small_dimension(df) else df


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a dimension table, which doesn't grow with the data and is normally broadcast."""
    if is_small_dimension(dimension_df):
        return df.join(broadcast(dimension_df), key, how)
    return join_with_skew_handling(df, dimension_df, key, how)


def join_with_skew_handling(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: HotKeys | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has about one row per key and may grow with the data.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A lookup table under the
    session's threshold is broadcast. Otherwise the rows of each hot key are salted and the matching
    lookup row is replicated once per salt. Pass ``hot_keys`` when they are cheaper to detect from a
    source table than from ``df``, and ``row_id`` when a column identifies the rows of ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = hot_keys or HotKeys.probe(df, key)
    if how in ("inner", "left_semi"):
        hot_keys = hot_keys.without_null()
    if not hot_keys.values:
        return df.join(lookup_df, key, how)

    salt = pmod(
        _deterministic_row_hash(df, row_id), lit(get_salt_count(df.sparkSession))
    ).cast("int")
    salted_df = df.withColumn("_salt", when(hot_keys.contains(key), salt).otherwise(0))
    return salted_df.join(
        replicate_hot_keys(lookup_df, key, hot_keys, "_salt"), [key, "_salt"], how
    ).drop("_salt")


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values per hot key."""
    return min(MAX_SALTS, SALTS_PER_PARTITION * settings.shuffle_partitions(spark))


def replicate_hot_keys(
    lookup_df: DataFrame, key: str, hot_keys: HotKeys, salt_column: str
) -> DataFrame:
    """Replicate each hot key's row once per salt value, and assign salt 0 to all other rows."""
    if not hot_keys.values:
        return lookup_df.withColumn(salt_column, lit(0))
    max_salt = when(
        hot_keys.contains(key), get_salt_count(lookup_df.sparkSession) - 1
    ).otherwise(0)
    return lookup_df.withColumn(salt_column, explode(sequence(lit(0), max_salt)))


def _deterministic_row_hash(df: DataFrame, row_id: str | None) -> Column:
    """Return a per-row hash that is stable across task retries."""
    if row_id is not None:
        return xxhash64(row_id)
    # Hashing the partition id spreads out even exact duplicates, but blocks predicate pushdown.
    cheap_hash_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType | TimestampNTZType)
    ]
    return xxhash64(spark_partition_id(), *cheap_hash_columns)


class KeySet:
    """A set of integer ids used to filter several large tables before a shuffle.

    Spark can't estimate a filter's selectivity and would shuffle a whole table to keep the rows of
    a few ids. A single aggregation of their count and range determines whether they can be
    broadcast instead. They are encoded as a bitmap, in which a range of 40 million ids takes 10 MB.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("id")

    @cached_property
    def is_small(self) -> bool:
        if fits_broadcast(self._ids):
            return True
        id_count, min_id, max_id = self._summary
        word_count = min(id_count, (max_id - min_id) // 64 + 2) if id_count else 0
        return word_count * BYTES_PER_WORD <= settings.get_broadcast_threshold(
            self._ids.sparkSession
        )

    def keep(
        self, df: DataFrame, key: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Return exactly the rows whose ``key`` is in the set, using a semi join."""
        if fits_broadcast(self._ids) or not self.is_small:
            return join_with_skew_handling(
                df, self._ids.toDF(key), key, "left_semi", hot_keys
            )
        bitmap_df = self._ids.groupBy(*aliased_columns(_word="shiftright(id, 6)")).agg(
            *aliased_columns(_bits="bit_or(shiftleft(1L, int(id & 63)))")
        )
        join_condition = (
            f"_word = shiftright({key}, 6) AND getbit(_bits, int({key} & 63)) = 1"
        )
        return df.join(broadcast(bitmap_df), expr(join_condition), "left_semi")

    def prefilter(self, df: DataFrame, key: str) -> DataFrame:
        """Drop as many non-matching rows as possible before a join, without a shuffle.

        The id range filter is pushed down to the scan, which skips files outside the range.
        """
        if fits_broadcast(df):
            return df
        df = df.filter(col(key).between(self._summary["low"], self._summary["high"]))
        return self.keep(df, key) if self.is_small else df

    @cached_property
    def _summary(self) -> Row:
        return self._ids.agg(
            *aliased_columns(size="count(id)", low="min(id)", high="max(id)")
        ).first()
