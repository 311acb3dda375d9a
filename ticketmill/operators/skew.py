"""Detect data skew by finding hot keys, which have too many rows for one task.

For example, a bot may write a third of all comments, possibly on a single issue. Joins and window
scans take a :class:`HotKeys` and split only those keys; all others use Spark's default execution.
The set only affects the query plan: false positives and false negatives never change the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, grouping, struct, when

from ticketmill import settings
from ticketmill.operators.sizes import estimate_input_bytes

# In a very large table, many keys may reach the hot key threshold. Above MAX_COLLECTED_KEYS, a key
# must also fill PARTITION_SHARE of an average partition on its own. All keys that do are split.
MAX_COLLECTED_KEYS = 1000
PARTITION_SHARE = 0.25

# Expected sample count for a key at the threshold, which gives a sampling error of about 10%.
SAMPLED_ROWS_AT_LIMIT = 100


class HotKeys:
    """A bounded, lazily computed set of hot key values and their estimated row counts."""

    def __init__(self, compute_counts: Callable[[], Mapping]):
        self._find = compute_counts

    @classmethod
    def of(cls, *values) -> HotKeys:
        """Create a set from known hot key values, treating their row counts as unbounded."""
        return cls(lambda: dict.fromkeys(values, inf))

    @classmethod
    def probe(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect the hot values of ``key``, including null, with one sampled scan of the column."""
        return cls.probe_together(rows, [key])[key]

    @classmethod
    def probe_together(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        through: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    ) -> dict[str, HotKeys]:
        """Detect the hot values of each of ``keys`` like :meth:`probe`, using one shared scan.

        ``through`` transforms the sample to add any key columns missing from ``rows``.
        """

        @cache
        def estimate_hot_counts() -> dict:
            spark = rows.sparkSession
            if estimate_input_bytes(rows) <= settings.get_skew_probe_threshold(spark):
                return {}
            fraction = min(
                1.0, SAMPLED_ROWS_AT_LIMIT / settings.get_hot_key_threshold(spark)
            )
            sample_df = through(rows.sample(fraction, seed=0))
            key_name = coalesce(*[when(grouping(key) == 0, key) for key in keys]).alias(
                "_key"
            )
            counts = sample_df.groupingSets([[key] for key in keys], *keys).agg(
                key_name, (count("*") / fraction).alias("_rows")
            )
            return _heavy(counts.select(struct("_key", *keys), "_rows"), len(keys))

        def build_hot_keys(key: str) -> HotKeys:
            return cls(
                lambda: {
                    row[key]: n
                    for row, n in estimate_hot_counts().items()
                    if row["_key"] == key
                }
            )

        return {key: build_hot_keys(key) for key in keys}

    @classmethod
    def counted(cls, counts: DataFrame, key: str, rows: str) -> HotKeys:
        """Detect the hot values of ``key`` from precomputed row counts in the ``rows`` column."""
        return cls(lambda: _heavy(counts.select(key, rows)))

    @cached_property
    def rows(self) -> Counter:
        return Counter(self._find())

    @property
    def values(self) -> frozenset:
        return frozenset(self.rows)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(lambda: self.rows + other.rows)

    def among(self, table: DataFrame, key: str) -> HotKeys:
        """Return the hot keys present in the unique column ``key`` of ``table``."""

        def get_matched_counts() -> dict:
            matched_rows = (
                table.filter(self.contains(key)).select(key).collect()
                if self.values
                else []
            )
            return {value: self.rows[value] for (value,) in matched_rows}

        return HotKeys(get_matched_counts)

    def without_null(self) -> HotKeys:
        return HotKeys(
            lambda: {
                key: row_count
                for key, row_count in self.rows.items()
                if key is not None
            }
        )

    def contains(self, key: str) -> Column:
        """Return a null-safe predicate that is true where ``key`` is hot and false elsewhere."""
        column = col(key)
        is_non_null_hot = column.isNotNull() & column.isin(sorted(self.values - {None}))
        return (
            is_non_null_hot | column.isNull()
            if None in self.values
            else is_non_null_hot
        )


def _heavy(counts: DataFrame, columns: int = 1) -> dict:
    """Collect hot keys from (key, row count) pairs. ``columns`` is the number of key columns counted."""
    spark = counts.sparkSession
    counts = counts.toDF("key", "rows")
    candidates_df = counts.filter(col("rows") >= settings.get_hot_key_threshold(spark))
    hot_counts = candidates_df.orderBy(desc("rows")).take(MAX_COLLECTED_KEYS + 1)
    if len(hot_counts) > MAX_COLLECTED_KEYS:
        (total_rows,) = counts.agg(F.sum("rows") / columns).first()
        min_rows = PARTITION_SHARE * total_rows / settings.shuffle_partitions(spark)
        hot_counts = candidates_df.filter(col("rows") >= min_rows).collect()
    return dict(hot_counts)
