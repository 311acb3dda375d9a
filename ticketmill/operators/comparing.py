"""Compare and profile whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ticketmill.functions.columns import aliased_columns, quoted
from ticketmill.functions.digests import text_digest, value_digest
from ticketmill.operators.frames import create_placeholder_rows, union_all


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, **metrics: Column
) -> DataFrame:
    """Return one row per unique ``key`` that differs between two tables with the same columns.

    ``change_type`` is ``added``, ``removed`` or ``changed``. For changed rows, ``changed_columns``
    lists the differing columns alphabetically. Comparisons are null-safe. Each metric is computed
    on both sides and returned as ``old_<name>`` and ``new_<name>``. Strings and arrays are reduced
    to digests before the join.
    """
    if dict(old_df.dtypes) != dict(new_df.dtypes):
        mismatched_cols = sorted(
            {name for name, _ in set(old_df.dtypes) ^ set(new_df.dtypes)}
        )
        raise ValueError(f"the tables disagree about the columns {mismatched_cols}")
    compare_cols = sorted(set(new_df.columns) - {key})

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        digest_cols = [
            value_digest(name, df.schema[name].dataType).alias(name)
            for name in compare_cols
        ]
        metric_cols = [
            metric.alias(f"{side}_{name}") for name, metric in metrics.items()
        ]
        return df.select(
            key, lit(True).alias(f"_in_{side}"), *digest_cols, *metric_cols
        ).alias(side)

    equality_sql = ", ".join(
        f"old.{quoted(name)} <=> new.{quoted(name)}" for name in compare_cols
    )
    metric_names = [f"{side}_{name}" for name in metrics for side in ("old", "new")]
    changed_cols = F.filter(lit(compare_cols), lambda _, index: ~col("same")[index])
    return (
        prepare_join_side(old_df, "old")
        .join(prepare_join_side(new_df, "new"), key, "full")
        .selectExpr(
            key,
            *metric_names,
            f"array({equality_sql}) AS same",
            "if(_in_old, if(_in_new, 'changed', 'removed'), 'added') AS change_type",
        )
        .filter("change_type <> 'changed' OR array_contains(same, false)")
        .withColumn(
            "changed_columns", when(col("change_type") == "changed", changed_cols)
        )
        .drop("same")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null, empty-string and distinct counts for every flat column.

    Columns are unpivoted to (column, value) pairs and counted in one pass. Frequent values are
    aggregated before the shuffle, rare ones distribute evenly, and long ones are hashed to digests.
    """
    strings_df = df.selectExpr(
        *[f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns]
    )
    value_counts_df = (
        strings_df.unpivot([], None, "column_name", "text")
        .groupBy("column_name", text_digest("text").alias("value"))
        .agg(*aliased_columns(uses="count(*)"))
    )
    placeholders_df = create_placeholder_rows(
        df.sparkSession, "column_name", df.columns
    )
    return (
        union_all([value_counts_df, placeholders_df])
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                row_count="coalesce(sum(uses), 0)",
                null_count="coalesce(sum(uses) FILTER (WHERE value IS NULL), 0)",
                empty_count="coalesce(sum(uses) FILTER (WHERE length(value) = 0), 0)",
                distinct_count="count(value)",
            )
        )
    )
