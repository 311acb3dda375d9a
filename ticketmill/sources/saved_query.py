"""Run a user-maintained Spark SQL file against the tracker's tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_
from os import PathLike
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.text import format_double_sql
from ticketmill.operators.joins import get_salt_count, replicate_hot_keys
from ticketmill.operators.sizes import fits_broadcast
from ticketmill.operators.skew import HotKeys
from ticketmill.sources.schemas import SCHEMAS
from ticketmill.sources.tracker import Tracker

USER_COLUMNS = {
    "issue": ["creator", "reporter", "assignee"],
    "issue_action": ["author"],
    "changegroup": ["author"],
}

# Temp view names are session-scoped, so only one query at a time may register them.
_temp_view_lock = Lock()


def read_query(path: str | PathLike) -> str:
    """Read a UTF-8 SQL file, with or without a byte order mark."""
    try:
        return Path(path).read_text(encoding="utf-8-sig")
    except FileNotFoundError:
        raise FileNotFoundError(f"the saved query {path} does not exist") from None


def run_query(
    tracker: Tracker, query: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run ``query`` and return its result with the column names unchanged.

    The query can reference the tracker's tables by name and call the SQL function ``number_text``.
    Each ``:name`` marker is bound to the matching parameter as a value, never interpolated as SQL.

    The ``salted_user`` view is ``app_user`` plus a ``salt`` column, with hot keys replicated across
    salts. ``user_salt(key, id)`` assigns one of those salts to a row based on its user key and id.
    """
    spark = tracker.spark
    hot_keys = (
        _get_hot_user_keys(tracker) if "user_salt" in query.lower() else HotKeys.of()
    )
    # Keys come from the data, so embed them as hex literals to prevent SQL injection.
    key_literals = [
        f"string(X'{key.encode().hex()}')" for key in sorted(hot_keys.values - {None})
    ]
    is_hot_sql = (
        f"coalesce(key IN ({', '.join(key_literals or ['NULL'])}), key IS NULL)"
    )
    salt_sql = (
        f"if({is_hot_sql}, int(pmod(xxhash64(id), {get_salt_count(spark)})), 0)"
        if hot_keys.values
        else "0"
    )
    function_definitions = [
        f"number_text(x DOUBLE) RETURNS STRING RETURN {format_double_sql('x')}",
        f"user_salt(key STRING, id BIGINT) RETURNS INT RETURN {salt_sql}",
    ]
    views = {table: tracker[table] for table in SCHEMAS}
    views["salted_user"] = replicate_hot_keys(
        views["app_user"], "user_key", hot_keys, "salt"
    )
    with _scoped_temp_views(spark, views):
        for definition in function_definitions:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
        return spark.sql(query, dict(parameters))


def _get_hot_user_keys(tracker: Tracker) -> HotKeys:
    """Return the user keys to salt, possibly including null; none if the users can be broadcast."""
    if fits_broadcast(tracker["app_user"]):
        return HotKeys.of()
    column_refs = [
        (table, column) for table, columns in USER_COLUMNS.items() for column in columns
    ]
    return reduce(or_, (tracker.hot(*column_ref) for column_ref in column_refs))


@contextmanager
def _scoped_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register ``tables`` as temp views and restore the session's previous views on exit."""
    with _temp_view_lock:
        views = spark.sql("SHOW VIEWS IN spark_catalog.default").collect()
        shadowed_names = {
            view["viewName"] for view in views if view["isTemporary"]
        } & set(tables)
        shadowed_views = {name: spark.table(name) for name in shadowed_names}
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)
