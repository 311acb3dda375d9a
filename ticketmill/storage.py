"""Manage working folders on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss and give Spark accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Matches a path segment generated by ``new_version``.
VERSION_PATTERN = re.compile(r"/\d{8}T\d{12}-[0-9a-f]{8}")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return qualify_path(
        spark, f"{get_checkpoint_folder(spark)}/ticketmill/{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a :func:`new_folder` that is deleted recursively when the application exits."""
    folder = make_folder(spark, new_folder(spark, purpose))
    file_system, path = _open(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def new_version() -> str:
    """Generate a unique version folder name that sorts chronologically."""
    return (
        f"{format_version_timestamp(datetime.now(timezone.utc))}-{uuid.uuid4().hex[:8]}"
    )


def format_version_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%dT%H%M%S%f}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The files are deleted on application exit."""
    folder = new_folder(rows.sparkSession, "step")
    materialized_df = _write_and_read_back(rows, folder)
    file_system, path = _open(rows.sparkSession, folder)
    file_system.deleteOnExit(path)
    return materialized_df


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"count_if({condition}) AS matches"))
    )
    return materialized_df, observation.get["matches"]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for one block, so long-running applications don't accumulate files."""
    folder = new_folder(rows.sparkSession, "step")
    file_system, path = _open(rows.sparkSession, folder)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        file_system.delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so that Spark cleans up finished jobs' shuffle files."""
    spark._jvm.System.gc()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path, including its file system scheme."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    file_system, path = _open(spark, location)
    file_system.mkdirs(path)
    return location


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the folder names directly under ``location``, or an empty list if it doesn't exist."""
    return _list_entry_names(spark, location, of_folders=True)


def list_file_names(spark: SparkSession, location: str) -> list[str]:
    """Return the file names directly under ``location``, or an empty list if it doesn't exist."""
    return _list_entry_names(spark, location, of_folders=False)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically."""
    file_system, path = _open(spark, location)
    temp_path = path.suffix(".draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _open(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_partition_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """Return the partition folders in ``location``, keyed by partition value as a string."""
    names = [name for name in list_subfolders(spark, location) if "=" in name]
    return {unquote(name.partition("=")[2]): f"{location}/{name}" for name in names}


def _list_entry_names(
    spark: SparkSession, location: str, of_folders: bool
) -> list[str]:
    file_system, path = _open(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    matching_entries = (entry for entry in entries if entry.isDirectory() == of_folders)
    return sorted(entry.getPath().getName() for entry in matching_entries)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
