"""Load a source table from a text dump, for trackers whose database Spark cannot reach."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit

from ticketmill import storage
from ticketmill.functions.columns import aliased_columns
from ticketmill.operators.frames import union_all
from ticketmill.sinks.datasets import Dataset
from ticketmill.sources.dump import RAW_LINE_COLUMN, PARSE_ERROR_COLUMN, read_dump
from ticketmill.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The loaded and rejected records of a dump, read back from storage."""

    loaded: DataFrame
    # As returned by ``read_dump``, including the raw line and parse error columns.
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return all records with their ``outcome``. Rejected records keep only the first column."""
        rejected_df = self.rejected.select(
            self.loaded.columns[0], *aliased_columns(outcome="'rejected'")
        )
        return union_all(
            [self.loaded.withColumn("outcome", lit("loaded")), rejected_df]
        )


def ingest_dump(
    dump_path: str, table: str, dataset: Dataset, quarantine_path: str
) -> IngestResult:
    """Overwrite ``table`` in ``dataset`` with the dump's valid records, using its declared schema.

    Malformed records don't fail the job. They are written unchanged to a new folder under
    ``quarantine_path``, where they can be fixed and added to the dump for the next ingest.
    """
    spark = dataset.spark
    records_df = read_dump(spark, dump_path, SCHEMAS[table])
    rejected_path = f"{quarantine_path}/{table}/{storage.new_version()}"
    observation = Observation()
    valid_df = records_df.observe(
        observation, *aliased_columns(malformed=f"count({PARSE_ERROR_COLUMN})")
    ).filter(f"{PARSE_ERROR_COLUMN} IS NULL")
    row_counts = dataset.replace_tables(
        {table: valid_df.drop(RAW_LINE_COLUMN, PARSE_ERROR_COLUMN)}
    )
    log.info("Table %s: %d records loaded", table, row_counts[table])

    malformed_df = records_df.filter(f"{PARSE_ERROR_COLUMN} IS NOT NULL")
    if not observation.get["malformed"]:
        return IngestResult(dataset.read(table), malformed_df.filter("false"))
    malformed_df.select(RAW_LINE_COLUMN).write.text(rejected_path, lineSep="\n")
    log.warning(
        "Table %s: %d malformed records are in %s",
        table,
        observation.get["malformed"],
        rejected_path,
    )
    return IngestResult(
        dataset.read(table), read_dump(spark, rejected_path, SCHEMAS[table])
    )
