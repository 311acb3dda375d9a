"""Apply a batch transformation to a stream, and write each micro-batch's output exactly once.

The target table is the only state. There is no watermark, so late rows are never dropped, and no
state store that grows with the number of issues. Each micro-batch writes only its own rows, as a
layer of the table. After a failure, Spark replays the batch, which overwrites the earlier attempt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketmill.sinks.datasets import Dataset
from ticketmill.sinks.layered import AggregatingTable, LayeredTable
from ticketmill.sources.schemas import SCHEMAS
from ticketmill.sources.tracker import Source, Tracker, open_tracker

log = logging.getLogger(__name__)


def read_source_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``path`` using the schema of source table ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True, kw_only=True)
class StreamingTable:
    """A table that appends the output of ``rows`` for each micro-batch of source table ``follows``.

    ``rows`` receives a tracker in which that source table contains only the current batch, and
    returns a DataFrame with the schema ``columns``. Spark cannot prune a micro-batch's columns, so
    those listed in ``ignores`` are dropped from the stream.
    """

    name: str
    follows: str
    ignores: Sequence[str] = ()
    columns: str
    rows: Callable[[Tracker], DataFrame]

    def read(self, dataset: Dataset) -> DataFrame:
        """Return the current contents of the table."""
        return dataset.read(self.name)

    def start(
        self,
        stream_df: DataFrame,
        source: Source,
        dataset: Dataset,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        If the trigger interval ``every`` is set, the query runs indefinitely. Otherwise it
        processes all available data and stops.

        The other tables are read from ``source`` when each batch runs, so an issue must be written
        there before its comments arrive, and an edit's items before the edit. The table supports
        only one writer, so a long-running query compacts it every ``compact_every`` batches.
        """
        tracker = open_tracker(dataset.spark, source)
        table = self._table(dataset)
        table.prepare(self.columns)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.add_batch(
                batch_id, self.rows(tracker.around_batch(self.follows, batch_df))
            )
            log.info(
                "Table %s.%s has taken batch %d", dataset.name, self.name, batch_id
            )
            if compact_every and (batch_id + 1) % compact_every == 0:
                table.compact()

        writer = stream_df.drop(*self.ignores).writeStream.foreachBatch(process_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # Store the checkpoint with the table so that recreating the table reprocesses all input.
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{table.home()}/_checkpoint"
        )

    def _table(self, dataset: Dataset) -> LayeredTable:
        return LayeredTable(dataset, self.name)


@dataclass(frozen=True, kw_only=True)
class StreamingAggregateTable(StreamingTable):
    """A streaming table with one row per key. ``combine`` maps each column to its aggregate."""

    keys: Sequence[str] = ("id",)
    combine: Mapping[str, str]

    def _table(self, dataset: Dataset) -> LayeredTable:
        return AggregatingTable(dataset, self.name, self.keys, self.combine)
