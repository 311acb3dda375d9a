"""Deduplicate passages across documents using recompression, keeping the earliest document's copy.

Documents are partitioned into chunks of a few MB. The text is shuffled once for all three passes:

1. Each chunk is recompressed and emits its windows' top-level symbols to buckets, which return the
   symbols shared by multiple documents. A duplicate window always has a shared symbol.
2. Only those candidate windows are verified. They are keyed by a 128-bit fingerprint of all their
   words, and the buckets return the positions outside the first document containing each window.
3. The words at those positions are removed.

Map-side deduplication limits skew: a chunk emits a symbol at most twice and a window once, so even
a passage in a third of all documents adds only one entry per chunk to its bucket. All values sent
from a chunk to a bucket are packed into a single message row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from ticketmill import settings
from ticketmill.llm import arrays
from ticketmill.llm.corpus import (
    Columns,
    map_groups,
    make_arrow_converter,
    deduplicate_by_key,
    sanitize_text,
)
from ticketmill.llm.recompression import interior_symbols
from ticketmill.llm.words import TokenizedWords, batch_ranges, window_hashes

# A symbol is encoded as its bucket id plus 32 bits. The bucket count grows with the corpus, so hash
# collisions stay rare at any scale, and a collision only costs an extra verification.
SYMBOL_DTYPE = np.dtype("<u4")
SYMBOL_BITS = np.uint64(32)

# A position (the "place" field) is a window's word offset in its chunk, which is sorted by doc_id.
POSITION_DTYPE = np.dtype("<u4")
WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("place", POSITION_DTYPE)]
)

ROW_BYTES = 64

MESSAGE_SCHEMA = "chunk int, bucket int, content binary"
RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
            removed array<struct<start: long, end: long>>, text string"""

# Sentinel bucket ids for messages from a chunk to itself. SETTLED carries positions already known
# to be duplicates. TWINS pairs a position that was not emitted with the emitted position of the
# same window in the same document; either both are removed or neither is.
SETTLED, TWINS = -1, -2


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word offsets with
    exclusive ends, and ``text``, the remaining words joined by spaces. Windows are matched against
    the original input, and repeats within a single document are kept. A task needs about 20 times
    ``chunk_bytes`` of memory; larger chunks shuffle fewer rows.

    Null text has no words, and texts shorter than a window keep all their words. Long texts are not
    truncated. Rows with a null id are dropped and the rest are deduplicated by id (see
    :func:`deduplicate_by_key`). Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), sanitize_text()))
    (total_bytes,) = docs.agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES)
    ).first()
    n_partitions = settings.shuffle_partitions(spark)
    n_chunks = n_partitions * ceil((total_bytes or 1) / chunk_bytes / n_partitions)

    def repartition(df: DataFrame, key: str) -> DataFrame:
        """Assign keys to partitions round-robin, since hash partitioning would skew the tasks."""
        return df.repartitionById(n_partitions, key)

    def build_chunks() -> DataFrame:
        chunk_id = pmod(xxhash64("doc_id"), lit(n_chunks)).cast("int")
        return repartition(docs.withColumn("chunk", chunk_id), "chunk")

    def cogroup_with_chunks(
        mail: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        as_table = make_arrow_converter(spark, StructType.fromDDL(schema))
        cogrouped = (
            build_chunks()
            .groupBy("chunk")
            .cogroup(repartition(mail, "chunk").groupBy("chunk"))
        )
        return cogrouped.applyInArrow(
            lambda chunk, answers: as_table(func(chunk, answers)), schema
        )

    symbols = map_groups(
        build_chunks(),
        ["chunk"],
        partial(_emit_symbols, window, n_chunks),
        MESSAGE_SCHEMA,
    )
    shared = map_groups(
        repartition(symbols, "bucket"), ["bucket"], _find_shared_symbols, MESSAGE_SCHEMA
    )
    windows = cogroup_with_chunks(
        shared, partial(_emit_windows, window, n_chunks), MESSAGE_SCHEMA
    )
    routed = windows.withColumn(
        "route", expr(f"if(bucket < 0, {n_chunks} + chunk, bucket)")
    )
    duplicates = map_groups(
        repartition(routed, "route"), ["route"], _find_repeated_windows, MESSAGE_SCHEMA
    )
    return cogroup_with_chunks(duplicates, partial(_cut, window), RESULT_SCHEMA)


def _emit_symbols(window: int, buckets: int, chunk: pa.Table) -> Columns:
    keys_per_doc = []
    for _, words, _ in _iter_batches(chunk):
        starts = words.window_starts(window)
        keys, windows_per_key = _symbol_keys(
            words, words.hashes(), starts, window, buckets
        )
        doc_indices = words.owner[
            starts[arrays.bounds_from_sizes(windows_per_key)[:-1]]
        ]
        keys_per_doc += map(
            arrays.distinct,
            np.split(keys, np.flatnonzero(arrays.run_start_mask(doc_indices))),
        )
    keys = np.sort(np.concatenate(keys_per_doc))
    keys = np.delete(keys, 2 + np.flatnonzero(keys[2:] == keys[:-2]))
    bucket = (keys >> SYMBOL_BITS).astype(np.int64)
    return _pack_messages(
        keys.astype(SYMBOL_DTYPE), chunk=chunk["chunk"][0].as_py(), bucket=bucket
    )


def _find_shared_symbols(mail: pa.Table) -> Columns:
    symbols, chunk_ids = _open(mail, SYMBOL_DTYPE, "chunk")
    is_shared = arrays.isin_sorted(symbols, arrays.find_duplicates(symbols))
    is_shared &= arrays.run_start_mask(symbols, chunk_ids)
    return _pack_messages(
        symbols[is_shared], chunk=chunk_ids[is_shared], bucket=mail["bucket"][0].as_py()
    )


def _emit_windows(
    window: int, buckets: int, chunk: pa.Table, answers: pa.Table
) -> Columns:
    symbols, bucket_ids = _open(answers, SYMBOL_DTYPE, "bucket")
    shared_keys = np.sort(bucket_ids.astype(np.uint64) << SYMBOL_BITS | symbols)
    entry_batches = []
    for doc_ids, words, word_offset in _iter_batches(chunk):
        codes, vocabulary = words.encode()
        high, low = (arrays.hash_strings(vocabulary, seed)[codes] for seed in (0, 1))
        starts = words.window_starts(window)
        keys, windows_per_key = _symbol_keys(words, high, starts, window, buckets)
        starts = starts[
            np.repeat(arrays.isin_sorted(keys, shared_keys), windows_per_key)
        ]
        entries = np.empty(len(starts), WINDOW_DTYPE)
        entries["high"] = window_hashes(high, starts, window)
        entries["low"] = window_hashes(low, starts, window)
        entries["doc_id"], entries["place"] = (
            doc_ids[words.owner[starts]],
            word_offset + starts,
        )
        entry_batches.append(entries)

    entries = np.concatenate(entry_batches)
    canonical, is_duplicate = _find_first_occurrences(entries)
    is_canonical = canonical == np.arange(len(entries))
    emitted = entries[is_canonical]
    positions = entries["place"]
    chunk_id = chunk["chunk"][0].as_py()
    same_doc = np.flatnonzero(~is_canonical & ~is_duplicate)
    return pa.concat_tables(
        [
            _pack_messages(
                emitted,
                chunk_id,
                (emitted["low"] % np.uint64(buckets)).astype(np.int64),
            ),
            _pack_messages(positions[is_duplicate], chunk_id, SETTLED),
            _pack_messages(
                np.column_stack(
                    [positions[same_doc], positions[canonical[same_doc]]]
                ).ravel(),
                chunk_id,
                TWINS,
            ),
        ]
    )


def _find_repeated_windows(mail: pa.Table) -> Columns:
    bucket = mail["bucket"][0].as_py()
    if bucket in (SETTLED, TWINS):
        return mail
    entries, chunk_ids = _open(mail, WINDOW_DTYPE, "chunk")
    _, is_duplicate = _find_first_occurrences(entries)
    return _pack_messages(
        entries["place"][is_duplicate], chunk=chunk_ids[is_duplicate], bucket=bucket
    )


def _cut(window: int, chunk: pa.Table, answers: pa.Table) -> Columns:
    received, bucket_ids = _open(answers, POSITION_DTYPE, "bucket")
    positions = received[bucket_ids != TWINS]
    same_doc, canonical = received[bucket_ids == TWINS].reshape(-1, 2).T
    positions = np.sort(
        np.append(positions, same_doc[np.isin(canonical, positions)])
    ).astype(np.int64)
    tables = []
    for doc_ids, words, word_offset in _iter_batches(chunk):
        first, last = np.searchsorted(
            positions, [word_offset, word_offset + len(words)]
        )
        starts = positions[first:last] - word_offset
        is_removed = arrays.interval_mask(starts, starts + window, len(words))
        n_removed = arrays.segment_sums(is_removed, words.bounds)
        begin, end = arrays.find_true_runs(is_removed, words.owner)
        doc_starts = words.bounds[words.owner[begin]]
        remaining_words = pa.LargeListArray.from_arrays(
            arrays.bounds_from_sizes(words.counts - n_removed),
            words.strings().filter(~is_removed),
        )
        columns = {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": arrays.build_struct_lists(
                np.searchsorted(begin, words.bounds),
                start=begin - doc_starts,
                end=end - doc_starts,
            ),
            "text": pc.binary_join(remaining_words, pa.scalar(" ", pa.large_string())),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _iter_batches(chunk: pa.Table) -> Iterator[tuple[np.ndarray, TokenizedWords, int]]:
    """Yield each batch's document ids, tokenized words and starting word offset in the chunk."""
    chunk = chunk.sort_by("doc_id")
    word_offset = 0
    for row_offset, length in batch_ranges(chunk["text"]):
        batch = chunk.slice(row_offset, length)
        words = TokenizedWords(batch["text"])
        yield batch["doc_id"].to_numpy(), words, word_offset
        word_offset += len(words)


def _symbol_keys(
    words: TokenizedWords,
    hashes: np.ndarray,
    starts: np.ndarray,
    window: int,
    buckets: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the windows' symbols as packed (bucket, symbol) keys and run lengths."""
    symbols = interior_symbols(hashes, starts, window)
    run_starts = np.flatnonzero(arrays.run_start_mask(symbols, words.owner[starts]))
    keys = symbols[run_starts] % (np.uint64(buckets) << SYMBOL_BITS)
    return keys, np.diff(run_starts, append=len(starts))


def _find_first_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's canonical occurrence, and a duplicate mask.

    A window's canonical occurrence is in the first document that contains it. Only entries in later
    documents are marked as duplicates.
    """
    order = np.argsort(entries["high"])
    if (
        arrays.run_start_mask(entries["low"][order])
        > arrays.run_start_mask(entries["high"][order])
    ).any():
        order = np.lexsort((entries["low"], entries["high"]))
    doc_ids = entries["doc_id"][order]
    is_group_start = arrays.run_start_mask(
        entries["high"][order], entries["low"][order]
    )
    group = np.cumsum(is_group_start) - 1
    in_later_doc = (
        doc_ids > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[group]
    )
    earliest = order[~in_later_doc]
    earliest_group = group[~in_later_doc]

    canonical = np.empty_like(order)
    is_duplicate = np.empty_like(in_later_doc)
    canonical[order], is_duplicate[order] = (
        earliest[arrays.run_start_mask(earliest_group)][group],
        in_later_doc,
    )
    return canonical, is_duplicate


def _pack_messages(
    values: np.ndarray, chunk: np.ndarray | int, bucket: np.ndarray | int
) -> pa.Table:
    """Pack ``values`` into one message row per (chunk, bucket) pair."""
    chunk, bucket = (np.broadcast_to(ids, len(values)) for ids in (chunk, bucket))
    order = np.argsort(chunk + bucket, kind="stable")
    group_starts = np.flatnonzero(arrays.run_start_mask(chunk[order], bucket[order]))
    content = arrays.pack_binary(values[order], np.append(group_starts, len(values)))
    first_indices = order[group_starts]
    return pa.table(
        {
            "chunk": chunk[first_indices],
            "bucket": bucket[first_indices],
            "content": content,
        }
    )


def _open(
    mail: pa.Table, dtype: np.dtype, sender_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack message rows into a flat array of values and the ``sender_column`` id of each."""
    values, bounds = arrays.unpack_binary(mail["content"], dtype)
    return values, np.repeat(mail[sender_column].to_numpy(), np.diff(bounds))
