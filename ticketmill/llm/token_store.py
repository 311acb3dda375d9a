"""Store a corpus as raw token ids, with constant-time lookup by document id.

A store is a directory with the following layout. All binary files are little-endian.

``ids/*.bin``
    Shards of raw token ids, concatenated in ascending ``doc_id`` order. Ids are 16-bit if all ids
    in the shard fit, otherwise 32-bit. Shards can be memory-mapped directly.
``index/*.mph``
    The index, partitioned by the key's CRC-32. Each file contains the byte size of a minimal
    perfect hash function, the serialized function, and one ``RECORD_DTYPE`` record per slot. The
    record's fingerprint distinguishes its key from unknown keys that hash to the same slot.
``documents``, ``shards``, ``parts``
    Parquet tables listing the keys, shard files and index files. ``parts`` is written last.

Every task attempt writes uniquely named files, and the tables list only files from attempts that
Spark commits. Losing an executor therefore leaves at most some orphan files that are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit
from pyspark.sql.types import StructType

from ticketmill.functions.columns import aliased_columns
from ticketmill.llm import arrays
from ticketmill.llm.corpus import (
    Columns,
    map_groups,
    make_arrow_converter,
    deduplicate_by_key,
    sanitize_text,
)
from ticketmill.llm.offsets import with_exclusive_prefix_sum
from ticketmill.llm.perfect_hash import WORD_DTYPE, PerfectHash
from ticketmill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from ticketmill.llm.words import batch_ranges
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.storage import qualify_path

RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
FINGERPRINT_SEED = 1000

# Requested documents that start in the same range of this many tokens are fetched in one read.
READ_TOKENS = 1 << 21

DOCUMENTS_SCHEMA = (
    "doc_id long, shard long, file string, id_bytes int, offset long, n_tokens long"
)


class TokenStore:
    """A token store in ``folder``, which must be accessible to Spark and to PyArrow on executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = qualify_path(spark, folder)

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        shard_tokens: int = 1 << 23,
        keys_per_part: int = 1 << 16,
    ) -> TokenStore:
        """Tokenize ``docs`` and write them to this store, which must not exist yet.

        A task holds one shard in memory: about ``shard_tokens`` tokens, or one longer document.
        Null or empty text is encoded as just the end token. Rows with a null id are dropped and the
        rest are deduplicated by id (see :func:`deduplicate_by_key`). Empty input creates an empty
        store.
        """
        docs = deduplicate_by_key(
            docs.select(col("doc_id").cast("long"), sanitize_text())
        )
        as_table = make_arrow_converter(
            self._spark, StructType.fromDDL(DOCUMENTS_SCHEMA)
        )
        write_shard, encoder = partial(_write_shard, self.folder), encoder.for_tasks(
            self._spark
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = _iter_shards(batches, encoder, shard_tokens)
            for shard, parts in enumerate(
                shards, TaskContext.get().partitionId() << 32
            ):
                yield from as_table(write_shard(shard, parts)).to_batches()

        sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        sorted_docs.mapInArrow(write_partition, DOCUMENTS_SCHEMA).write.parquet(
            f"{self.folder}/documents"
        )

        documents = self._table("documents")
        shards = documents.groupBy("shard", "file", "id_bytes").agg(
            *aliased_columns(size="sum(n_tokens)")
        )
        shards = with_exclusive_prefix_sum(
            shards, [col("shard")], col("size"), "tokens_before"
        )
        shards.write.parquet(f"{self.folder}/shards")

        n_partitions = max(1, ceil(documents.count() / keys_per_part))
        entries = documents.drop("file", "id_bytes").withColumn(
            "part", _index_partition(n_partitions)
        )
        write_index = partial(_write_index_partition, self.folder)
        index_files = map_groups(
            entries, ["part"], write_index, "part long, file string"
        )
        index_files.withColumn("parts", lit(n_partitions)).write.parquet(
            f"{self.folder}/parts"
        )
        return self

    def keys(self) -> DataFrame:
        return self._table("documents").select("doc_id")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the documents in ``keys``, or all documents by default, using index lookups.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``start`` is the document's global
        token offset, and ``ids`` holds unsigned 32-bit integers. Null and unknown keys are ignored,
        and duplicate keys return a single row.
        """
        if keys is not None:
            keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        index_files = self._table("parts")
        (n_partitions,) = index_files.agg(F.max("parts")).first()
        lookup_keys = (keys or self.keys()).withColumn(
            "part", _index_partition(n_partitions or 1)
        )
        locations = map_groups(
            lookup_keys.join(broadcast_if_small(index_files.drop("parts")), "part"),
            ["part"],
            partial(_lookup_records, self.folder),
            "doc_id long, shard long, offset long, n_tokens long",
        )
        locations = locations.join(broadcast_if_small(self._table("shards")), "shard")
        return map_groups(
            locations.withColumn("stretch", expr(f"`offset` DIV {READ_TOKENS}")),
            ["shard", "stretch"],
            partial(_fetch_tokens, self.folder),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{name}")


class TokenReader:
    """Random-access reader for a token store, for data loaders that run without Spark.

    Once an index partition's hash function is cached, a lookup takes two reads: one for the index
    record and one for the token ids.
    """

    def __init__(self, folder: str):
        self._folder = folder
        parts, shards = (self._rows(name) for name in ("parts", "shards"))
        self._part_count = parts[0]["parts"] if parts else 1
        self._part_files = {row["part"]: row["file"] for row in parts}
        self._shards = {row["shard"]: (row["file"], row["id_bytes"]) for row in shards}
        self._functions: dict[str, tuple[PerfectHash, int]] = {}

    def __getitem__(self, doc_id: int) -> np.ndarray:
        file_name = self._part_files.get(
            zlib.crc32(str(doc_id).encode()) % self._part_count
        )
        if file_name is None:
            raise KeyError(doc_id)
        key = np.array([doc_id], np.int64)
        with _open(self._folder, file_name) as file:
            if file_name not in self._functions:
                self._functions[file_name] = _read_perfect_hash(file), file.tell()
            perfect_hash, records_offset = self._functions[file_name]
            slot = max(int(perfect_hash.slots(key)[0]), 0)
            data = file.read_at(
                RECORD_DTYPE.itemsize, records_offset + slot * RECORD_DTYPE.itemsize
            )
        fingerprint, shard, offset, n_tokens = np.frombuffer(data, RECORD_DTYPE)[
            0
        ].tolist()
        if fingerprint != _compute_fingerprints(key)[0]:
            raise KeyError(doc_id)
        return _read_ids(self._folder, *self._shards[shard], offset, n_tokens)

    def _rows(self, table: str) -> list[dict]:
        file_system, path = _resolve_filesystem(self._folder)
        return pq.read_table(f"{path}/{table}", filesystem=file_system).to_pylist()


def _index_partition(parts: int) -> Column:
    return crc32(col("doc_id").cast("string")) % parts


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Fingerprint keys with a bijective hash, so an unknown key never matches a stored one."""
    return arrays.mix64(keys.view(np.uint64), FINGERPRINT_SEED)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Yield each shard as an ordered list of (document ids, token counts, token ids) tuples."""
    parts, n_tokens = [], 0
    for batch in batches:
        for offset, length in batch_ranges(batch["text"]):
            rows = batch.slice(offset, length)
            token_ids, bounds = encoder.encode(rows["text"])
            downcast_ids = (
                token_ids.astype("<u2") if token_ids.max() < 1 << 16 else token_ids
            )
            parts.append((np.array(rows["doc_id"]), np.diff(bounds), downcast_ids))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                yield parts
                parts, n_tokens = [], 0
    if parts:
        yield parts


def _write_shard(folder: str, shard: int, parts: list[tuple]) -> Columns:
    doc_ids, token_counts, token_ids = map(np.concatenate, zip(*parts))
    file_name = _write_unique_file(folder, f"ids/{shard:016x}", "bin", token_ids)
    return {
        "doc_id": doc_ids,
        "shard": pa.repeat(shard, len(token_counts)),
        "file": pa.repeat(file_name, len(token_counts)),
        "id_bytes": pa.repeat(token_ids.itemsize, len(token_counts)),
        "offset": arrays.bounds_from_sizes(token_counts)[:-1],
        "n_tokens": token_counts,
    }


def _write_index_partition(folder: str, entries: pa.Table) -> Columns:
    keys = entries["doc_id"].to_numpy()
    partition_id = entries["part"][0].as_py()
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    records = np.empty(len(keys), RECORD_DTYPE)
    records["fingerprint"][slots] = _compute_fingerprints(keys)
    for field in ("shard", "offset", "n_tokens"):
        records[field][slots] = entries[field].to_numpy()
    header = perfect_hash.to_bytes()
    size_prefix = len(header).to_bytes(WORD_DTYPE.itemsize, "little")
    file_name = _write_unique_file(
        folder,
        f"index/{partition_id:08d}",
        "mph",
        size_prefix + header + records.tobytes(),
    )
    return {"part": [partition_id], "file": [file_name]}


def _lookup_records(folder: str, wanted: pa.Table) -> Columns:
    keys = wanted["doc_id"].to_numpy()
    with _open(folder, wanted["file"][0].as_py()) as file:
        slots = _read_perfect_hash(file).slots(keys)
        records = np.frombuffer(file.read(), RECORD_DTYPE)[slots]
    is_stored = records["fingerprint"] == _compute_fingerprints(keys)
    return {
        "doc_id": keys[is_stored],
        **{name: records[name][is_stored] for name in RECORD_DTYPE.names},
    }


def _fetch_tokens(folder: str, places: pa.Table) -> Columns:
    shard = places.slice(0, 1).to_pylist()[0]
    offsets = places["offset"].to_numpy()
    token_counts = places["n_tokens"].to_numpy()
    start = int(offsets.min())
    end = int((offsets + token_counts).max())
    token_ids = _read_ids(
        folder, shard["file"], shard["id_bytes"], start, end - start
    ).astype(TOKEN_ID_DTYPE)
    return {
        "doc_id": places["doc_id"],
        "start": shard["tokens_before"] + offsets,
        "n_tokens": token_counts,
        "ids": [
            token_ids[offset : offset + count].tobytes()
            for offset, count in zip(offsets - start, token_counts)
        ],
    }


def _read_perfect_hash(file: pa.NativeFile) -> PerfectHash:
    return PerfectHash.from_bytes(
        file.read(int.from_bytes(file.read(WORD_DTYPE.itemsize), "little"))
    )


def _read_ids(
    folder: str, file_name: str, id_bytes: int, offset: int, count: int
) -> np.ndarray:
    with _open(folder, file_name) as file:
        data = file.read_at(count * id_bytes, offset * id_bytes)
    return np.frombuffer(data, f"<u{id_bytes}", count)


def _write_unique_file(folder: str, stem: str, suffix: str, content) -> str:
    """Write ``content`` under a file name unique to this task attempt, and return that name."""
    file_name = f"{stem}-{uuid.uuid4().hex}.{suffix}"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(f"{path}/{file_name.rpartition('/')[0]}")
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        file.write(content)
    return file_name


def _open(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{file_name}")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
