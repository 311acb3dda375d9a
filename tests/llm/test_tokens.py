import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.expectations import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from ticketmill.llm import queries
from ticketmill.llm.best_fit import plan_best_fit
from ticketmill.llm.corpus import read_table
from ticketmill.llm.packing import build_sequences
from ticketmill.llm.perfect_hash import PerfectHash
from ticketmill.llm.token_store import TokenReader, TokenStore
from ticketmill.llm.tokenizing import Encoder, get_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


@cache
def encoder(name):
    return Encoder(get_tokenizer_path(name), 1)


@cache
def tokenizer(name):
    loaded = Tokenizer.from_file(get_tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


def encode_text(text, name, end_id=1):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from a reference best-fit decreasing implementation."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def sample_texts(spark, sample):
    return to_sorted_tuples(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZ9 \n\t\r.,!'$s\x1c\x85\xa0 　̸́éΣİ😀", "'ll", "  "]
)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    ids, bounds = encoder(name).encode(pa.array(texts))
    assert [list(part) for part in np.split(ids, bounds[1:-1])] == [
        encode_text(t, name) for t in texts
    ]


def test_prefix_space_tokenizer_encodes_texts_without_segmenting(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(f"{tmp_path}/other.json")
    texts = ["", "one,two\nthree", "", ""]
    ids, bounds = Encoder(f"{tmp_path}/other.json", 1).encode(pa.array(texts))
    expected = [[*prefix_tokenizer.encode(text).ids, 1] for text in texts]
    assert [list(part) for part in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=200))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    loads = Counter()
    for step in plan_best_fit(Counter(lengths), 32):
        for item in range(step.items):
            bin_id = step.first_bin + item // step.per_bin
            assert loads[bin_id] == step.offset + item % step.per_bin * step.length
            loads[bin_id] += step.length
    assert sorted(loads.values()) == best_fit_loads(lengths, 32)


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    assert (
        len(plan_best_fit({n: rng.randrange(2 * 10**9) for n in range(1, 1025)}, 1024))
        < 10_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_best_fit({9: 1}, 8)


def test_best_fit_packing_matches_reference_on_sample(spark, sample):
    expected = []
    for doc_id, text in sample_texts(spark, sample):
        ids = encode_text(text, BYTE_LEVEL, 2)
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            checksum = zlib.crc32(as_bytes(ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    rows = to_sorted_tuples(queries.best_fit_packing(spark, sample))
    assert [row[:5] for row in rows] == expected

    loads = []
    for _, group in groupby(sorted(rows, key=lambda row: row[5:]), lambda row: row[5]):
        offsets, lengths = zip(*[(row[6], row[3]) for row in group])
        *starts, load = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        loads.append(load)
    assert sorted(loads) == best_fit_loads([row[3] for row in rows], 1024)


def test_packed_sequences_round_trip_edge_case_documents(odd, no_documents):
    fresh_encoder = Encoder(get_tokenizer_path(BYTE_LEVEL), 1)
    pieces = sorted(
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in build_sequences(odd, fresh_encoder, 64).collect()
        for piece in row.pieces
    )
    actual = [
        b"".join(ids for *_, ids in group)
        for _, group in groupby(pieces, lambda row: row[0])
    ]
    assert actual == [
        as_bytes(encode_text(text, BYTE_LEVEL)) for text in EDGE_CASE_TEXTS
    ]
    assert build_sequences(no_documents, fresh_encoder, 64).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count) * 7919 - 50_000
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 4 * count + 400


def test_token_store_matches_reference_on_sample(spark, sample):
    expected, start = [], 0
    for doc_id, text in sample_texts(spark, sample):
        ids = encode_text(text, WORD_LEVEL)
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert to_sorted_tuples(queries.token_store(spark, sample)) == expected


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_and_lookups_match_only_known_keys(
    spark, tmp_path, end_id, id_type
):
    texts = {7 * i - 100: random_text(i, i % 9) for i in range(300)}
    expected = {
        doc_id: encode_text(text, WORD_LEVEL, end_id) for doc_id, text in texts.items()
    }
    folder = f"{tmp_path}/a store"
    store = TokenStore(spark, folder)
    store.write(
        documents(spark, texts), Encoder(get_tokenizer_path(WORD_LEVEL), end_id), 50, 16
    )
    shards = [
        np.fromfile(path, id_type) for path in sorted(Path(folder).glob("ids/*.bin"))
    ]
    assert list(np.concatenate(shards)) == [
        token for ids in expected.values() for token in ids
    ]

    # Simulate an orphaned shard left by a failed task.
    Path(folder, "ids", f"{0:016x}-lost.bin").write_bytes(b"\xff" * 8)
    reader = TokenReader(folder)
    assert {doc_id: list(reader[doc_id]) for doc_id in texts} == expected
    for missing_id in range(-99, 300, 7):
        with pytest.raises(KeyError):
            reader[missing_id]
    keys_df = spark.createDataFrame([(-100,), (5,), (5,), (6,), (None,)], "doc_id LONG")
    result_df = store.read(keys_df).select("doc_id", "ids")
    assert to_sorted_tuples(result_df) == [
        (doc_id, as_bytes(expected[doc_id])) for doc_id in (-100, 5)
    ]


def test_token_store_round_trips_edge_case_documents(
    spark, odd, no_documents, tmp_path, configured
):
    fresh_encoder = Encoder(get_tokenizer_path(WORD_LEVEL), 1)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored = to_sorted_tuples(
            TokenStore(spark, f"{tmp_path}/odd").write(odd, fresh_encoder, 10).read()
        )
    ids = [encode_text(text, WORD_LEVEL) for text in EDGE_CASE_TEXTS]
    starts = accumulate(map(len, ids), initial=0)
    assert stored == list(
        zip(range(len(ids)), starts, map(len, ids), map(as_bytes, ids))
    )
    assert (
        TokenStore(spark, f"{tmp_path}/none")
        .write(no_documents, fresh_encoder)
        .read()
        .isEmpty()
    )
