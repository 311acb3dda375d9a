"""Convert texts to token ids with the ``tokenizers`` library, encoding each distinct word once.

Common BPE tokenizers never merge across word boundaries, so a text's ids are the concatenation of
its segments' ids, and most segments can be served from a cache.
"""

from __future__ import annotations

import os
import string
from copy import copy
from functools import cached_property
from pathlib import Path
from struct import pack
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ticketmill.llm import arrays
from ticketmill.llm.lexicon import StringCache
from ticketmill.llm.words import WHITE_SPACE

TOKEN_ID_DTYPE = np.dtype("<u4")

# Uses about 30 MB of memory per worker.
MAX_CACHED_SEGMENTS = 500_000
MAX_CACHED_SEGMENT_BYTES = 32
SEGMENTS_PER_CALL = 256

# Byte classes used to detect segment boundaries.
OTHER, SPACE, ALPHANUMERIC, PUNCTUATION = range(4)
BYTE_CLASSES = {
    **dict.fromkeys(WHITE_SPACE, SPACE),
    **dict.fromkeys((string.ascii_letters + string.digits).encode(), ALPHANUMERIC),
    **dict.fromkeys(b"!#$%&*,.:;?", PUNCTUATION),
}

# Non-ASCII whitespace, which may merge with the following whitespace into a single token.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# If segmenting this text changes its token ids, the encoder falls back to encoding whole texts.
PROBE_TEXT = (
    "It's 12.50, isn't it?\n\n  Yes:\tof the Straße. \r\nend.Next,word!! a\u00a0 b c"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes whole texts and appends ``end_id`` to each.

    The tokenizer file is read on the driver and shipped with the tasks. No special tokens are
    added, and any that appear in a text are encoded as plain text to prevent token injection.
    """

    def __init__(self, file: str, end_id: int):
        self._end = pack("<I", end_id)
        self._state = SimpleNamespace(
            value={"definition": Path(file).read_text(encoding="utf-8")}
        )

    def for_tasks(self, spark: SparkSession) -> Encoder:
        """Return a copy whose segment cache persists across tasks.

        Its state is a broadcast variable, which each Python worker loads once and reuses.
        """
        encoder = copy(self)
        definition = self._state.value["definition"]
        encoder._state = spark.sparkContext.broadcast({"definition": definition})
        return encoder

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds within them."""
        data, text_bounds = arrays.unpack_binary(texts, np.uint8)
        split_offsets = (
            _segment_bounds(data, text_bounds) if self._splits_safely else text_bounds
        )
        segments = (
            arrays.pack_binary(data, split_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        vocabulary = segments.dictionary
        end_token = pa.array([self._end], pa.large_binary())
        encoded = pa.concat_arrays([self._look_up(vocabulary), end_token])

        text_ends = np.searchsorted(split_offsets, text_bounds[1:], "right") - 1
        codes = np.insert(segments.indices.to_numpy(), text_ends, len(vocabulary))
        ids, bounds = arrays.unpack_binary(encoded.take(codes), TOKEN_ID_DTYPE)
        return ids, bounds[np.append(0, text_ends) + np.arange(len(text_bounds))]

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._state.value
        if "tokenizer" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = state["tokenizer"] = Tokenizer.from_str(state["definition"])
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return state["tokenizer"]

    @cached_property
    def _splits_safely(self) -> bool:
        data = np.frombuffer(PROBE_TEXT.encode(), np.uint8)
        segments = arrays.pack_binary(
            data, _segment_bounds(data, np.array([0, len(data)]))
        )
        encoded_segments = self._tokenize(segments.view(pa.large_string()).to_pylist())
        return [b"".join(encoded_segments)] == self._tokenize([PROBE_TEXT])

    def _look_up(self, segments: pa.Array) -> pa.Array:
        state = self._state.value
        if "known" not in state:
            state["known"] = StringCache(MAX_CACHED_SEGMENTS, MAX_CACHED_SEGMENT_BYTES)
        return state["known"].values(segments, self._tokenize_all)

    def _tokenize_all(self, segments: pa.Array) -> pa.Array:
        segments = segments.to_numpy(zero_copy_only=False)
        encoded = []
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            encoded += self._tokenize(
                segments[start : start + SEGMENTS_PER_CALL].tolist()
            )
        return pa.array(encoded, pa.large_binary())

    def _tokenize(self, segments) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        return [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]


def _segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split ``data`` into segments.

    Splits occur between texts, before whitespace, and before punctuation after a letter or digit.
    """
    lookup_table = bytes(BYTE_CLASSES.get(byte, OTHER) for byte in range(256))
    byte_classes = np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (next_class == SPACE) & (prev_class != SPACE)
    is_boundary[1:-1] |= (next_class == PUNCTUATION) & (prev_class == ALPHANUMERIC)

    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = sum(
        data.take(multibyte_ends - 1 - k, mode="clip").astype(int) << 8 * k
        for k in range(3)
    )
    utf8_spaces = [int.from_bytes(chr(space).encode()) for space in UNICODE_SPACES]
    is_boundary[
        multibyte_ends[
            np.isin(suffixes, utf8_spaces) | np.isin(suffixes & 0xFFFF, utf8_spaces)
        ]
    ] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
