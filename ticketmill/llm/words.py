"""Vectorized word and line tokenization for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ticketmill.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NEWLINE = ord("\n")

# Processing a batch uses tens of times its size in memory.
BATCH_BYTES = 2 << 20


def batch_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, length)`` for batches of about ``BATCH_BYTES``, without splitting a text."""
    _, bounds = arrays.unpack_binary(texts, np.uint8)
    starts = np.flatnonzero(arrays.run_start_mask(bounds[:-1] // BATCH_BYTES))
    yield from zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


class TokenizedWords:
    """A batch of texts split into words on the ASCII ``separators``.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a newline, and ``text_bounds``
    holds their offsets. Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``.
    ``bounds`` and ``counts`` give each text's word index range and word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_bounds = arrays.unpack_binary(texts, np.uint8)
        self.data = np.insert(data, text_bounds[1:], NEWLINE)
        self.text_bounds = text_bounds + np.arange(len(text_bounds))
        self.inside = ~self.bytes_among(separators + b"\n")
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = arrays.parent_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that match any of the ASCII ``characters``."""
        lookup_table = bytes(byte in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that start a code point."""
        return self.data & 0xC0 != 0x80

    def character_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(~self.character_starts())
        text_starts = self.text_bounds[text_indices]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - num_continuations

    def strings(self) -> pa.Array:
        bounds = arrays.bounds_from_sizes(self.ends - self.starts)
        return arrays.pack_binary(self.data[self.inside], bounds).view(
            pa.large_string()
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        codes, vocabulary = self.encode()
        return arrays.hash_strings(vocabulary)[codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - size + 1, 0)
        )


class TokenizedLines:
    """The lines of a batch that contain at least one word.

    ``starts``, ``ends``, ``owner`` and ``bounds`` work as in :class:`TokenizedWords`.
    """

    def __init__(self, words: TokenizedWords):
        self._data = words.data
        newline_offsets = np.flatnonzero(words.data == NEWLINE)
        starts = np.append(0, newline_offsets + 1)
        first_words = np.searchsorted(words.starts, starts)
        has_words = np.diff(first_words) > 0
        self.starts = starts[:-1][has_words]
        self.ends = newline_offsets[has_words]
        self.word_bounds = np.append(first_words[:-1][has_words], len(words))
        self.bounds = np.searchsorted(self.starts, words.text_bounds)
        self.owner = arrays.parent_indices(self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each line. The mask must exclude whitespace."""
        return arrays.segment_sums(mask, np.append(self.starts, len(mask)))

    def repeated(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        data = self._data.tobytes()
        first_seen: dict[tuple[int, bytes], int] = {}
        spans = enumerate(
            zip(self.owner.tolist(), self.starts.tolist(), self.ends.tolist())
        )
        first_indices = [
            first_seen.setdefault((text_index, data[start:end]), i)
            for i, (text_index, start, end) in spans
        ]
        return np.array(first_indices, np.int64) < np.arange(len(first_indices))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for the window of ``size`` hashes at each index in ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(arrays.hash_multipliers(size)):
        total += hashes[offset:][starts] * multiplier
    return arrays.mix64(total)
