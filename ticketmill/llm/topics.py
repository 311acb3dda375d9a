"""Assign pseudo-topic labels to unlabelled corpora.

The topic id is a short SimHash of a text's distinct content words, with each bit set by majority
vote. Texts that share many content words tend to share a topic. No training is needed, and a text's
topic is independent of the rest of the corpus. Topics are numeric ids without names.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from ticketmill.llm import arrays
from ticketmill.llm.words import TokenizedWords

TOPIC_BITS = 3

# Shorter words are mostly stop words, which indicate the language rather than the topic.
CONTENT_WORD_BYTES = 5


def assign_topics(words: TokenizedWords) -> np.ndarray:
    """Return a ``TOPIC_BITS``-bit topic id for each text, or 0 if it has no content words."""
    codes, vocabulary = words.encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), "\"'(),.:;!?"
    ).dictionary_encode()
    is_content = (
        pc.binary_length(normalized.dictionary).to_numpy() >= CONTENT_WORD_BYTES
    )
    codes = normalized.indices.to_numpy()[codes]
    vocab_size = max(len(is_content), 1)
    doc_word_keys = arrays.distinct(
        (words.owner * vocab_size + codes)[is_content[codes]]
    )
    bounds = np.searchsorted(doc_word_keys, np.arange(len(words.bounds)) * vocab_size)
    hashes = arrays.hash_strings(normalized.dictionary).astype(np.uint8)[
        doc_word_keys % vocab_size
    ]
    majority_bits = [
        2 * arrays.segment_sums(hashes >> bit & 1, bounds) > np.diff(bounds)
        for bit in range(TOPIC_BITS)
    ]
    return sum(is_set.astype(int) << bit for bit, is_set in enumerate(majority_bits))
