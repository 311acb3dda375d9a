"""Classify lines as good or bad with a linear-chain CRF and score documents by their good fraction.

Each line is scored on its own surface features and those of the adjacent lines. Labels are per
document, but low-quality documents also contain good lines. A per-line logistic regression
therefore relabels the lines that look good first, and the CRF is trained on the corrected labels.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.llm import arrays, crf
from ticketmill.llm.corpus import Columns, map_texts
from ticketmill.llm.examples import SampleLimit, sample_labelled_docs
from ticketmill.llm.words import TokenizedLines, TokenizedWords

log = logging.getLogger(__name__)

# ASCII character classes whose per-line ratios are features: uppercase letters, digits, prose
# punctuation, exclamation and question marks, and markup or table symbols.
CHARACTER_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\"'(),-.:;",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
SENTENCE_ENDS = list(b'.?"')

SCORES_SCHEMA = """score double, good_share double,
            bad_lines array<struct<start: long, end: long, probability: double>>"""


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and the logistic calibration that maps ``good_share`` to a document score."""

    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray

    def rate(self, texts: pa.Array) -> Columns:
        words = TokenizedWords(texts)
        lines = TokenizedLines(words)
        good_probs = self.line_marginals(lines, _line_features(words, lines))
        good_share = _good_share(lines, good_probs)
        score = 1 / (1 + np.exp(-_share_features(good_share) @ self.calibration))
        bad_indices = np.flatnonzero(good_probs < 0.5)
        bad_lines = arrays.build_struct_lists(
            np.searchsorted(bad_indices, lines.bounds),
            start=words.character_offsets(
                lines.starts[bad_indices], lines.owner[bad_indices]
            ),
            end=words.character_offsets(
                lines.ends[bad_indices], lines.owner[bad_indices]
            ),
            probability=1 - good_probs[bad_indices],
        )
        return {
            "score": score * (words.counts > 0),
            "good_share": good_share,
            "bad_lines": bad_lines,
        }

    def line_marginals(self, lines: TokenizedLines, features: np.ndarray) -> np.ndarray:
        is_first = arrays.run_start_mask(lines.owner)
        scores = _add_neighbour_features(features, is_first) @ self.weights
        return crf.marginals(scores, is_first, self.transitions)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    l2_penalty: float = 0.1,
    n_iter: int = 200,
) -> QualityModel:
    """Train a quality model on a sample of the labelled documents, capped by ``limit``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good). Null and conflicting labels are ignored.
    If either class is missing, as with empty inputs, every text with at least one word scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, limit)
    if len(sample["label"].unique()) < 2:
        log.warning(
            "the labels lack good or poor documents; all will get the same score"
        )
        sample = sample.slice(0, 0)
    is_good = sample["label"].to_numpy() == 1
    words = TokenizedWords(sample["text"])
    lines = TokenizedLines(words)
    features = _line_features(words, lines)
    is_first = arrays.run_start_mask(lines.owner)

    weak_labels = is_good[lines.owner]
    line_labels = weak_labels | (
        features
        @ crf.fit_logistic_regression(features, weak_labels, l2_penalty, n_iter)
        > 0
    )
    crf_params = crf.fit(
        _add_neighbour_features(features, is_first),
        line_labels,
        is_first,
        l2_penalty,
        n_iter,
    )

    good_probs = QualityModel(*crf_params, np.zeros(2)).line_marginals(lines, features)
    has_words = words.counts > 0
    share_features = _share_features(_good_share(lines, good_probs)[has_words])
    return QualityModel(
        *crf_params,
        crf.fit_logistic_regression(
            share_features, is_good[has_words], l2_penalty, n_iter
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``good_share``, ``bad_lines`` and ``good`` for each row.

    ``good_share`` is the length-weighted mean of the line marginals, and ``score`` increases with
    it. Both are 0 for null texts and texts without words. ``bad_lines`` offsets are in code points.
    Long texts are not truncated. Each row is scored on its text alone, even if its id is null or
    duplicated. Empty input returns no rows.
    """
    return map_texts(docs, model.rate, SCORES_SCHEMA).withColumn(
        "good", col("score") >= threshold
    )


def _line_features(words: TokenizedWords, lines: TokenizedLines) -> np.ndarray:
    """Compute one row of language-independent features per line, scaled to roughly [0, 3]."""
    word_ids, vocabulary = words.encode()
    line_ids = arrays.parent_indices(lines.word_bounds)
    n_words = np.diff(lines.word_bounds)
    word_lengths = words.ends - words.starts
    n_bytes = arrays.segment_sums(word_lengths, lines.word_bounds)
    vocab_size = max(len(vocabulary), 1)
    n_distinct = np.bincount(
        arrays.distinct(line_ids * vocab_size + word_ids) // vocab_size
    )
    n_adjacent_repeats = arrays.segment_sums(
        ~arrays.run_start_mask(word_ids, line_ids), lines.word_bounds
    )
    ratios = [
        *[
            lines.count(words.bytes_among(char_class)) / n_bytes
            for char_class in CHARACTER_CLASSES
        ],
        1 - n_distinct / n_words,
        n_adjacent_repeats / n_words,
        arrays.segment_sums(word_lengths == 1, lines.word_bounds) / n_words,
        arrays.segment_sums(
            (word_lengths == 2) | (word_lengths == 3), lines.word_bounds
        )
        / n_words,
    ]
    other_features = [
        np.ones(len(n_words)),
        np.log(n_words) / 2,
        np.log(n_bytes / n_words),
        3 * lines.repeated(),
        np.isin(words.data[words.ends[lines.word_bounds[1:] - 1] - 1], SENTENCE_ENDS),
    ]
    return np.array([*(3 * np.sqrt(ratios)), *other_features], np.float32).T


def _add_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, zero-padded at document boundaries."""
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features * ~is_first[:, None], -1, axis=0)
    return np.hstack([features, prev_features, next_features])


def _good_share(lines: TokenizedLines, good_probs: np.ndarray) -> np.ndarray:
    lengths = lines.ends - lines.starts
    return arrays.segment_sums(
        good_probs * lengths, lines.bounds
    ) / arrays.segment_sums(lengths, lines.bounds).clip(1)


def _share_features(share: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(share)), np.log((share + 0.01) / (1.01 - share))]
    )
