"""Tag toxic spans with a linear-chain CRF over tokens, and score documents by its marginals.

The CRF is trained on token labels, taken from annotated spans where available. For documents with
only a document-level label, toxic tokens are inferred from triggers: words or stems that have a
high, statistically significant lift in toxic documents and do not merely co-occur with a much
stronger trigger.

Words can be ambiguous, so a calibration from token marginals to document scores is also fitted.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.llm import arrays, crf
from ticketmill.llm.corpus import (
    Columns,
    filter_documents,
    map_texts,
    deduplicate_by_key,
)
from ticketmill.llm.examples import SampleLimit, sample_labelled_docs
from ticketmill.llm.hyperminhash import build_shingle_sets, build_sketches
from ticketmill.llm.words import WHITE_SPACE, TokenizedWords, batch_ranges

log = logging.getLogger(__name__)

SEPARATORS = WHITE_SPACE + string.punctuation.encode()

# Non-ASCII punctuation to trim from both ends of each word.
UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"

# Character slices used as token features: the full word, progressively shorter stems, and the
# suffix. All but the suffix are candidate triggers for a document's label.
FEATURE_SLICES = [(0, None), (0, 8), (0, 6), (0, 5), (0, 4), (-4, None)]
NUM_TRIGGER_SLICES = len(FEATURE_SLICES) - 1

# A trigger must be at least MIN_LIFT times as frequent in toxic documents as in non-toxic ones,
# and be among the strongest features in at least MIN_DOCUMENTS toxic documents.
MIN_LIFT = 8
MIN_DOCUMENTS = 2

# A text's toxic mass is the sum of its squared marginals, so a high-confidence token counts in full
# while thousands of low-probability tokens add little. Scores for a mass below this value are
# shrunk towards 0 regardless of the calibration.
MASS_SMOOTHING = 0.01

# Number of LSH bands, each a pair of sketch registers. Examples with the same label that match on
# any band are near-duplicates and count once.
DEDUP_BANDS = 3

SCORES_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF and its score ``calibration``. ``features`` holds hashes in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    calibration: np.ndarray

    def marginals(self, tokens: TokenizedWords) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        word_ids, hashes = _token_features(tokens)
        weights = np.zeros(hashes.shape)
        is_known = arrays.isin_sorted(hashes.ravel(), self.features).reshape(
            hashes.shape
        )
        weights[is_known] = self.weights[
            np.searchsorted(self.features, hashes[is_known])
        ]
        scores = (self.bias + weights.sum(axis=1))[word_ids]
        return crf.marginals(
            scores, arrays.run_start_mask(tokens.owner), self.transitions
        )

    def tag(self, texts: pa.Array, threshold: float) -> Columns:
        """Return each text's score and its spans of tokens with marginals >= ``threshold``."""
        tokens = TokenizedWords(texts, SEPARATORS)
        token_probs = self.marginals(tokens)
        mass = arrays.segment_sums(token_probs**2, tokens.bounds)
        odds_against = np.exp(
            -_calibration_features(mass, tokens.counts) @ self.calibration
        )
        score = mass / (mass + MASS_SMOOTHING) / (1 + odds_against)
        run_starts, run_ends = arrays.find_true_runs(
            token_probs >= threshold, tokens.owner
        )
        doc_indices = tokens.owner[run_starts]
        spans = arrays.build_struct_lists(
            np.searchsorted(run_starts, tokens.bounds),
            start=tokens.character_offsets(tokens.starts[run_starts], doc_indices),
            end=tokens.character_offsets(tokens.ends[run_ends - 1], doc_indices),
            probability=np.maximum.reduceat(token_probs, run_starts),
        )
        return {"score": score, "spans": spans}


def train_toxicity_tagger(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    penalty: float = 0.05,
    passes: int = 40,
) -> ToxicityTagger:
    """Fit a tagger on a sample of the labelled documents, capped by ``sample_limit``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic), and optionally ``spans`` with ``start``
    and ``end`` in code points. Null and conflicting labels are ignored. If there are no toxic
    tokens to train on, e.g. with empty inputs, the tagger scores every document as non-toxic.
    """
    span_columns = ["spans"] if "spans" in labels.columns else []
    tagger = _fit_tagger(
        sample_labelled_docs(docs, labels, sample_limit, span_columns), penalty, passes
    )
    arrays.release_memory()
    return tagger


def score_toxicity(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score``, toxic ``spans`` in code points and a ``toxic`` flag per row.

    Null texts and texts without tokens score 0. Long texts are not truncated. Each row is scored
    on its text alone, even if its id is null or duplicated. Empty input yields no rows.
    """
    scored = map_texts(docs, lambda texts: tagger.tag(texts, threshold), SCORES_SCHEMA)
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = 0.3
) -> DataFrame:
    """Apply :func:`deduplicate_by_key` and return the full rows that score below ``threshold``."""
    docs = deduplicate_by_key(docs)
    return filter_documents(
        docs, score_toxicity(docs, tagger, threshold).filter("NOT toxic")
    )


def _fit_tagger(sample: pa.Table, penalty: float, passes: int) -> ToxicityTagger:
    sample = sample.filter(
        _non_duplicate_mask(sample["text"], sample["label"].to_numpy())
    )
    tokens = TokenizedWords(sample["text"], SEPARATORS)
    word_ids, hashes = _token_features(tokens)
    features, columns = np.unique(hashes, return_inverse=True)

    labels = sample["label"].to_numpy() == 1
    token_labels = _infer_toxic_tokens(tokens, word_ids, columns, labels)
    if "spans" in sample.column_names:
        _apply_span_labels(token_labels, tokens, sample["spans"].to_pylist())
    if not token_labels.any():
        log.warning("the labels point to no toxic token; every document will pass")
        return ToxicityTagger(
            features[:0], np.zeros(0), -np.inf, np.zeros((2, 2)), np.zeros(3)
        )

    matrix = _TokenMatrix(word_ids, columns, len(features))
    is_doc_start = arrays.run_start_mask(tokens.owner)
    weights, transitions = crf.fit(
        matrix, token_labels, is_doc_start, penalty, passes, rests_in_0=True
    )
    feature_mask = np.abs(weights[:-1]) > 0.01
    tagger = ToxicityTagger(
        features[feature_mask],
        weights[:-1][feature_mask],
        weights[-1],
        transitions,
        np.zeros(3),
    )
    mass = arrays.segment_sums(tagger.marginals(tokens) ** 2, tokens.bounds)
    return replace(
        tagger,
        calibration=_fit_calibration(
            _calibration_features(mass, tokens.counts), labels
        ),
    )


def _calibration_features(mass: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(mass)), np.log(mass + MASS_SMOOTHING), np.log1p(lengths / 100)]
    )


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the calibration weights, constrained so that text length can only lower a score."""
    mean_log_length = features[:, 2].mean()
    bias, mass_weight, length_weight = crf.fit_logistic_regression(
        features - [0, 0, mean_log_length], labels, 1.0, 200
    )
    if length_weight > 0:
        return np.append(
            crf.fit_logistic_regression(features[:, :2], labels, 1.0, 200), 0
        )
    return np.array(
        [bias - length_weight * mean_log_length, mass_weight, length_weight]
    )


class _TokenMatrix:
    """A sparse token-by-feature matrix that stores one row per distinct word.

    The last feature is the intercept. Features that occur in only one token get no gradient, so
    those tokens act as proxies for out-of-vocabulary words.
    """

    __array_ufunc__ = None

    def __init__(self, word_ids: np.ndarray, columns: np.ndarray, num_features: int):
        self._codes, self._columns = word_ids, columns
        self.shape = (len(word_ids), num_features + 1)
        self._recurs = self._totals(np.ones(len(word_ids))) > 1

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return (weights[self._columns].sum(axis=1) + weights[-1])[self._codes]

    def __rmatmul__(self, residuals: np.ndarray) -> np.ndarray:
        return self._totals(residuals) * self._recurs

    def _totals(self, values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(self._codes, values, len(self._columns))
        repeated_totals = np.repeat(word_totals, self._columns.shape[1])
        return np.append(
            np.bincount(self._columns.ravel(), repeated_totals), word_totals.sum()
        )


def _token_features(tokens: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's vocabulary index and a row of feature hashes per vocabulary word."""
    word_ids, vocabulary = tokens.encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), UNICODE_PUNCTUATION
    ).dictionary_encode()
    columns = []
    for seed, (start, stop) in enumerate(FEATURE_SLICES):
        slices = pc.utf8_slice_codeunits(
            normalized.dictionary, start, stop
        ).dictionary_encode()
        columns.append(
            arrays.hash_strings(slices.dictionary, seed)[slices.indices.to_numpy()]
        )
    return normalized.indices.to_numpy().astype(np.int64)[word_ids], np.column_stack(
        columns
    )


def _non_duplicate_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Mask out near-duplicates of earlier examples, whose words would all look like triggers."""
    bands = np.zeros((len(labels), DEDUP_BANDS), np.int64)
    for offset, length in batch_ranges(texts):
        registers = build_sketches(*build_shingle_sets(texts.slice(offset, length), 5))
        bands[offset : offset + length] = registers.view("<u4")[:, :DEDUP_BANDS]
    is_first_occurrence = np.ones(len(labels), bool)
    for band in bands.T:
        _, first_indices, bucket_ids = np.unique(
            2 * band + labels, return_index=True, return_inverse=True
        )
        is_first_occurrence &= first_indices[bucket_ids] == np.arange(len(labels))
    return is_first_occurrence


def _infer_toxic_tokens(
    tokens: TokenizedWords,
    word_ids: np.ndarray,
    columns: np.ndarray,
    doc_labels: np.ndarray,
) -> np.ndarray:
    """Infer token labels by finding the trigger tokens in documents labelled toxic."""
    if doc_labels.all() or not doc_labels[tokens.owner].any():
        return np.zeros(len(tokens), bool)
    num_features = columns.max() + 1
    # Within a document, count each word once and each stem once per distinct word that has it.
    doc_indices, doc_word_ids = np.divmod(
        arrays.distinct(tokens.owner * len(columns) + word_ids), len(columns)
    )
    candidates = columns[:, :NUM_TRIGGER_SLICES]
    in_toxic_doc = doc_labels[doc_indices]

    def count_features(selected_word_ids: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(selected_word_ids, minlength=len(columns))
        return np.bincount(
            candidates.ravel(), np.repeat(word_counts, NUM_TRIGGER_SLICES), num_features
        )

    support = np.maximum(count_features(doc_word_ids), 1)
    toxic_rate = np.clip(
        count_features(doc_word_ids[in_toxic_doc]) / support, 1e-9, 1 - 1e-9
    )
    base_rate = np.clip(in_toxic_doc.mean(), 1e-9, 1 - 1e-9)
    has_min_lift = toxic_rate / base_rate >= MIN_LIFT * (1 - toxic_rate) / (
        1 - base_rate
    )

    # Correct for multiple comparisons: the likelihood ratio against the base rate must exceed the
    # number of features with at least the same support.
    divergence = toxic_rate * np.log(toxic_rate / base_rate) + (
        1 - toxic_rate
    ) * np.log((1 - toxic_rate) / (1 - base_rate))
    num_comparisons = num_features - np.searchsorted(np.sort(support), support)
    strength = (
        support
        * divergence
        * (has_min_lift & (support * divergence > np.log(num_comparisons)))
    )

    # Discard a stem that is weaker than a longer stem or word extending it, as its signal comes
    # from that extension.
    max_extension_strength = np.zeros(num_features)
    running_max = np.maximum.accumulate(strength[candidates[:, :-1]], axis=1)
    np.maximum.at(
        max_extension_strength, candidates[:, 1:].ravel(), running_max.ravel()
    )
    strength[strength < max_extension_strength] = 0

    in_toxic_doc &= strength[candidates].any(axis=1)[doc_word_ids]
    doc_indices = np.repeat(doc_indices[in_toxic_doc], NUM_TRIGGER_SLICES)
    feature_ids = candidates[doc_word_ids[in_toxic_doc]].ravel()
    max_doc_strength = np.zeros(len(doc_labels))
    np.maximum.at(max_doc_strength, doc_indices, strength[feature_ids])
    is_dominant = strength[feature_ids] > max_doc_strength[doc_indices] / 2
    dominant_features = (
        arrays.distinct(
            doc_indices[is_dominant] * num_features + feature_ids[is_dominant]
        )
        % num_features
    )
    is_trigger = np.bincount(dominant_features, minlength=num_features) >= MIN_DOCUMENTS
    is_trigger_word = is_trigger[columns].any(axis=1) & has_min_lift[columns[:, 0]]
    return is_trigger_word[word_ids] & doc_labels[tokens.owner]


def _apply_span_labels(
    token_labels: np.ndarray, tokens: TokenizedWords, spans: list[list[dict] | None]
) -> None:
    """Overwrite the inferred token labels in place for documents with annotated spans."""
    starts = tokens.character_offsets(tokens.starts, tokens.owner)
    ends = tokens.character_offsets(tokens.ends, tokens.owner)
    for doc_start, doc_end, doc_spans in zip(
        tokens.bounds[:-1], tokens.bounds[1:], spans
    ):
        if doc_spans is not None:
            doc_slice = slice(doc_start, doc_end)
            token_labels[doc_slice] = False
            for span in doc_spans:
                if span and None not in (span["start"], span["end"]):
                    token_labels[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                        ends[doc_slice] > span["start"]
                    )
