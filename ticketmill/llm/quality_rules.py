"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled documents are split in two. The smaller split is used to fit the cutoffs that best
separate poor from good documents. The rest is a holdout: in each stratum, all cutoffs are relaxed
together until an exact binomial test shows they reject at most a given fraction of good documents.

Two multiple-testing corrections make this hold for all strata at once (Angelopoulos et al., "Learn
then Test"): a Bonferroni correction across strata, and fixed-sequence testing within each, from
loose to strict, stopping at the first failure. A stratum whose holdout is too small to reach
significance gets no cutoffs, and only the base rules apply to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lead,
    lit,
    log,
    when,
)

from ticketmill.functions.columns import aliased_columns
from ticketmill.llm import arrays, binomial
from ticketmill.llm.corpus import Columns, map_groups, map_texts
from ticketmill.llm.examples import get_consistent_labels, assign_fold
from ticketmill.llm.words import TokenizedLines, TokenizedWords, window_hashes
from ticketmill.operators.joins import join_dimension
from ticketmill.storage import materialize

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPEAT_WINDOW = 5

SIGNALS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
             n_lines long, n_capitals long"""

BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The metric for each rule. Higher values mean lower quality.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
}

# Cutoffs are powers of GRID_RATIO with exponents within +/-GRID_LIMIT: from 0.00006 to 17,000.
GRID_RATIO = 1.05
GRID_LIMIT = 200

# One fold is used to fit the cutoffs; the others form the holdout.
FOLDS = 3

CERTIFICATE_SCHEMA = """stratum string, slack int, good_documents long, good_rejected long,
                 false_rejection_bound double"""


@dataclass(frozen=True)
class Cutoffs:
    """The proposed grid step for each selected rule, and one ``certificates`` row per stratum.

    A certificate holds the ``slack`` added to all steps (null if no value passed the test) and the
    holdout's ``good_documents``, ``good_rejected`` and ``false_rejection_bound``.
    """

    steps: dict[str, int]
    certificates: DataFrame

    def report(self) -> DataFrame:
        """Return the certificates with each rule's cutoff: the highest value that passes."""
        relaxed_steps = {rule: col("slack") + step for rule, step in self.steps.items()}
        return self.certificates.withColumns(
            {rule: F.pow(GRID_RATIO, relaxed_steps[rule]) for rule in relaxed_steps}
        )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` as a string, the ``SIGNALS_SCHEMA`` columns and ``base_failed``."""
    stratum_col = coalesce(col(stratum).cast("string"), lit("")).alias("stratum")
    signals = map_texts(
        docs, _compute_text_signals, SIGNALS_SCHEMA, ["doc_id", stratum_col]
    )
    return signals.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    false_rejection: float = 0.05,
    error: float = 0.05,
) -> Cutoffs:
    """Calibrate cutoffs on all ``labels``, which have ``doc_id`` and ``label`` (1 for good).

    With probability ``1 - error``, the cutoffs reject at most a ``false_rejection`` fraction of the
    good documents that pass the base rules in every stratum, provided the labelled documents are a
    random sample. Null and conflicting labels are ignored.
    """
    if not (0 < false_rejection < 1 and 0 < error < 1):
        raise ValueError("false_rejection and error must lie between 0 and 1")
    passing = signals.filter("NOT base_failed")
    labelled = materialize(
        passing.join(get_consistent_labels(labels), "doc_id").distinct()
    )
    steps = _propose_cutoffs(labelled.filter(assign_fold(FOLDS) == 0))

    holdout = labelled.filter((assign_fold(FOLDS) != 0) & (col("label") == 1))
    excess_steps = [_grid_step(rule) - step for rule, step in steps.items()]
    required_slack = array_max(array(lit(0), *excess_steps)).alias("slack")
    counts = materialize(holdout.groupBy("stratum", required_slack).count())
    n_strata = max(counts.select("stratum").distinct().count(), 1)
    certify = partial(_certify_stratum, false_rejection, error / n_strata)
    return Cutoffs(
        steps, materialize(map_groups(counts, ["stratum"], certify, CERTIFICATE_SCHEMA))
    )


def apply_cutoffs(signals: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if all calibrated and base rules pass."""
    violations = [
        when(~col("base_failed") & (_grid_step(rule) > col("slack") + step), rule)
        for rule, step in cutoffs.steps.items()
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return (
        join_dimension(
            signals, cutoffs.certificates.select("stratum", "slack"), "stratum"
        )
        .select(*signals.columns, failed_rules.alias("failed_rules"))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def evaluate_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Compute signals once, run :func:`calibrate_cutoffs` on labelled rows, and evaluate all rows.

    A null text has no words and fails the base rules. Long texts are not truncated. A null stratum
    becomes the empty string. Rows with null or duplicate ids are still evaluated, but duplicate rows
    count as one example. Without labels only the base rules apply, and empty input returns no rows.
    """
    signals = materialize(compute_quality_signals(docs, stratum))
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, false_rejection, error)
    )


def _compute_text_signals(texts: pa.Array) -> Columns:
    words = TokenizedWords(texts)
    lines = TokenizedLines(words)
    codes, vocabulary = words.encode()
    starts = words.window_starts(REPEAT_WINDOW)
    doc_word_hashes = arrays.mix64(
        (words.owner * len(vocabulary) + codes).astype(np.uint64)
    )
    ngram_hashes = window_hashes(doc_word_hashes, starts, REPEAT_WINDOW)
    starts = starts[
        arrays.isin_sorted(ngram_hashes, arrays.find_duplicates(ngram_hashes))
    ]
    is_repeat = arrays.interval_mask(starts, starts + REPEAT_WINDOW, len(words))
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(
            words.inside & words.character_starts(), words.text_bounds
        ),
        "n_symbols": arrays.segment_sums(words.bytes_among(SYMBOLS), words.text_bounds),
        "n_dup_lines": arrays.segment_sums(lines.repeated(), lines.bounds),
        "n_repeat_words": arrays.segment_sums(is_repeat, words.bounds),
        "n_lines": np.diff(lines.bounds),
        "n_capitals": arrays.segment_sums(
            words.bytes_among(CAPITALS), words.text_bounds
        ),
    }


def _grid_step(rule: str) -> Column:
    """Return the lowest grid step whose cutoff is at least the document's value for ``rule``."""
    step_expr = f"ceil(log({GRID_RATIO}, if(n_words > 0, {RULES[rule]}, 0)))"
    return expr(f"int(least({GRID_LIMIT}, greatest(-{GRID_LIMIT}, {step_expr})))")


def _propose_cutoffs(examples: DataFrame) -> dict[str, int]:
    """Return the grid step for each rule with a positive gain.

    Rules are selected greedily, each scored on the examples that pass the earlier rules, so that
    none rejects good documents just to catch poor ones that are already filtered out.
    """
    steps: dict[str, int] = {}
    while remaining_rules := [rule for rule in RULES if rule not in steps]:
        best = _find_best_cutoff(examples, remaining_rules)
        if best is None:
            break
        steps[best.rule] = best.cut
        examples = examples.filter(_grid_step(best.rule) <= best.cut)
    return steps


def _find_best_cutoff(examples: DataFrame, rules: list[str]) -> Row | None:
    """Return the ``rule`` and grid step ``cut`` with the highest positive gain, or None.

    Gain is the number of poor documents rejected minus the number of good ones. The cutoff is the
    midpoint between the highest accepted value and the lowest rejected one.
    """
    steps = examples.select("label", *[_grid_step(rule).alias(rule) for rule in rules])
    step_gains = (
        steps.unpivot("label", rules, "rule", "step")
        .groupBy("rule", "step")
        .agg(*aliased_columns(gain="sum(1 - 2 * label)"))
    )
    desc_window = Window.partitionBy("rule").orderBy(desc("step"))
    values = [
        F.pow(GRID_RATIO, step)
        for step in (col("step"), lead("step").over(desc_window))
    ]
    midpoint_step = floor(log(GRID_RATIO, (values[0] + values[1]) / 2))
    cumulative_gain = F.sum("gain").over(desc_window)
    candidates = step_gains.select(
        "rule", cumulative_gain.alias("gain"), midpoint_step.alias("cut")
    )
    valid_candidates = candidates.filter("gain > 0 AND cut IS NOT NULL")
    return valid_candidates.orderBy(desc("gain"), "rule", desc("cut")).first()


def _certify_stratum(false_rejection: float, error: float, counts: pa.Table) -> Columns:
    """Compute a stratum's certificate from its counts of good documents by required slack."""
    slack_histogram = np.bincount(
        counts["slack"].to_numpy(), counts["count"].to_numpy()
    ).astype(np.int64)
    n_good = int(slack_histogram.sum())
    certified_slack, n_rejected = None, 0
    for slack in reversed(range(len(slack_histogram))):
        n_exceeding = int(slack_histogram[slack + 1 :].sum())
        if binomial.binomial_cdf(n_exceeding, n_good, false_rejection) > error:
            break
        certified_slack, n_rejected = slack, n_exceeding
    upper_bound = (
        0.0
        if certified_slack is None
        else binomial.clopper_pearson_upper_bound(n_rejected, n_good, error)
    )
    return {
        "stratum": counts["stratum"][:1],
        "slack": [certified_slack],
        "good_documents": [n_good],
        "good_rejected": [n_rejected],
        "false_rejection_bound": [upper_bound],
    }
