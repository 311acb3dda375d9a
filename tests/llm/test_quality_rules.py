import math
from collections import Counter

import numpy as np
import pytest

from tests.expectations import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, split_words
from ticketmill.llm import binomial, queries
from ticketmill.llm.corpus import read_table
from ticketmill.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    evaluate_documents,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def make_signals(spark, rows):
    """Build signals and labels from (doc_id, stratum, label, n_symbols), fixing other signals."""
    schema = "doc_id LONG, stratum STRING, label INT, n_symbols LONG"
    df = spark.createDataFrame(rows, schema)
    constants = (
        "1000L n_words, 5000L word_chars, 0L n_dup_lines, 0L n_repeat_words, 9L n_lines"
    )
    columns = [*constants.split(","), "0L n_capitals", "false base_failed"]
    return df.drop("label").selectExpr("*", *columns), df.select("doc_id", "label")


def test_signals_and_rejection_rates_on_sample_data(spark, sample):
    evaluated = queries.quality_rules(spark, sample)
    texts = to_sorted_tuples(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    assert to_sorted_tuples(evaluated.select("doc_id", *BASE_COLUMNS)) == [
        (i, *brute_force_signals(text)) for i, text in texts
    ]
    labelled = evaluated.join(read_table(spark, sample, "labels"), "doc_id")
    outcomes = Counter(
        to_sorted_tuples(labelled.select("base_failed", "quality", "kept"))
    )
    assert not outcomes[True, 0, True] + outcomes[True, 1, True]
    assert outcomes[False, 1, False] <= 0.05 * outcomes[False, 1, True]
    assert outcomes[False, 0, False] > 5


def test_handles_edge_cases_and_empty_input(spark, odd, no_documents, no_labels):
    labels = [(10, 1), (10, 0), (11, None), (None, 1), (12, 1), (12, 1), (99, 7)]
    evaluated = evaluate_documents(odd, spark.createDataFrame(labels, no_labels.schema))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (12, EDGE_CASE_TEXTS[12]),
        (12, "shorter"),
        (None, "no id"),
    ]
    expected = [
        (i, *brute_force_signals(text), not brute_force_signals(text)[-1])
        for i, text in texts
    ]
    assert Counter(
        to_sorted_tuples(evaluated.select("doc_id", *BASE_COLUMNS, "kept"))
    ) == Counter(expected)
    assert evaluate_documents(no_documents, no_labels).isEmpty()


def test_calibrates_cutoffs_per_stratum_from_holdout(spark):
    rng = np.random.default_rng(0)
    specs = [("prose", 1, 5, 6000), ("prose", 0, 80, 6000), ("code", 1, 60, 1500)]
    specs += [("rare", 1, 5, 30), ("rare", 0, 80, 30)]
    rows = [
        (stratum, label, int(symbols))
        for stratum, label, median_symbols, count in specs
        for symbols in median_symbols * rng.lognormal(0, 0.5, count)
    ]
    signals, labels = make_signals(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    cutoffs = calibrate_cutoffs(
        signals, labels.filter("doc_id % 2 = 0"), false_rejection=0.05
    )
    report = {row.stratum: row for row in cutoffs.report().collect()}
    assert list(cutoffs.steps) == ["symbols"]
    assert report["prose"].symbols < 0.03 < 0.1 < report["code"].symbols
    assert report["rare"].symbols is None
    assert 0.02 < report["code"].false_rejection_bound <= 0.05

    unseen = apply_cutoffs(signals, cutoffs).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    grouped = unseen.selectExpr("stratum", "label", "int(NOT kept) AS x").groupBy(
        "stratum", "label"
    )
    rejection_rates = {
        (stratum, label): rate for stratum, label, rate in grouped.avg("x").collect()
    }
    assert rejection_rates["prose", 1] < 0.05 and rejection_rates["code", 1] < 0.05
    assert rejection_rates["prose", 0] > 0.95 and rejection_rates["rare", 0] == 0


@pytest.mark.parametrize("successes", [-1, 0, 3, 20, 21, 150, 400])
def test_binomial_cdf_matches_exact_sum(successes):
    terms = [
        math.comb(400, k) * 0.05**k * 0.95 ** (400 - k) for k in range(successes + 1)
    ]
    assert binomial.binomial_cdf(successes, 400, 0.05) == pytest.approx(
        sum(terms), rel=1e-9
    )


def test_clopper_pearson_upper_bound_matches_known_values():
    assert binomial.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial.clopper_pearson_upper_bound(
        5 * 10**8, 10**9, 0.025
    ) == pytest.approx(0.500031, abs=1e-6)
