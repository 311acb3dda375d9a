import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expectations import assert_matches_sql, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, split_words
from ticketmill.definitions import load_definition
from ticketmill.llm import arrays, queries
from ticketmill.llm.recompression import interior_symbols
from ticketmill.llm.repeated_passages import remove_repeated_passages


def brute_force_remove_passages(texts, size):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(size)
        }
        seen.update(windows)
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows.append((doc_id, len(words), len(removed), cleaned_text))
    return rows


def symbols(words, size):
    hashes = arrays.mix64(np.array(words, np.uint64))
    return interior_symbols(hashes, np.arange(len(words) - size + 1), size)


def test_matches_sql_definition_on_sample_data(spark, sample):
    result = queries.repeated_passages(spark, sample)
    assert_matches_sql(result, load_definition("repeated_passages"), sample)


@settings(max_examples=500, deadline=None, database=None)
@given(
    *[
        st.lists(st.integers(0, 3), min_size=min_size, max_size=70)
        for min_size in (0, 1, 0)
    ]
)
def test_window_symbol_is_independent_of_context(prefix, window, suffix):
    (expected,) = symbols(window, len(window))
    assert symbols(prefix + window + suffix, len(window))[len(prefix)] == expected


def test_longer_windows_need_fewer_symbols():
    distinct_ratios = [
        len(set(symbols(range(20_000), size))) / 20_000 for size in (13, 50)
    ]
    assert distinct_ratios[0] < 0.75 and distinct_ratios[1] < 0.35


@pytest.mark.parametrize("size", [1, 4, 13, 50])
def test_removes_shared_and_periodic_passages_across_chunks(spark, size):
    rng = random.Random(size)
    passages = [random_text(seed, 70).split() for seed in range(4)] + [
        ["a"] * 70,
        ["a", "b"] * 35,
    ]

    def sample_excerpt():
        start = rng.randrange(30)
        return " ".join(
            rng.choice(passages)[start : start + rng.choice([size - 1, size, 60])]
        )

    texts = {
        rng.randrange(
            -(10**15), 10**15
        ): f"{sample_excerpt()} {random_text(rng.random(), i % 4)}\n{sample_excerpt()}"
        for i in range(150)
    }
    result = remove_repeated_passages(documents(spark, texts), size, chunk_bytes=2000)
    assert to_sorted_tuples(result.drop("removed")) == brute_force_remove_passages(
        texts, size
    )


def test_reports_removed_spans_and_keeps_repeats_within_a_document(spark):
    docs = documents(spark, ["a b c a b c", "x a b c y b c a", "a b", "c a"])
    assert to_sorted_tuples(remove_repeated_passages(docs, 3)) == [
        (0, 6, 0, [], "a b c a b c"),
        (1, 8, 6, [(1, 4), (5, 8)], "x y"),
        (2, 2, 0, [], "a b"),
        (3, 2, 0, [], "c a"),
    ]


def test_handles_edge_cases_and_empty_input(odd, no_documents):
    result = remove_repeated_passages(odd, 13)
    assert to_sorted_tuples(result.drop("removed")) == brute_force_remove_passages(
        dict(enumerate(EDGE_CASE_TEXTS)), 13
    )
    assert remove_repeated_passages(no_documents).isEmpty()


def test_texts_are_shuffled_once(spark, sample):
    result = queries.repeated_passages(spark, sample)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan
