import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.expectations import assert_matches_sql, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    brute_force_components,
    split_words,
)
from ticketmill.definitions import load_definition
from ticketmill.llm import hyperminhash, queries
from ticketmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(texts, shingle_size, threshold_pct):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    roots = brute_force_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def random_sets(rng, count, size):
    hashes = np.sort(rng.integers(0, 2**64, (count, size), np.uint64), axis=1)
    return hashes.ravel(), np.arange(count + 1) * size


def test_matches_sql_definition_on_sample_data(spark, sample):
    groups = queries.near_duplicates(spark, sample)
    assert_matches_sql(groups, load_definition("near_duplicates"), sample)


def test_large_cluster_with_small_blocks_matches_brute_force(spark, as_if_huge):
    rng, base = random.Random(0), random_text(0, 120)
    variants = [apply_random_edits(base, rng.randint(0, 5), rng) for _ in range(120)]
    chain = [base]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        *variants,
        *[apply_random_edits(text, 2, rng) for text in variants[:50]],
        *chain,
        *[base] * 60,
    ]
    texts += [random_text(seed, 40) for seed in range(1, 40)]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(documents(spark, texts), block_weight=20_000)
    expected = brute_force_groups(texts, 5, 80)
    assert 50 < sum(kept for *_, kept in expected) < 150
    assert to_sorted_tuples(groups) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(0, 22).split()
    texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert to_sorted_tuples(groups) == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 16, 2, True),
    ]


def test_handles_edge_cases(odd):
    assert to_sorted_tuples(find_near_duplicate_groups(odd)) == brute_force_groups(
        EDGE_CASE_TEXTS, 5, 80
    )


def test_handles_empty_input(no_documents):
    deduplicated = drop_near_duplicates(no_documents)
    assert (deduplicated.dtypes, deduplicated.count()) == (no_documents.dtypes, 0)


@pytest.mark.parametrize("words", [30, 300, 30_000])
def test_jaccard_estimate_is_within_tolerance(words):
    tokens = random_text(0, words).split()
    texts = pa.array(
        [" ".join(tokens[: words * 5 // 6]), " ".join(tokens[words // 6 :])]
    )
    left, right = (shingles(text, 2) for text in texts.to_pylist())
    registers = hyperminhash.build_sketches(*hyperminhash.build_shingle_sets(texts, 2))
    sizes = np.array([len(left), len(right)])
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[0], sizes[0], registers[1:], sizes[1:]
    )
    assert estimate[0] == pytest.approx(len(left & right) / len(left | right), abs=0.08)


@pytest.mark.parametrize(("size", "other_size"), [(200, 200), (3000, 1000)])
def test_random_collision_count_matches_expectation(size, other_size):
    rng = np.random.default_rng(0)
    left, right = (
        hyperminhash.build_sketches(*random_sets(rng, 300, n))
        for n in (size, other_size)
    )
    matches = (left[:, None] == right) & (right < hyperminhash.DENSIFIED_FLAG)
    expected = hyperminhash.expected_collisions(size, np.array(other_size))
    assert matches.sum(axis=2).mean() == pytest.approx(expected, rel=0.1)


def test_rejects_out_of_range_similarity():
    with pytest.raises(ValueError):
        SimilarityConfig(similarity=80)
