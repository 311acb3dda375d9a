from collections import Counter

import pyarrow as pa
import pytest

from tests.expectations import assert_same_rows, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, split_words
from ticketmill.llm import queries
from ticketmill.llm.mixing import PowerScaledShares, MixConfig, sample_mix, plan_mix
from ticketmill.llm.raking import rake
from ticketmill.llm.topics import assign_topics
from ticketmill.llm.words import TokenizedWords

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": PowerScaledShares(0),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus skewed towards one source, with language correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "array('books', NULL, 'spam', 'web')[least(int(id % 10), 3)] AS source",
        "if(pmod(hash(id), 10) < if(id % 10 = 0, 5, 2), 'fr', 'en') AS lang",
        "least(pmod(hash(id, 1), 4), 2) AS topic",
        "pmod(hash(id, 2), 200) AS size",
    )


def compute_shares(rows, margin, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def test_expected_and_sampled_shares_match_target_margins(corpus):
    plan = (
        plan_mix(corpus, MixConfig(TARGETS, 0.2, "size"))
        .select("*", "margins.*")
        .collect()
    )
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": dict.fromkeys("012", 1 / 3),
    }
    for margin, target in target_shares.items():
        expected_shares = compute_shares(plan, margin, lambda row: row.probability)
        assert expected_shares == pytest.approx(target, abs=1e-3)
        assert compute_shares(plan, margin, lambda row: row.selected) == pytest.approx(
            target, abs=0.02
        )
    assert compute_shares(plan, "selected", lambda row: 1)[True] == pytest.approx(
        0.2, abs=0.01
    )


def test_scarce_source_is_fully_included_without_oversampling(corpus, caplog):
    config = MixConfig({"source": {"books": 1, "web": 1}}, 0.5, "size")
    mixed = sample_mix(corpus, config)
    assert_same_rows(
        mixed.filter("source = 'books'"), corpus.filter("source = 'books'")
    )
    assert "cannot meet" in caplog.text
    assert_same_rows(sample_mix(corpus.repartition(5), config), mixed)


def test_distributed_raking_matches_local_raking(spark):
    tokens = {"ax": 900, "ay": 50, "bx": 300, "by": 400}
    rows = [(cell, *cell, count) for cell, count in tokens.items()]
    cells = spark.createDataFrame(
        rows, "cell STRING, one STRING, two STRING, tokens LONG"
    )
    targets = {
        "one": spark.createDataFrame([("a", 300.0), ("b", 300.0)]),
        "two": spark.createDataFrame([("x", 350.0), ("y", 250.0)]),
    }
    distributed_rates = rake(cells, targets, max_sweeps=3, local_cells=0)
    assert_same_rows(distributed_rates, rake(cells, targets, max_sweeps=3))


def test_source_mix_flattens_shares_on_sample_data(spark, sample):
    plan = queries.source_mix(spark, sample).collect()
    assert len(plan) == 1000
    for margin, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.8)):
        weights = {
            value: share**exponent
            for value, share in compute_shares(plan, margin, bool).items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        expected_shares = compute_shares(plan, margin, lambda row: row.probability)
        assert expected_shares == pytest.approx(target, abs=1e-3)


def test_similar_texts_usually_share_a_topic():
    texts = [
        f"{random_text(n, 400)} {random_text(f'{n}{variant}', 4)}"
        for n in range(100)
        for variant in "ab"
    ]
    topics = assign_topics(TokenizedWords(pa.array(texts)))
    assert len(set(topics)) == 8 and (topics[0::2] == topics[1::2]).mean() > 0.75


def test_handles_edge_cases_and_empty_input(odd, no_documents):
    plan = plan_mix(odd)
    counts = [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_sorted_tuples(plan.select("doc_id", "n_tokens")) == counts
    assert all(0 <= row.probability <= 1 for row in plan.collect())
    full_sample = sample_mix(odd, MixConfig({"source": PowerScaledShares(1)}, share=1))
    assert (full_sample.dtypes, full_sample.count()) == (
        odd.dtypes,
        len(EDGE_CASE_TEXTS),
    )
    assert sample_mix(no_documents).isEmpty()
