"""Tests for the toxicity and quality classifiers. All insults and junk text are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.expectations import assert_same_rows
from tests.llm.texts import documents, random_text
from ticketmill.llm import crf, queries
from ticketmill.llm.corpus import read_table
from ticketmill.llm.examples import SampleLimit, assign_fold, sample_labelled_docs
from ticketmill.llm.line_quality import score_quality, train_quality_model
from ticketmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_tagger

CLASSIFIERS = [
    (queries.toxic_spans, "toxic", 4, 2),
    (queries.line_quality, "quality", 5, 0),
]


def make_labelled_docs(spark, texts):
    """Build document and label DataFrames, assigning label 1 to odd-numbered IDs."""
    docs = documents(spark, texts)
    return docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label")


def make_sentences(seed, count):
    return "\n".join(
        f"{random_text(f'{seed}/{line}', 12).capitalize()}." for line in range(count)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    suffixes = ["y", "ish", "er", "ing", "s", "ed", "o"]
    insults = ["", *[f"zorbl{suffixes[n % 7]}" * (n % 2) for n in range(1, 120)]]
    texts = [
        f"{random_text(n, 40)} {insult} {random_text(-n - 0.5, 9)}"
        for n, insult in enumerate(insults)
    ]
    return train_toxicity_tagger(*make_labelled_docs(spark, texts))


@pytest.fixture(scope="module")
def quality_model(spark):
    def make_low_quality_text(seed):
        return (
            make_sentences(seed, 6).upper().replace(" ", "!! ")
            + f"\n{make_sentences(-seed, 1)}"
        )

    texts = [
        make_sentences(n, 6) if n % 2 else make_low_quality_text(n) for n in range(80)
    ]
    return train_quality_model(*make_labelled_docs(spark, texts))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2))
    chains = [rng.normal(0, 2, n) for n in (1, 7, 2, 1, 10)]
    expected = []
    for scores in chains:
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ paths / weights.sum())
    is_first = np.concatenate([np.arange(len(scores)) == 0 for scores in chains])
    assert crf.marginals(
        np.concatenate(chains), is_first, transitions
    ) == pytest.approx(expected)


def test_crf_marginals_are_stable_on_long_chain_with_extreme_scores():
    scores = np.repeat([-500.0, 500.0], 200_000)
    marginals = crf.marginals(
        scores, np.arange(len(scores)) == 0, np.array([[6.0, -6], [-6, 6]])
    )
    assert marginals == pytest.approx((scores > 0).astype(float), abs=1e-2)


def test_crf_outperforms_logistic_regression_on_persistent_states():
    rng = np.random.default_rng(0)
    states = np.cumsum(rng.random(5000) < 0.03) % 2 == 1
    is_first = np.arange(5000) == 0
    features = np.column_stack([np.ones(5000), states + rng.normal(size=5000)])
    weights, transitions = crf.fit(features, states, is_first, 0.1, 150)
    crf_preds = crf.marginals(features @ weights, is_first, transitions) > 0.5
    logistic_preds = (
        features @ crf.fit_logistic_regression(features, states, 0.1, 150) > 0
    )
    assert (
        (logistic_preds == states).mean() < 0.75 < 0.85 < (crf_preds == states).mean()
    )


@pytest.mark.parametrize(("query", "label", "folds", "held_out"), CLASSIFIERS)
def test_classifies_held_out_documents_without_label_leakage(
    spark, sample, tmp_path, query, label, folds, held_out
):
    scored = query(spark, sample)
    labels = read_table(spark, sample, "labels")
    holdout = scored.filter("held_out").join(labels, "doc_id")
    recalls = holdout.groupBy(label).agg(
        avg((col("predicted") == col(label)).cast("int"))
    )
    assert all(recall > 0.8 for _, recall in recalls.collect())

    flipped = when(assign_fold(folds) == held_out, 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_docs = read_table(spark, sample, "documents").select("doc_id", "text")
    text_only_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scored)


def test_locates_unseen_insult_variant_in_long_text(spark, tagger):
    clean_text = random_text("new", 30_000)
    docs = documents(spark, [clean_text, f"😀 «Zorblest», é {clean_text} zorbly"])
    clean, toxic = sorted(score_toxicity(docs, tagger).collect())
    assert clean.score < 0.3 < toxic.score
    end = len(clean_text) + 23
    assert [(span.start, span.end) for span in toxic.spans] == [(2, 12), (end - 6, end)]
    assert [row.doc_id for row in drop_toxic(docs, tagger).collect()] == [0]


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    texts = [
        (
            f"go away {random_text(n, 9)}"
            if n % 2
            else f"go {random_text(n, 1 + n % 3)} away {random_text(~n, 4)}"
        )
        for n in range(200)
    ]
    docs, labels = make_labelled_docs(spark, texts)
    spans_expr = (
        "if(label = 1, array(named_struct('start', 0, 'end', 7)), array()) AS spans"
    )
    tagger = train_toxicity_tagger(docs, labels.selectExpr("*", spans_expr), passes=100)
    tagged = tagger.tag(pa.array(["so go away now", "go far away now"]), 0.3)
    assert [
        [(s["start"], s["end"]) for s in row] for row in tagged["spans"].to_pylist()
    ] == [
        [(3, 10)],
        [],
    ]


def test_bad_lines_are_located_and_weighted_by_length(spark, quality_model):
    good = make_sentences("new", 3)
    bad = make_sentences("junk", 3).upper().replace(" ", "!! ")
    texts = [good, f"{good}\n{bad}", bad]
    rows = sorted(score_quality(documents(spark, texts), quality_model).collect())
    assert rows[0].score > rows[1].score > rows[2].score
    assert [texts[1][line.start : line.end] for line in rows[1].bad_lines] == bad.split(
        "\n"
    )
    assert rows[1].good_share == pytest.approx(len(good) / len(texts[1]), abs=0.05)


def test_scoring_handles_edge_cases_and_empty_input(
    odd, no_documents, tagger, quality_model
):
    for score_fn, model in ((score_toxicity, tagger), (score_quality, quality_model)):
        rows = score_fn(odd, model).collect()
        assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
        assert [row.score for row in rows if row.doc_id in (0, 1, 2)] == [0, 0, 0]
        assert score_fn(no_documents, model).isEmpty()


def test_training_handles_edge_cases_and_empty_input(
    spark, odd, no_documents, no_labels
):
    labels = [(doc_id, doc_id % 2) for doc_id in range(13)] + [
        (None, 1),
        (3, None),
        (4, 1),
    ]
    labels = spark.createDataFrame(labels, no_labels.schema)
    texts = pa.array(["any text"])
    assert train_toxicity_tagger(odd, labels).tag(texts, 0.3)["score"] < 0.3
    assert 0 < train_quality_model(odd, labels).rate(texts)["score"] < 1
    assert (
        train_toxicity_tagger(no_documents, no_labels).tag(texts, 0.3)["score"] < 1e-9
    )
    assert train_quality_model(no_documents, no_labels).rate(texts)["score"] == 0.5


def test_training_sample_respects_limits(spark):
    docs, labels = make_labelled_docs(
        spark, [f"{doc_id:0100d}" for doc_id in range(100)]
    )
    assert len(sample_labelled_docs(docs, labels, SampleLimit(documents=7))) == 14
    assert len(sample_labelled_docs(docs, labels, SampleLimit(text_bytes=350))) == 6
