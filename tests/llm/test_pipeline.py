from collections import Counter

import pytest

import corpus_pipeline
from tests.expectations import assert_same_rows, to_sorted_tuples
from ticketmill.llm.corpus import read_table, deduplicate_by_key
from ticketmill.llm.secret_scan import find_secrets
from ticketmill.storage import materialize


def run_stages(spark, docs, data_dir):
    """Return each stage's output by name, asserting that all but the last preserve the schema."""
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_stages(spark, read_table(spark, sample, "documents"), sample)


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample, results):
    kept_ids = ids(results["toxicity"])
    labels = read_table(spark, sample, "labels").collect()
    counts = Counter((row.toxic, row.doc_id in kept_ids) for row in labels)
    assert (
        counts[1, False] > 5 * counts[1, True]
        and counts[0, True] > 50 * counts[0, False]
    )


def test_removes_duplicates(results):
    before, after = (
        results[name].select("text") for name in ("toxicity", "near_duplicates")
    )
    assert after.count() == after.distinct().count()
    assert 0.8 * before.count() < after.count() < before.distinct().count()


def test_redacts_secrets_without_dropping_documents(results):
    before = results["near_duplicates"]
    after = results["secrets"]
    assert ids(after) == ids(before)
    ids_with_secrets = ids(find_secrets(before).filter("size(secrets) > 0"))
    assert ids_with_secrets and ids(after.exceptAll(before)) == ids_with_secrets
    assert find_secrets(after).filter("size(secrets) > 0").isEmpty()
    assert after.filter("n_chars <> length(text)").isEmpty()


def test_packs_exactly_the_sampled_documents(spark, sample, results):
    assert ids(results["packing"]) == ids(results["mixing"]) < ids(results["secrets"])
    assert_same_rows(corpus_pipeline.run(spark, sample), results["packing"])


def test_all_stages_handle_edge_cases(spark, odd, tmp_path):
    spark.createDataFrame([], "doc_id LONG, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    results = run_stages(spark, odd, str(tmp_path))
    assert ids(results["secrets"]) == set(range(13)) - {4, 12}
    assert ids(results["packing"]) == ids(results["mixing"])


def test_empty_input_produces_no_sequences(spark, no_documents, sample):
    assert run_stages(spark, no_documents, sample)["packing"].isEmpty()


def test_deduplicate_by_key_keeps_one_intact_row_per_id(spark, as_if_huge):
    rows = [
        (1, "b", {"k": 1}),
        (1, "c", {"k": 2}),
        *[(1, None, None)] * 50,
        (2, None, None),
    ]
    schema = "doc_id INT, text STRING, row MAP<STRING, INT>"
    docs = spark.createDataFrame([*rows, (None, "x", None)], schema)
    assert to_sorted_tuples(deduplicate_by_key(docs)) == [
        (1, "c", {"k": 2}),
        (2, None, None),
    ]
