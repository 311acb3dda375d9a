import pytest

from tests.llm.texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case documents with a duplicate row, duplicate ID, null ID and column name conflicts."""
    rows = [
        (
            doc_id,
            text,
            None if doc_id % 3 else "en",
            None if doc_id % 2 else "web",
            None,
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[-1],
        (len(rows) - 1, "shorter", None, None, 7),
        (None, "no id", "en", "web", 5),
    ]
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    conflicting_names = """row block score kept count length offset chunk cell label stratum spans
                  probability n_tokens findings candidate key component_id piece"""
    columns = [f"'other' AS `{name}`" for name in conflicting_names.split()]
    return spark.createDataFrame(rows, schema).selectExpr("*", *columns)


@pytest.fixture(scope="session")
def no_documents(odd):
    return odd.filter("false")


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id LONG, label INT")
