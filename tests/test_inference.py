import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.expectations import assert_same_rows, to_sorted_tuples
from ticketmill.operators.inference import unnest_json, infer_timestamp_columns
from ticketmill.plans.elements import ISSUE_LISTS
from ticketmill.plans.export import issue_lists_as_json
from ticketmill.plans.tables import build_all_project_tables, get_table_names
from ticketmill.storage import materialize


def documents(spark, *values):
    json_strings = [None if value is None else json.dumps(value) for value in values]
    return spark.createDataFrame(list(enumerate(json_strings)), "id INT, j STRING")


def test_unnested_json_export_matches_flat_export(spark, tracker):
    actual = unnest_json(
        materialize(issue_lists_as_json(spark, tracker)), "issues", list(ISSUE_LISTS)
    )
    expected = build_all_project_tables(tracker)
    for name in get_table_names()[1:]:
        assert_same_rows(actual[name].select(expected[name].columns), expected[name])


def test_preserves_sparse_mixed_type_null_and_special_character_fields(spark):
    df = documents(
        spark,
        [{"VOID": None, "mixed": 1, "size": 1}],
        [{"an `OBJECT<": True, "mixed": {"a": "b"}, "size": 2.5}, None],
        None,
    )
    child_df = unnest_json(df, "t", ["j"])["t__j"]
    assert child_df.columns == [
        "id",
        "list_idx",
        "VOID",
        "an `OBJECT<",
        "mixed",
        "size",
    ]
    assert to_sorted_tuples(child_df) == [
        (0, 0, None, None, "1", Decimal(1)),
        (1, 0, None, True, '{"a":"b"}', Decimal("2.5")),
        (1, 1, None, None, None, None),
    ]


def test_arrays_beyond_max_nesting_remain_json(spark):
    tables = unnest_json(documents(spark, [{"a": [{"b": [1, None]}]}]), "t", ["j"])
    assert to_sorted_tuples(tables["t__j__a"]) == [(0, 0, 0, "[1,null]")]


@pytest.mark.parametrize("values", [(), (None,), ([],)])
def test_creates_empty_child_table_when_no_array_elements_exist(spark, values):
    assert (
        to_sorted_tuples(unnest_json(documents(spark, *values), "t", ["j"])["t__j"])
        == []
    )


def test_malformed_json_raises_instead_of_returning_null(spark):
    # Synthetic JSON, intentionally truncated.
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        unnest_json(
            spark.createDataFrame([(1, '["a"')], "id INT, j STRING"), "t", ["j"]
        )


def test_infers_timestamp_only_when_all_non_null_values_parse(spark):
    ts = "2024-03-10T02:30:00.5"
    rows = [(ts, f"{ts}+01:00", ts, "2024-13-01T00:00:00"), (None, None, "soon", None)]
    typed_df = infer_timestamp_columns(
        spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING")
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "timestamp_ntz",
        "timestamp",
        "string",
        "string",
    ]
    assert typed_df.first().a == datetime.fromisoformat(ts)


def test_reload_preserves_known_schema_for_empty_or_timestamp_like_values(spark):
    initial_records = [
        {"at": "2024-01-01T00:00:00", "note": "text", "size": 1, "parts": [{"n": 1}]}
    ]
    tables = unnest_json(documents(spark, initial_records), "t", ["j"])
    known_schemas = {name: df.schema for name, df in tables.items()}
    reloaded_tables = unnest_json(
        documents(spark, None, []), "t", ["j"], known=known_schemas
    )
    assert {name: df.dtypes for name, df in reloaded_tables.items()} == {
        name: df.dtypes for name, df in tables.items()
    }
    next_batch_df = documents(spark, [{"note": "2024-01-01T00:00:00", "added": True}])
    child_df = unnest_json(next_batch_df, "t", ["j"], known=known_schemas)["t__j"]
    assert child_df.dtypes == [*tables["t__j"].dtypes, ("added", "boolean")]
    assert to_sorted_tuples(child_df) == [
        (0, 0, None, "2024-01-01T00:00:00", None, True)
    ]


def test_handles_key_case_collisions_and_objects_mixed_with_arrays(spark):
    child_df = unnest_json(documents(spark, [{"a": 1, "A": 2}], {"a": 3}), "t", ["j"])[
        "t__j"
    ]
    assert child_df.columns == ["id", "list_idx", "A", "a_2"]
    assert to_sorted_tuples(child_df) == [(0, 0, 2, 1), (1, 0, None, 3)]
