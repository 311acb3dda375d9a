from tests.expectations import assert_same_rows, to_sorted_tuples
from ticketmill.loads.dumps import ingest_dump
from ticketmill.sources.dump import PARSE_ERROR_COLUMN, to_dump_lines


def test_dump_round_trip_is_lossless(tracker, dataset, tmp_path):
    comments_df = tracker["issue_action"]
    to_dump_lines(comments_df).write.text(f"{tmp_path}/dump")
    result = ingest_dump(
        f"{tmp_path}/dump", "issue_action", dataset, f"{tmp_path}/rejected"
    )
    assert_same_rows(result.loaded, comments_df)
    assert result.rejected.isEmpty()


def test_malformed_records_are_quarantined_unchanged(dataset, tmp_path):
    # Synthetic records, intentionally malformed.
    malformed = [
        b"x\tlabel",
        b"4",
        b"5\ta\tb",
        b"6\tbad \\q",
        b"7\tends \\",
        b"8\t\xff",
        b"",
    ]
    valid = [b"1\t\\N", b"2\t\\\\N", b"3\t", b"\\N\ta\\\\tb\\tc"]
    (tmp_path / "dump").write_bytes(b"\n".join(valid + malformed) + b"\n")
    result = ingest_dump(
        f"{tmp_path}/dump", "issue_label", dataset, f"{tmp_path}/rejected"
    )

    assert to_sorted_tuples(result.loaded) == [
        (None, "a\\tb\tc"),
        (1, None),
        (2, "\\N"),
        (3, ""),
    ]
    (quarantine_file,) = tmp_path.glob("rejected/issue_label/*/part-*")
    assert quarantine_file.read_bytes().splitlines() == malformed
    assert {row[PARSE_ERROR_COLUMN] for row in result.rejected.collect()} == {
        "issue is no valid bigint",
        "labeltext is no valid string",
        "not 2 values",
        "not UTF-8",
    }
    counts_df = result.outcomes().groupBy("outcome").count()
    assert to_sorted_tuples(counts_df) == [
        ("loaded", len(valid)),
        ("rejected", len(malformed)),
    ]
