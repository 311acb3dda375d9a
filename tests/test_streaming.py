"""Check that streaming results do not depend on micro-batch boundaries or failure recovery."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.expectations import assert_matches_sql, to_sorted_tuples
from tests.messy import write_tables
from ticketmill import Tracker
from ticketmill.catalogue import LIVE_TABLES
from ticketmill.definitions import load_definition
from ticketmill.sinks.layered import AggregatingTable, LayeredTable
from ticketmill.streaming.comments import DAILY_ACTIVITY
from ticketmill.streaming.following import read_source_stream


@pytest.mark.parametrize("live", LIVE_TABLES.values(), ids=LIVE_TABLES)
def test_crash_recovery_with_out_of_order_input(
    spark, tracker, messy, dataset, tmp_path, monkeypatch, live
):
    tracker[live.follows].repartition(3, "id").write.parquet(f"{tmp_path}/in")
    stream_df = read_source_stream(
        spark, f"{tmp_path}/in", live.follows, files_per_batch=1
    )
    original_add_batch = LayeredTable.add_batch
    batch_ids = []

    def fail_after_second_batch(self, batch_id, batch_df):
        original_add_batch(self, batch_id, batch_df)
        batch_ids.append(batch_id)
        if len(batch_ids) == 2:
            raise ConnectionError("lost before the batch was recorded as done")

    monkeypatch.setattr(LayeredTable, "add_batch", fail_after_second_batch)
    with pytest.raises(StreamingQueryException):
        live.start(stream_df, messy, dataset).awaitTermination()
    live.start(stream_df, messy, dataset, compact_every=2).awaitTermination()
    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql(live.read(dataset), load_definition(live.name), messy)


def test_batch_replay_is_idempotent_even_after_compaction(spark, dataset):
    def make_batch(*ids):
        return spark.createDataFrame([(key, 1) for key in ids], "id BIGINT, n BIGINT")

    table = AggregatingTable(dataset, "t", ["id"], {"n": "sum(n)"})
    table.prepare("id BIGINT, n BIGINT")
    table.add_batch(0, make_batch(1, 2, 11))
    table.add_batch(1, make_batch(1))
    table.add_batch(1, make_batch(1, 11, 21))
    LayeredTable(dataset, "t").compact()
    table.add_batch(1, make_batch(1, 11, 21))
    table.add_batch(2, make_batch())
    assert to_sorted_tuples(table.read()) == [(1, 2), (2, 1), (11, 2), (21, 1)]


def test_stream_picks_up_newly_added_issues(spark, dataset, tmp_path):
    tracker = Tracker.from_parquet(spark, tmp_path)
    for latest_id in (1, 2):
        write_tables(
            tmp_path,
            project=[{"id": 1, "pkey": "A"}],
            issue=[{"id": i + 1, "project": 1} for i in range(latest_id)],
            issue_action=[
                {"id": latest_id, "issueid": latest_id, "created": datetime(2024, 1, 1)}
            ],
        )
        comments_df = Tracker.from_parquet(spark, tmp_path)["issue_action"]
        comments_df.write.parquet(f"{tmp_path}/in", "append")
        stream_df = read_source_stream(spark, f"{tmp_path}/in", "issue_action")
        DAILY_ACTIVITY.start(stream_df, tracker, dataset).awaitTermination()
    assert to_sorted_tuples(DAILY_ACTIVITY.read(dataset).select("comments")) == [(2,)]


def test_stream_with_trigger_interval_stays_active(
    spark, tracker, messy, dataset, tmp_path
):
    stream_df = read_source_stream(spark, str(tmp_path), "issue_action")
    query = DAILY_ACTIVITY.start(stream_df, messy, dataset, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert DAILY_ACTIVITY.read(dataset).isEmpty()
        tracker["issue_action"].write.parquet(str(tmp_path), "append")
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        DAILY_ACTIVITY.read(dataset), load_definition("daily_activity"), messy
    )
