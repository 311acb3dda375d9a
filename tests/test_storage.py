from pathlib import Path
from urllib.parse import urlsplit

import pytest

from ticketmill import storage
from ticketmill.parallel import run_concurrently


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df, odd_count = storage.materialize_and_count(
        spark.range(5), "id % 2 = 1"
    )
    assert (materialized_df.count(), odd_count) == (5, 2)
    checkpoint_path = urlsplit(storage.get_checkpoint_folder(spark)).path
    assert all(
        urlsplit(file).path.startswith(checkpoint_path)
        for file in materialized_df.inputFiles()
    )


def test_materialized_context_removes_only_its_own_folder(spark):
    with storage.materialized(spark.range(5)) as materialized_df:
        folder = Path(urlsplit(materialized_df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_DIR", "spark.ticketmill.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_checkpoint_folder(spark)


def test_run_concurrently_raises_only_after_all_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(12 // n).count()), [0, 3, 4]
        )
    assert sorted(results) == [3, 4]
