"""Loads that follow a stopped one, and writers that meet at one store."""

from __future__ import annotations

import pytest

from vidlake.plans import ingest, migrate
from vidlake.session import new_scratch_dir
from vidlake.sources import StoreLockedError, TableSet, TableStore
from vidlake.sources.tables import stream_path
from vidlake.streaming import harvest


def _rows(spark):
    return spark.createDataFrame([(1, "a")], "id long, name string")


def test_lock_of_a_dead_writer_is_taken_over(spark):
    root = new_scratch_dir(spark, "locks")
    dead = TableStore(spark, root)
    dead.write("things", _rows(spark))
    assert dead._try_lock()  # as a killed run leaves it
    later = TableStore(spark, root, lease_seconds=1)
    with later.writer_lock():
        later.write("things", _rows(spark))
    with TableStore(spark, root, lease_seconds=60).writer_lock():  # free again, so nobody waits
        pass
    assert later.read("things").count() == 2


def test_live_writer_keeps_its_lock_and_a_late_one_cannot_commit(spark):
    root = new_scratch_dir(spark, "locks")
    first = TableStore(spark, root, lease_seconds=1)
    with first.writer_lock():
        with pytest.raises(StoreLockedError), TableStore(spark, root, lease_seconds=5).writer_lock():
            pass
        first.write("things", _rows(spark))
        first.run_id = "another"  # the lock now names someone else
        with pytest.raises(StoreLockedError):
            first.write("things", _rows(spark))
    assert first.read("things").count() == 1


def test_stream_totals_survive_a_stop_after_the_load(spark, sf_small, monkeypatch):
    expected = {r.table_name: r.rows_added for r in migrate.run_migrate_lake(spark, sf_small).collect()}
    warehouse, work = migrate.scratch_warehouse(spark, sf_small), new_scratch_dir(spark, "stream")

    def load_and_stop(store, lake):
        migrate.migrate_lake(store, lake)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(harvest, "migrate_lake", load_and_stop)
        with pytest.raises(Exception, match="stopped"):
            harvest.stream_migrate(spark, stream_path(sf_small, "lake_harvests"), warehouse, work)
    for _ in range(2):
        added = harvest.stream_migrate(spark, stream_path(sf_small, "lake_harvests"), warehouse, work)
        assert {r.table_name: r.rows_added for r in added.collect()} == expected


def test_rejects_are_stored_once(spark, sf_small):
    store, landed = TableStore(spark, new_scratch_dir(spark, "rejects")), TableSet(spark, sf_small)
    reject = ingest.reject_failed_harvests(
        landed.harvest_requests, landed.channel_responses, landed.playlist_item_responses, landed.video_responses
    )
    for _ in range(2):
        ingest.quarantine_rejects(store, landed)
        assert sorted(store.read("harvest_rejects").collect(), key=repr) == sorted(reject.collect(), key=repr)
