"""Insert-only migration laws: reruns add nothing, batches equal one load, first occurrence wins."""

from __future__ import annotations

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.plans import migrate
from vidlake.session import new_scratch_dir
from vidlake.sources.store import DuplicateKeyError, TableStore
from vidlake.sources.tables import TableSet


def _tables(store):
    return {n: sorted(spark_rows(store.read(n)), key=repr) for n in ["channels", "playlists", "videos", "comments"]}


def test_rerun_adds_nothing_and_every_lake_key_is_loaded(spark, sf_small):
    store = migrate.scratch_warehouse(spark, sf_small)
    lake = TableSet(spark, sf_small).lake_harvests
    first = {r.table_name: r.rows_added for r in migrate.migrate_lake(store, lake).collect()}
    assert sum(first.values()) > 0
    second = {r.table_name: r.rows_added for r in migrate.migrate_lake(store, lake).collect()}
    assert second == {"channels": 0, "playlists": 0, "videos": 0, "comments": 0}
    for name, key in [("channels", "channel_id"), ("videos", "video_id"), ("comments", "comment_id")]:
        df = store.read(name)
        assert df.count() == df.select(key).distinct().count()
    lake_videos = migrate.first_videos(lake).select("video_id")
    assert lake_videos.join(store.read("videos"), "video_id", "left_anti").count() == 0


def test_batches_in_harvest_order_equal_one_batch(spark, sf_small):
    lake = TableSet(spark, sf_small).lake_harvests
    seqs = sorted(r.harvest_seq for r in lake.select("harvest_seq").collect())
    cut = seqs[len(seqs) // 2]
    one = migrate.scratch_warehouse(spark, sf_small)
    migrate.migrate_lake(one, lake)
    many = migrate.scratch_warehouse(spark, sf_small)
    migrate.migrate_lake(many, lake.where(F.col("harvest_seq") <= cut))
    migrate.migrate_lake(many, lake.where(F.col("harvest_seq") > cut))
    assert _tables(one) == _tables(many)


def test_stop_after_one_table_then_restart(spark, sf_small):
    lake = TableSet(spark, sf_small).lake_harvests
    whole = migrate.scratch_warehouse(spark, sf_small)
    migrate.migrate_lake(whole, lake)
    interrupted = migrate.scratch_warehouse(spark, sf_small)
    with interrupted.writer_lock():
        migrate.load_channels(interrupted, lake)
    migrate.migrate_lake(interrupted, lake)
    assert _tables(whole) == _tables(interrupted)


def _doc(seq, cid, name, subs, videos):
    return (seq, (name, cid, subs, "10", "d", "2", f"UU{cid}"), videos)


def _video(vid, views, comments):
    return (vid, "n", "d", "1", "1", views, "1", "0", "2023-01-01T00:00:00Z", "00:00:01", 1, "u", None, comments)


def test_first_occurrence_wins_and_bad_counter_fails_before_write(spark):
    from vidlake.sources.schemas import LAKE_HARVESTS

    lake = spark.createDataFrame(
        [
            _doc(2, "C1", "Later name", "9", [_video("v1", "900", [("v1", "k1", "edited", "@a", "t")])]),
            _doc(1, "C1", "First name", "1", [_video("v1", "100", [("v1", "k1", "first", "@a", "t")])]),
        ],
        LAKE_HARVESTS,
    )
    store = TableStore(spark, new_scratch_dir(spark, "wh-test"))
    migrate.migrate_lake(store, lake)
    assert spark_rows(store.read("channels").select("channel_name", "subscribers")) == [("First name", 1)]
    assert spark_rows(store.read("videos").select("view_count")) == [(100,)]
    assert spark_rows(store.read("comments").select("comment_text")) == [("first",)]

    bad = spark.createDataFrame([_doc(3, "C2", "Bad", "12a", [])], LAKE_HARVESTS)
    with pytest.raises(Exception):
        migrate.load_channels(store, bad)
    assert store.read("channels").count() == 1


def test_shared_playlist_fails_before_write(spark):
    channels = spark.createDataFrame(
        [("A", "a", 1, 1, "", 1, "P"), ("B", "b", 1, 1, "", 1, "P")],
        "channel_id string, channel_name string, subscribers bigint, views bigint, description string, total_videos bigint, playlist_id string",
    )
    store = TableStore(spark, new_scratch_dir(spark, "wh-shared"))
    store.write("channels", channels, key="channel_id")
    with pytest.raises(migrate.SharedPlaylistError):
        migrate.load_playlists(store)
    assert store.read("playlists").count() == 0


def test_store_refuses_duplicate_keys(spark):
    store = TableStore(spark, new_scratch_dir(spark, "wh-dup"))
    df = spark.createDataFrame([("x", "a"), ("x", "b")], "playlist_id string, channel_id string")
    with pytest.raises(DuplicateKeyError):
        store.write("playlists", df, key="playlist_id")
    assert store.read("playlists").count() == 0


def test_upserts_take_latest_and_are_idempotent(spark, sf_small):
    lake = TableSet(spark, sf_small).lake_harvests
    store = migrate.scratch_warehouse(spark, sf_small)
    once = sorted(spark_rows(migrate.upsert_latest_video_stats(store, lake)), key=repr)
    twice = sorted(spark_rows(migrate.upsert_latest_video_stats(store, lake)), key=repr)
    assert once == twice
    latest = migrate.latest_videos(lake)
    stored = store.read("videos")
    assert latest.exceptAll(stored.select(*latest.columns)).count() == 0
