"""Jobs that change stored tables, run twice, and streams whose files land late."""

from __future__ import annotations

import os

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.plans import ingest, lake, migrate, models, reports, upkeep
from vidlake.plans.warehouse import migrate_new_documents, scratch_database
from vidlake.session import new_scratch_dir
from vidlake.sources import TableSet, TableStore
from vidlake.streaming import comments as stream_comments
from vidlake.streaming import harvest as stream_harvest

LANDED = ["harvest_requests", "channel_responses", "playlist_item_responses", "video_responses", "comment_thread_responses"]


@pytest.fixture
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_refresh_loads_everything_once(spark, tiny):
    store, landed = migrate.scratch_warehouse(spark, tiny), TableSet(spark, tiny)
    first = {r.table_name: r for r in upkeep.refresh_warehouse(store, landed).collect()}
    before = landed.lake_harvests.count()
    assert first["lake_harvests"].rows_total == before + first["lake_harvests"].rows_added
    assert store.read("channels").count() == first["channels"].rows_total
    new = landed.harvest_requests.join(store.read("harvest_rejects"), "harvest_seq", "left_anti").select("harvest_seq")
    assert new.join(store.read("lake_harvests"), "harvest_seq", "left_anti").count() == 0
    want = reports.comments_per_video(store.read("videos"), store.read("comments"))
    assert _sorted(store.read("report_comments_per_video")) == _sorted(want)
    again = {r.table_name: r for r in upkeep.refresh_warehouse(store, landed).collect()}
    assert all(r.rows_added == 0 and r.rows_total == first[name].rows_total for name, r in again.items())


def test_purged_videos_leave_nothing_and_do_not_return(spark, sf_small):
    stored = scratch_database(spark, sf_small, ["lake_harvests", "videos", "comments"])
    responses = TableSet(spark, sf_small).video_responses
    # The generated responses rarely withdraw a video, so the test withdraws two that are stored.
    known = [r.video_id for r in stored.videos.orderBy("video_id").limit(2).collect()]
    gone = responses.where(F.col("error").isNull() & F.col("response").isNotNull()).limit(1).withColumn("harvest_seq", F.lit(2**62))
    gone = gone.withColumn("response", F.col("response").withField("items", F.lit(None).cast(responses.schema["response"].dataType["items"].dataType)))
    gone = gone.withColumn("request_id", F.explode(F.array(*map(F.lit, known))))
    responses = responses.unionByName(gone.select(*responses.columns))
    documents, videos, files = stored.lake_harvests.count(), stored.videos.count(), set(stored.spark.table(stored.name_of("videos")).inputFiles())
    purged = upkeep.purge_removed_videos(stored, responses).collect()
    assert set(known) <= {r.video_id for r in purged}
    assert stored.videos.count() == videos - sum(r.video_rows for r in purged)
    assert stored.lake_harvests.count() == documents
    assert files & set(stored.spark.table(stored.name_of("videos")).inputFiles())  # slices without a gone video keep their files
    assert upkeep.purge_removed_videos(stored, responses).count() == 0
    migrate_new_documents(stored)
    ids = [r.video_id for r in purged]
    assert stored.videos.where(F.col("video_id").isin(ids)).count() == 0
    assert stored.comments.where(F.col("video_id").isin(ids)).count() == 0


def test_erased_author_is_gone_from_lake_and_warehouse(spark, tiny):
    stored = scratch_database(spark, tiny, ["lake_harvests", "comments"])
    author = stored.comments.where("comment_author <> ''").groupBy("comment_author").count().orderBy(F.desc("count")).first()[0]
    want = _sorted(stored.comments.where(F.col("comment_author").isNull() | (F.col("comment_author") != author)))
    in_lake = lake.flatten_lake_comments(stored.lake_harvests)
    others = in_lake.where(~F.col("comment_author").eqNullSafe(F.lit(author))).count()
    assert _sorted(upkeep.erase_author(stored, author)) == want
    left = lake.flatten_lake_comments(stored.lake_harvests)
    assert left.count() == others and left.where(F.col("comment_author") == author).count() == 0


def test_name_history_grows_by_merging(spark, sf_small):
    docs, store = TableSet(spark, sf_small).lake_harvests, TableStore(spark, new_scratch_dir(spark, "names"))
    middle = docs.agg(F.percentile_approx("harvest_seq", 0.5)).first()[0]
    upkeep.update_name_history(store, docs.where(F.col("harvest_seq") <= middle))
    for _ in range(2):
        assert _sorted(upkeep.update_name_history(store, docs)) == _sorted(lake.channel_name_versions(docs))


def test_stored_view_model_scores_videos(spark, sf_small):
    t, root = TableSet(spark, sf_small), new_scratch_dir(spark, "model")
    models.store_view_model(TableStore(spark, root), t.channels, t.videos)
    scored = models.score_views(TableStore(spark, root).read("view_model"), t.channels, t.videos)
    assert scored.where("predicted_views > 0").count() > 0


def test_comment_cuts_are_stored(spark, tiny):
    store, pages = TableStore(spark, new_scratch_dir(spark, "cuts")), TableSet(spark, tiny).comment_thread_responses
    kept = ingest.store_comments(store, pages).groupBy("harvest_seq", "video_id").count()
    cuts = store.read("comment_cuts").where("kept > 0")
    assert cuts.join(kept, ["harvest_seq", "video_id"]).where("kept = count").count() == cuts.count()


def test_streams_with_late_files_and_a_restart_equal_one_batch(spark, tiny):
    """Later harvests' comment pages land first, and a video's first pages only after a restart."""
    folder, landed = new_scratch_dir(spark, "landing"), TableSet(spark, tiny)
    pages = landed.comment_thread_responses
    late = F.pmod(F.xxhash64("request_id"), F.lit(3)) == 0
    for name in LANDED[:-1]:
        getattr(landed, name).write.parquet(f"{folder}/{name}.parquet")
    pages.where(~late | (F.col("harvest_seq") % 2 == 0)).write.parquet(f"{folder}/comment_thread_responses.parquet")

    lake_store, work = TableStore(spark, new_scratch_dir(spark, "lake")), new_scratch_dir(spark, "work")
    jobs = {
        new_scratch_dir(spark, "work"): (stream_comments.first_sightings, stream_comments.run_stream_dedupe_comments),
        new_scratch_dir(spark, "work"): (stream_comments.comment_counts, stream_comments.run_stream_comment_counts),
        new_scratch_dir(spark, "work"): (stream_comments.hourly_volume, stream_comments.run_stream_hourly_comment_volume),
    }

    def run():
        stream_harvest.stream_harvest_to_lake(spark, folder, lake_store, work)
        stream = stream_comments.read_comment_pages(spark, f"{folder}/[c]omment_thread_responses.parquet", files_per_batch=3)
        return [(_sorted(job(stream, place)), whole) for place, (job, whole) in jobs.items()]

    run()
    pages.where(late & (F.col("harvest_seq") % 2 != 0)).write.mode("append").parquet(f"{folder}/comment_thread_responses.parquet")
    found = run()
    want = ingest.harvest_documents(*(getattr(landed, name) for name in LANDED))
    assert _sorted(lake_store.read("lake_harvests")) == _sorted(want)
    assert all(rows == _sorted(whole(spark, tiny)) for rows, whole in found)
