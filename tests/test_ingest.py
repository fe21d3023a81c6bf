"""Ingest edge cases on small made-up landed responses, and laws on the generated tables."""

from __future__ import annotations

from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.plans import ingest
from vidlake.sources.schemas import COMMENT_THREAD_RESPONSES, VIDEO_RESPONSES
from vidlake.sources.tables import TableSet

TS = "2026-01-01 00:00:00"


def _comment(cid, author="@a", text="hi"):
    return ("t" + cid, ("v", (cid, (text, author, "2026-01-01T00:00:00Z", 0)), 0))


def _page(seq, vid, page, items, next_token="n", error=None):
    import datetime

    response = None if error else (items, next_token)
    return (seq, vid, page, error, datetime.datetime(2026, 1, 1), response)


def _run_comments(spark, pages):
    df = spark.createDataFrame(pages, COMMENT_THREAD_RESPONSES)
    rows = ingest.ingest_comments(df).orderBy("harvest_seq", "video_id", "position")
    cuts = {(r.harvest_seq, r.video_id): (r.kept, r.cause) for r in ingest.comment_cuts(df).collect()}
    return [(r.video_id, r.position, r.comment_id) for r in rows.collect()], cuts


def test_a_malformed_comment_behind_the_last_page_changes_nothing(spark):
    # made-up landed pages; the page behind the last one holds a comment without an author
    pages = [_page(1, "v", 0, [_comment("a")], next_token=None), _page(1, "v", 1, [_comment("y"), _comment("z", author=None)])]
    assert _run_comments(spark, pages) == ([("v", 0, "a")], {})


def test_comment_pages_end_at_last_page_and_ignore_copies(spark):
    # made-up landed pages for the test
    pages = [
        _page(1, "v", 0, [_comment("a"), _comment("b")]),
        _page(1, "v", 0, [_comment("a"), _comment("b")]),
        _page(1, "v", 1, [_comment("c")], next_token=None),
        _page(1, "v", 2, [_comment("z")], next_token=None),
    ]
    rows, cuts = _run_comments(spark, pages)
    assert rows == [("v", 0, "a"), ("v", 1, "b"), ("v", 2, "c")]
    assert cuts == {}


def test_comment_cuts_at_failed_page_missing_page_and_malformed_comment(spark):
    pages = [
        _page(1, "f", 0, [_comment("a")]),
        _page(1, "f", 1, [], error="HTTP 403 commentsDisabled"),
        _page(1, "f", 2, [_comment("x")], next_token=None),
        _page(1, "g", 0, [_comment("a")]),
        _page(1, "g", 2, [_comment("x")], next_token=None),
        _page(1, "m", 0, [_comment("a")]),
        _page(1, "m", 1, [_comment("b"), _comment("c"), _comment("d", author=None), _comment("e")]),
        _page(1, "m", 2, [_comment("x")], next_token=None),
        _page(1, "z", 0, [], error="HTTP 403 commentsDisabled"),
    ]
    rows, cuts = _run_comments(spark, pages)
    assert rows == [("f", 0, "a"), ("g", 0, "a"), ("m", 0, "a"), ("m", 1, "b"), ("m", 2, "c")]
    assert cuts == {
        (1, "f"): (1, "failed_page"),
        (1, "g"): (1, "missing_page"),
        (1, "m"): (3, "malformed_comment"),
        (1, "z"): (0, "failed_page"),
    }


def _video_item(duration, stats=True):
    snippet = ("2026-01-01T00:00:00Z", "UC", "title", "desc", (("http://t",),))
    statistics = ("5", None, "0", None) if stats else None
    return ("youtube#video", "id", snippet, statistics, (duration, None))


def test_videos_defaults_durations_and_skips(spark):
    import datetime

    t = datetime.datetime(2026, 1, 1)
    rows = [
        (1, "a", 0, None, t, ([_video_item("PT1H2M3S")], None)),
        (1, "b", 0, None, t, ([_video_item("P1DT2H")], None)),
        (1, "c", 0, None, t, ([], None)),
        (1, "d", 0, None, t, ([_video_item("PT5M", stats=False)], None)),
        (1, "e", 0, "HTTP 500", t, None),
    ]
    out = ingest.ingest_videos(spark.createDataFrame(rows, VIDEO_RESPONSES)).orderBy("video_id")
    got = [(r.video_id, r.comment_count, r.like_count, r.duration, r.duration_seconds) for r in out.collect()]
    assert got == [("a", "0", "0", "01:02:03", 3723), ("b", "0", "0", None, None)]


def test_playlist_cap_and_positions(spark, sf_small):
    items = ingest.run_ingest_playlist_items(spark, sf_small)
    per = items.groupBy("harvest_seq").agg(F.count("*").alias("n"), F.max("position").alias("m")).collect()
    assert all(r.n <= 50 and r.m == r.n - 1 for r in per)


def test_harvest_documents_keep_rejected_harvests_out(spark, sf_small):
    t = TableSet(spark, sf_small)
    docs = ingest.harvest_documents(
        t.harvest_requests, t.channel_responses, t.playlist_item_responses, t.video_responses, t.comment_thread_responses
    )
    rejected = ingest.run_reject_failed_harvests(spark, sf_small)
    assert docs.join(rejected, "harvest_seq", "left_semi").count() == 0
    accepted = t.harvest_requests.join(rejected, "harvest_seq", "left_anti")
    channels = ingest.run_ingest_channels(spark, sf_small).join(accepted, "harvest_seq", "left_semi")
    assert docs.count() == channels.count()
    flat = docs.select("harvest_seq", F.posexplode("videos").alias("p", "v")).select(
        "harvest_seq", F.col("v.Video_Id").alias("video_id"), F.size("v.comments").alias("n")
    )
    comments = ingest.run_ingest_comments(spark, sf_small).groupBy("harvest_seq", "video_id").count()
    joined = flat.join(comments, ["harvest_seq", "video_id"], "left").where(F.coalesce("count", F.lit(0)) != F.col("n"))
    assert joined.count() == 0
