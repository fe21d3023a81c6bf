"""Ingest jobs against brute-force Python over the collected landed responses."""

from __future__ import annotations

import os

import pytest
from conftest import spark_rows

from vidlake.plans import ingest
from vidlake.sources.tables import TableSet


def _distinct_pages(rows):
    pages = {}
    for r in rows:
        pages.setdefault((r.harvest_seq, r.request_id, r.page_no), r)
    return pages


def _clock(d):
    import re

    if d is None or not d.startswith("PT"):
        return None, None
    m = re.match(r"PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?", d)
    h, mi, s = (int(g) if g else 0 for g in m.groups())
    return f"{h:02d}:{mi:02d}:{s:02d}", 3600 * h + 60 * mi + s


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    t = TableSet(spark, root)
    return root, {
        "requests": t.harvest_requests.collect(),
        "channels": _distinct_pages(t.channel_responses.collect()),
        "playlists": _distinct_pages(t.playlist_item_responses.collect()),
        "videos": _distinct_pages(t.video_responses.collect()),
        "comments": _distinct_pages(t.comment_thread_responses.collect()),
    }


def test_ingest_channels(spark, landed):
    root, d = landed
    want = []
    for q in d["requests"]:
        r = d["channels"].get((q.harvest_seq, q.channel_id, 0))
        if r is None or r.error is not None or r.response is None or not r.response["items"]:
            continue
        i = r.response["items"][0]
        vals = [i.snippet.title, i.statistics.subscriberCount, i.statistics.viewCount, i.snippet.description,
                i.statistics.videoCount, i.contentDetails.relatedPlaylists.uploads]
        if all(v is not None for v in vals):
            want.append((q.harvest_seq, q.channel_id, *vals))
    assert sorted(spark_rows(ingest.run_ingest_channels(spark, root)), key=repr) == sorted(want, key=repr)


def test_ingest_videos(spark, landed):
    root, d = landed
    want = []
    for (h, vid, _), r in d["videos"].items():
        if r.error is not None or r.response is None or not r.response["items"]:
            continue
        i = r.response["items"][0]
        if i.statistics is None or None in (i.snippet.title, i.snippet.description, i.snippet.publishedAt,
                                            i.contentDetails.duration, i.snippet.thumbnails.default.url):
            continue
        st = i.statistics
        clock, secs = _clock(i.contentDetails.duration)

        def z(v):
            return "0" if v is None else v

        want.append((h, vid, i.snippet.title, i.snippet.description, z(st.commentCount), z(st.commentCount), z(st.viewCount),
                     z(st.likeCount), z(st.favoriteCount), i.snippet.publishedAt, clock, secs,
                     i.snippet.thumbnails.default.url, i.contentDetails.caption))
    assert sorted(spark_rows(ingest.run_ingest_videos(spark, root)), key=repr) == sorted(want, key=repr)


def _malformed(c):
    top = c.snippet.topLevelComment
    return top.id is None or None in (top.snippet.textDisplay, top.snippet.authorDisplayName, top.snippet.publishedAt)


def test_ingest_comments(spark, landed):
    root, d = landed
    videos = {}
    for (h, vid, p), r in d["comments"].items():
        videos.setdefault((h, vid), {})[p] = r
    want = []
    for (h, vid), pages in videos.items():
        pos, p = 0, 0
        while p in pages:
            r = pages[p]
            if r.error is not None or r.response is None:
                break
            stop = False
            for c in r.response["items"] or []:
                if _malformed(c):
                    stop = True
                    break
                s = c.snippet.topLevelComment
                want.append((h, vid, pos, s.id, s.snippet.textDisplay, s.snippet.authorDisplayName, s.snippet.publishedAt))
                pos += 1
            if stop or r.response["nextPageToken"] is None:
                break
            p += 1
    assert sorted(spark_rows(ingest.run_ingest_comments(spark, root)), key=repr) == sorted(want, key=repr)


def test_reject_failed_harvests(spark, landed):
    root, d = landed
    want = []
    for q in d["requests"]:
        h = q.harvest_seq
        r = d["channels"].get((h, q.channel_id, 0))
        if r is None or r.error is not None or r.response is None or not r.response["items"]:
            want.append((h, q.channel_id, "channel_failed", None))
            continue
        i = r.response["items"][0]
        if None in (i.snippet.title, i.snippet.description, i.statistics.subscriberCount, i.statistics.viewCount,
                    i.statistics.videoCount, i.contentDetails.relatedPlaylists.uploads):
            want.append((h, q.channel_id, "channel_incomplete", None))
            continue
        lists = [p for (ph, _, pn), p in d["playlists"].items() if ph == h and pn == 0 and p.error is None]
        if not lists:
            want.append((h, q.channel_id, "playlist_failed", None))
            continue
        reason = None
        for lst in lists:
            if lst.response is None:
                continue
            for item in (lst.response["items"] or [])[:50]:
                vid = item.contentDetails.videoId
                v = d["videos"].get((h, vid, 0))
                if v is None or v.error is not None or v.response is None:
                    reason = ("video_failed", vid)
                elif not v.response["items"]:
                    continue
                else:
                    x = v.response["items"][0]
                    if x.statistics is None or None in (x.snippet.title, x.snippet.description, x.snippet.publishedAt,
                                                        x.contentDetails.duration, x.snippet.thumbnails.default.url):
                        reason = ("video_incomplete", vid)
                    elif not x.contentDetails.duration.startswith("PT"):
                        reason = ("bad_duration", vid)
                if reason:
                    break
        if reason:
            want.append((h, q.channel_id, reason[0], reason[1]))
    assert sorted(spark_rows(ingest.run_reject_failed_harvests(spark, root)), key=repr) == sorted(want, key=repr)
