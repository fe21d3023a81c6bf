"""Results without reference SQL against plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from vidlake.plans import analytics, migrate, models, sketches
from vidlake.sources.tables import TableSet
from vidlake.streaming import comments as stream_comments


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, root):
    tables = TableSet(spark, root)
    return {name: getattr(tables, name).collect() for name in ("channels", "videos", "comments", "lake_harvests", "comment_thread_responses")}


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_names_that_collide(spark, root, rows):
    ids, names = defaultdict(set), defaultdict(set)
    for r in rows["channels"]:
        if r.channel_name is not None:
            ids[r.channel_name.strip().lower()].add(r.channel_id)
            names[r.channel_name.strip().lower()].add(r.channel_name)
    want = [(n, len(ids[n]), len(names[n])) for n in ids if len(ids[n]) > 1]
    assert found(analytics.run_channel_name_collisions(spark, root)) == sorted(want, key=repr)


def test_keyword_search(spark, root, rows):
    has = lambda text: "love" in (text or "").lower()
    want = [(r.video_id, has(r.video_name), has(r.video_description)) for r in rows["videos"]]
    assert found(analytics.run_search_videos_by_keyword(spark, root)) == sorted((w for w in want if w[1] or w[2]), key=repr)


def test_repeated_texts(spark, root, rows):
    groups = defaultdict(list)
    for r in rows["comments"]:
        groups[" ".join((r.comment_text or "").split()).lower()].append(r)
    want = []
    for text, own in groups.items():
        videos = {r.video_id for r in own if r.video_id is not None}
        if text and len(videos) >= 3:
            want.append((text, len(videos), len(own), len({r.comment_author for r in own if r.comment_author})))
    assert found(analytics.run_repeated_comment_texts(spark, root)) == sorted(want, key=repr)


def test_latest_channels(spark, root, rows):
    want = {r.channel_id: tuple(r) for r in rows["channels"]}
    for d in sorted(rows["lake_harvests"], key=lambda d: d.harvest_seq):
        c = d.channel
        want[c.Channel_Id] = (c.Channel_Id, c.Channel_Name, int(c.Subscribers_Count), int(c.Views), c.Channel_Description, int(c.Total_Videos), c.channel_Playlist_Id)
    assert found(migrate.run_upsert_latest_channel_stats(spark, root)) == sorted(want.values(), key=repr)


def _by_channel(rows, pairs):
    """Channel -> values of its videos' rows."""
    playlist = {r.video_id: r.playlist_id for r in rows["videos"]}
    channels, out = defaultdict(list), defaultdict(list)
    for c in rows["channels"]:
        channels[c.playlist_id].append(c.channel_id)
    for video, value in pairs:
        for channel in channels.get(playlist.get(video), ()):
            out[channel].append(value)
    return out


def test_estimated_commenters(spark, root, rows):
    authors = _by_channel(rows, ((r.video_id, r.comment_author) for r in rows["comments"] if r.comment_author))
    got = dict(found(sketches.run_approx_distinct_commenters_per_channel(spark, root)))
    assert got.keys() == authors.keys()
    assert all(abs(got[c] - len(set(a))) <= max(0.5, 0.03 * len(set(a))) for c, a in authors.items())


def test_duration_quantiles(spark, root, rows):
    lengths = _by_channel(rows, ((r.video_id, r.duration_seconds) for r in rows["videos"] if r.duration_seconds is not None))
    got = {r[0]: r[1:] for r in found(sketches.run_approx_duration_quantiles(spark, root))}
    assert got.keys() == lengths.keys()
    for channel, own in lengths.items():
        own.sort()
        for value, share in zip(got[channel], (0.5, 0.9)):
            at, slack = math.ceil(share * len(own)), max(1, int(0.01 * len(own)))
            assert value in own[max(0, at - 1 - slack) : at + slack]


def _items(rows):
    pages = {(r.harvest_seq, r.request_id, r.page_no): r for r in rows["comment_thread_responses"] if r.error is None and r.response is not None}
    for (harvest, _, page), r in pages.items():
        for n, item in enumerate(r.response["items"] or []):
            yield (harvest, page, n), item.snippet.topLevelComment


def test_frequent_authors(spark, root, rows):
    first = {}
    for place, top in _items(rows):
        if top.id is not None and (top.id not in first or place < first[top.id][0]):
            first[top.id] = place, top.snippet.authorDisplayName
    count = Counter(author for _, author in first.values() if author is not None)
    got = dict(found(sketches.run_approx_top_commenters(spark, root)))
    assert got == {a: n for a, n in count.items() if n >= 0.001 * count.total()}


def test_hourly_volume(spark, root, rows):
    hours = defaultdict(set)
    for _, top in _items(rows):
        if top.id is not None and top.snippet.publishedAt:
            at = datetime.strptime(top.snippet.publishedAt, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
            hours[int(at.timestamp()) // 3600 * 3600].add(top.id)
    got = stream_comments.run_stream_hourly_comment_volume(spark, root).selectExpr("unix_seconds(window_start)", "unix_seconds(window_end)", "comments")
    assert found(got) == sorted(((h, h + 3600, len(ids)) for h, ids in hours.items()), key=repr)


def test_view_model_coefficients(spark, root, rows):
    channels = defaultdict(list)
    for c in rows["channels"]:
        if c.subscribers is not None and c.subscribers >= 0:
            channels[c.playlist_id].append(c.subscribers)
    x, y = [], []
    for v in rows["videos"]:
        if v.view_count is not None and v.view_count >= 0 and v.duration_seconds is not None and v.duration_seconds >= 0:
            for n in channels.get(v.playlist_id, ()):
                x.append([1, math.log1p(n), math.log1p(v.duration_seconds), v.caption_status == "true"])
                y.append(math.log1p(v.view_count))
    want = np.linalg.lstsq(np.array(x, float), np.array(y), rcond=None)[0]
    got = dict(found(models.run_predict_video_views(spark, root)))
    assert [got[t] for t in models.TERMS] == pytest.approx(want.tolist(), rel=1e-6)


def test_segments_are_nearer_to_their_own_centre(spark, root, rows):
    got = models.run_channel_segments(spark, root).toPandas()
    assert sorted(got["channel_id"]) == sorted(r.channel_id for r in rows["channels"])
    x = got.drop(columns=["channel_id", "segment"]).to_numpy()
    x = (x - x.mean(axis=0)) / np.maximum(x.std(axis=0, ddof=1), 1e-12)
    segments = got["segment"].to_numpy()
    centres = np.array([x[segments == s].mean(axis=0) for s in sorted(set(segments))])
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.array(sorted(set(segments)))[nearest] == segments).mean() > 0.95
