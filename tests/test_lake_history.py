"""Lake audits and histories against brute-force Python over the collected documents."""

from __future__ import annotations

import re

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.plans import lake, upkeep
from vidlake.sources.tables import TableSet


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63 else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def docs(request, spark, data_dir):
    import os

    root = os.path.join(data_dir, request.param)
    return root, sorted(TableSet(spark, root).lake_harvests.collect(), key=lambda d: d.harvest_seq)


def test_name_versions(spark, docs):
    root, rows = docs
    by_channel = {}
    for d in rows:
        if d.channel.Channel_Id is not None:
            by_channel.setdefault(d.channel.Channel_Id, []).append((d.harvest_seq, d.channel.Channel_Name))
    want = []
    for cid, seq in by_channel.items():
        runs = []
        for h, name in seq:
            if runs and runs[-1][0] == name:
                runs[-1][2] = h
            else:
                runs.append([name, h, h])
        for i, (name, first, last) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            want.append((cid, i + 1, name, first, last, nxt, i + 1 == len(runs)))
    got = spark_rows(upkeep.run_channel_name_versions(spark, root))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_merge_name_history_equals_recompute(spark, docs):
    root, rows = docs
    full = TableSet(spark, root).lake_harvests
    seqs = [d.harvest_seq for d in rows]
    cut = seqs[len(seqs) // 2]
    history = lake.channel_name_versions(full.where(F.col("harvest_seq") <= cut))
    merged = lake.merge_name_history(history, full.where(F.col("harvest_seq") > cut))
    assert sorted(spark_rows(merged), key=repr) == sorted(spark_rows(lake.channel_name_versions(full)), key=repr)


def test_video_stats_history(spark, docs):
    root, rows = docs
    seen = {}
    for d in rows:
        firsts = {}
        for v in d.videos or []:
            if v.Video_Id is not None and v.Video_Id not in firsts:
                firsts[v.Video_Id] = v
        for vid, v in firsts.items():
            seen.setdefault(vid, []).append((d.harvest_seq, _int(v.View_Count), _int(v.Like_Count), _int(v.Comment_Count)))
    want = []
    for vid, hist in seen.items():
        prev = None
        for h, views, likes, comments in hist:
            delta = views - prev[1] if prev and views is not None and prev[1] is not None else None
            want.append((vid, h, views, likes, comments, prev[0] if prev else None, delta))
            prev = (h, views)
    got = spark_rows(lake.run_video_stats_history(spark, root))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_playlist_changes(spark, docs):
    root, rows = docs
    last = {}
    want = []
    for d in rows:
        cid = d.channel.Channel_Id
        if cid is None:
            continue
        ids = {v.Video_Id for v in d.videos or [] if v.Video_Id is not None}
        if cid in last:
            prev_seq, prev_ids = last[cid]
            want += [(cid, d.harvest_seq, v, prev_seq, "added") for v in ids - prev_ids]
            want += [(cid, d.harvest_seq, v, prev_seq, "removed") for v in prev_ids - ids]
        last[cid] = (d.harvest_seq, ids)
    got = spark_rows(lake.run_playlist_changes_between_harvests(spark, root))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_duplicate_keys(spark, docs):
    root, rows = docs
    acc = {}

    def add(entity, key, seq, text):
        if key is not None:
            occ = acc.setdefault((entity, key), [0, set(), set()])
            occ[0] += 1
            occ[1].add(seq)
            if text is not None:
                occ[2].add(text)

    for d in rows:
        add("channel", d.channel.Channel_Id, d.harvest_seq, d.channel.Channel_Name)
        for v in d.videos or []:
            add("video", v.Video_Id, d.harvest_seq, v.Video_Name)
            for c in v.comments or []:
                add("comment", c.Comment_Id, d.harvest_seq, c.Comment_Text)
    want = [(e, k, o[0], len(o[1]), len(o[2])) for (e, k), o in acc.items() if o[0] >= 2]
    got = spark_rows(lake.run_duplicate_keys_in_lake(spark, root))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stale_videos(spark, docs):
    root, rows = docs
    latest = {}
    for d in rows:
        for pos, v in enumerate(d.videos or []):
            if v.Video_Id is None:
                continue
            cur = latest.get(v.Video_Id)
            if cur is None or (d.harvest_seq, -pos) > (cur[0], -cur[1]):
                latest[v.Video_Id] = (d.harvest_seq, pos, _int(v.View_Count), _int(v.Like_Count))
    want = []
    for r in TableSet(spark, root).videos.collect():
        if r.video_id in latest:
            h, _, views, likes = latest[r.video_id]
            if r.view_count != views or r.like_count != likes:
                want.append((r.video_id, r.view_count, views, r.like_count, likes, h))
    got = spark_rows(lake.run_stale_warehouse_videos(spark, root))
    assert sorted(got, key=repr) == sorted(want, key=repr)
