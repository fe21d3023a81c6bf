"""Graph jobs against brute-force versions, and streaming jobs against batch versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.operators import cooccurrence
from vidlake.operators.graph import bipartite_pagerank, connected_components
from vidlake.plans import audience, ingest
from vidlake.sources.tables import TableSet
from vidlake.streaming import comments as sc

# made-up audience: authors (hubs) commenting on channels (nodes)
EDGES = [("@x", "A"), ("@x", "B"), ("@y", "B"), ("@y", "C"), ("@x", "C"), ("@z", "D"), ("@z", "E"), ("@w", "F"), ("@q", "A")]


def test_components_brute_force(spark):
    edges = spark.createDataFrame(EDGES, "hub string, node string")
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFG"], "node string")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "F": "F", "G": "G"}


def test_a_chain_of_channels_longer_than_two_hundred_is_one_component(spark):
    edges = spark.createDataFrame([(f"@{i}", f"c{j:03d}") for i in range(230) for j in (i, i + 1)], "hub string, node string")
    labels = {r.label for r in connected_components(edges.select("node"), edges).collect()}
    assert labels == {"c000"}


def test_pagerank_matches_dense_power_iteration(spark):
    edges = spark.createDataFrame(EDGES, "hub string, node string")
    got = {r.node: r.score for r in bipartite_pagerank(edges).collect()}
    nodes = sorted({n for _, n in EDGES})
    aud = {n: {h for h, m in EDGES if m == n} for n in nodes}
    w = np.array([[len(aud[a] & aud[b]) if a != b else 0 for b in nodes] for a in nodes], dtype=float)
    keep = w.sum(axis=1) > 0
    names = [n for n, k in zip(nodes, keep) if k]
    w = w[keep][:, keep]
    n = len(names)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (s / w.sum(axis=1)) @ w
        done = np.abs(nxt - s).sum() < 1e-12
        s = nxt
        if done:
            break
    assert set(got) == set(names)
    for name, value in zip(names, s):
        assert abs(got[name] - value) < 1e-9 * max(1.0, value)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_cover_every_channel(spark, sf_small):
    out = audience.run_commenter_channel_components(spark, sf_small)
    channels = TableSet(spark, sf_small).channels.select("channel_id").distinct().count()
    assert out.count() == channels
    bad = out.groupBy("component_id").agg(F.count("*").alias("n"), F.max("component_size").alias("s")).where("n != s")
    assert bad.count() == 0


def _similar_brute_force(channels, videos, comments, k=10):
    playlist_channel = {p: c for c, p in channels if c is not None}
    video_channel = {v: playlist_channel[p] for v, p in videos if p in playlist_channel}
    audience = {}
    for video, author in comments:
        if author and video in video_channel:
            audience.setdefault(video_channel[video], set()).add(author)
    out = set()
    for a in audience:
        shared = sorted(((len(audience[a] & audience[b]), b) for b in audience if b != a), key=lambda x: (-x[0], x[1]))
        shared = [(n, b) for n, b in shared if n > 0][:k]
        out |= {(a, rank, b, n) for rank, (n, b) in enumerate(shared, start=1)}
    return out


def test_similar_channels_brute_force_across_block_layouts(spark):
    # made-up channels, uploads playlists, videos and comment authors for the test
    channels = [(f"C{i:02d}", f"P{i:02d}") for i in range(14)] + [(None, "PX"), ("C00", "P00")]
    videos = [(f"V{i:02d}{j}", f"P{i:02d}") for i in range(14) for j in range(2)] + [("VX", "PX"), ("VQ", "P99")]
    comments = [("V00" + str(j % 2), "@hot") for j in range(3)]
    comments += [(f"V{i:02d}{i % 2}", "@hot") for i in range(14)]
    comments += [(f"V{i:02d}0", f"@a{i % 4}") for i in range(14)]
    comments += [(f"V{i:02d}1", f"@b{i // 3}") for i in range(14)]
    comments += [("V010", "@A0"), ("V020", None), ("V030", ""), ("VX", "@hot"), ("VQ", "@a0"), ("V050", "@solo")]
    ch = spark.createDataFrame(channels, "channel_id string, playlist_id string")
    vi = spark.createDataFrame(videos, "video_id string, playlist_id string")
    co = spark.createDataFrame(comments, "video_id string, comment_author string")
    want = _similar_brute_force(channels, videos, comments)
    for per_block, rows_per_block in [(2048, 2_000_000), (3, 7), (5, 1000), (1, 2)]:
        got = audience.similar_channels_by_audience(ch, vi, co, channels_per_block=per_block, rows_per_block=rows_per_block)
        assert {tuple(r) for r in got.collect()} == want, (per_block, rows_per_block)
    shared = {(a, b): n for a, _, b, n in want}
    assert all(shared.get((b, a), n) == n for (a, b), n in shared.items())


def test_only_the_best_pairs_leave_a_tile(monkeypatch):
    monkeypatch.setattr(cooccurrence, "_STEP", 50)
    # made-up channels that all share author 0, so every pair of them has a count
    audiences = {f"C{i:02d}": {0, *(n for n in range(1, 30) if n % (i % 7 + 2) == 0)} for i in range(60)}
    tile = pd.DataFrame([{"side": side, "item": c, "members": np.array(sorted(m))} for side in (0, 1) for c, m in audiences.items()])
    got = cooccurrence._best_of_tile(tile, 3)
    best = lambda a: sorted(((-len(audiences[a] & audiences[b]), b) for b in audiences if b != a))[:3]
    assert len(got) == 180
    assert set(got.itertuples(index=False, name=None)) == {(a, b, -n) for a in audiences for n, b in best(a)}


def test_similar_channels_schema(spark, sf_small):
    out = audience.run_similar_channels_by_audience(spark, sf_small)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("channel_id", "string"), ("rank", "int"), ("other_channel_id", "string"), ("shared_authors", "bigint")
    ]
    assert out.groupBy("channel_id", "rank").count().where("count > 1").count() == 0


def _batch_first_sightings(pages):
    items = sc._items(ingest.distinct_pages(pages)).where(F.col("comment_id").isNotNull())
    from vidlake.operators.keys import first_wins

    return first_wins(items.drop("fetched_at"), "comment_id", ["harvest_seq", "page_no", "position"]).select(
        "comment_id", "video_id", "comment_text", "comment_author", "comment_published_at", F.col("harvest_seq").alias("first_harvest_seq")
    )


def test_stream_dedupe_equals_batch(spark, sf_small):
    streamed = sorted(spark_rows(sc.run_stream_dedupe_comments(spark, sf_small)), key=repr)
    batch = sorted(spark_rows(_batch_first_sightings(TableSet(spark, sf_small).comment_thread_responses)), key=repr)
    assert streamed == batch


def test_stream_counts_equal_batch(spark, sf_small):
    got = {r.video_id: (r.distinct_comments, r.pages) for r in sc.run_stream_comment_counts(spark, sf_small).collect()}
    pages = ingest.distinct_pages(TableSet(spark, sf_small).comment_thread_responses)
    ok = pages.where(F.col("error").isNull() & F.col("response").isNotNull())
    want_pages = {r.request_id: r["count"] for r in ok.groupBy("request_id").count().collect()}
    ids = sc._items(ok).where(F.col("comment_id").isNotNull()).groupBy("video_id").agg(F.count_distinct("comment_id").alias("n"))
    want_ids = {r.video_id: r.n for r in ids.collect()}
    assert got == {v: (want_ids.get(v, 0), p) for v, p in want_pages.items()}


def test_stream_harvest_equals_batch_harvest(spark, data_dir):
    import os

    from vidlake.streaming import harvest as sh

    root = os.path.join(data_dir, "sf0.001")
    streamed = sorted(spark_rows(sh.run_stream_harvest_to_lake(spark, root)), key=repr)
    t = TableSet(spark, root)
    batch = ingest.harvest_documents(
        t.harvest_requests, t.channel_responses, t.playlist_item_responses, t.video_responses, t.comment_thread_responses
    )
    assert streamed == sorted(spark_rows(batch), key=repr)
