"""Suggested videos: never seen before, and closer to hidden comments than popularity where tastes exist."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from vidlake.plans import recommend
from vidlake.sources.tables import TableSet


def test_suggestions_follow_tastes(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 50)
    monkeypatch.setattr(recommend, "VIDEO_BLOCK", 50)
    r = random.Random(1)
    # Made-up authors of six circles, each with videos of its own.
    chosen = {f"@a{n}": r.sample([f"v{n % 6}-{i}" for i in range(20)], 8) for n in range(300)}
    hidden = {(a, v) for a, own in chosen.items() for v in own[:2]}
    kept = [(a, v) for a, own in chosen.items() for v in own[2:]]
    comments = spark.createDataFrame([*kept, ("", "v0-0"), (None, "v0-0"), ("@new", "gone")], "comment_author string, video_id string")
    videos = spark.createDataFrame([(f"v{g}-{i}",) for g in range(6) for i in range(20)], "video_id string")
    rows = recommend.suggest_videos(videos, comments).collect()
    assert Counter(Counter(x.author for x in rows).values()) == {10: 301}
    assert not {(x.author, x.video_id) for x in rows} & set(kept)
    often = [v for v, _ in Counter(v for _, v in kept).most_common()]
    popular = {(a, v) for a, own in chosen.items() for v in [v for v in often if v not in own[2:]][:10]}
    assert len({(x.author, x.video_id) for x in rows} & hidden) > 3 * len(popular & hidden)
    assert recommend.suggest_videos(videos, comments.limit(0)).collect() == []


def test_stored_comments_are_not_suggested_again(spark, sf_small):
    t = TableSet(spark, sf_small)
    found = recommend.run_recommend_videos_to_commenters(spark, sf_small).checkpoint()
    known = t.comments.select(F.col("comment_author").alias("author"), "video_id")
    assert found.join(known, ["author", "video_id"], "left_semi").isEmpty()
    assert found.join(t.videos, "video_id", "left_anti").isEmpty()
    assert found.groupBy("author").count().where("count <> 10").isEmpty()


def test_tiles_leave_out_only_what_cannot_be_among_the_best(monkeypatch):
    monkeypatch.setattr(recommend, "AUTHORS_AT_ONCE", 16)
    monkeypatch.setattr(recommend, "VIDEOS_AT_ONCE", 25)
    r = np.random.default_rng(5)
    # Made-up tastes; videos repeat, so many scores are tied, and few of them have long vectors.
    people, films = r.normal(size=(60, 4)), np.repeat(r.normal(size=(150, 4)) * r.pareto(1.5, size=(150, 1)), 2, axis=0)
    known = {(int(a), int(v)) for a, v in zip(r.integers(0, 60, 900), r.integers(0, 300, 900))}
    tile = pd.DataFrame(
        [{"who": a, "features": x} for a, x in enumerate(people)]
        + [{"what": v, "features": x} for v, x in enumerate(films)]
        + [{"who": a, "what": v} for a, v in known]
    )
    got = recommend._best_of_tile(tile, 10)
    scores = {a: [((people[a] * films[v]).sum(), v) for v in range(300) if (a, v) not in known] for a in range(60)}
    want = {(a, v) for a, own in scores.items() for _, v in sorted(own, key=lambda x: (-x[0], x[1]))[:10]}
    assert set(zip(got["who"], got["what"])) == want and len(got) == 600
