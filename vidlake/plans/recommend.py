"""Videos that comment authors may like next, learned from who comments where.

Implicit-feedback factorisation gives every author and every video a short vector of tastes; an author's interest in a video is
their product.  Products are computed in tiles of one block of authors and one of videos, and each tile hands on only its best
videos per author.  A tile takes its videos by falling length of their vectors, which bounds their products, and leaves an author
out once no later video can be among their best.  So no task holds all authors, all videos or more than a few million scores.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import nonempty
from vidlake.operators.topk import running_sum, top_k_per_group
from vidlake.sources.tables import TableSet

BLOCK, VIDEO_BLOCK = 1 << 16, 1 << 19
AUTHORS_AT_ONCE, VIDEOS_AT_ONCE = 512, 4096


def comment_pairs(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """(author, video_id, times) over loaded videos; comments without an author are left out."""
    named = comments.select(nonempty(F.col("comment_author")).alias("author"), "video_id").where("author is not null")
    counted = named.groupBy("author", "video_id").agg(F.count(F.lit(1)).cast("double").alias("times"))
    return counted.join(videos.select("video_id"), "video_id", "left_semi")


def numbered(rows: DataFrame, column: str, name: str) -> DataFrame:
    """The column's different values, numbered from 0 in their order."""
    values = rows.select(column).distinct().withColumn("_one", F.lit(1))
    return running_sum(values, column, "_one", "_n").select(column, (F.col("_n") - 1).cast("int").alias(name))


def _best_of_tile(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k videos of the tile with the highest products for each of its authors, known pairs left out; ties go to the smaller number."""
    people, films = tile[tile["what"].isna()].sort_values("who"), tile[tile["who"].isna()].sort_values("what")
    who, what = people["who"].to_numpy(np.int64), films["what"].to_numpy(np.int64)
    found = [pd.DataFrame({"who": [], "what": [], "score": []}).astype({"who": "int32", "what": "int32", "score": float})]
    if not len(who) or not len(what):
        return found[0]
    tastes, traits = (np.stack(side["features"]).astype(float) for side in (people, films))
    known = tile.dropna(subset=["who", "what"]).sort_values("who")
    rows, columns = np.searchsorted(who, known["who"].to_numpy(np.int64)), np.searchsorted(what, known["what"].to_numpy(np.int64))
    lengths = np.linalg.norm(traits, axis=1)
    order = np.argsort(-lengths, kind="stable")
    columns, lengths, traits, what = np.argsort(order)[columns], lengths[order], traits[order], what[order]
    rough = traits.astype(np.float32)

    for first in range(0, len(who), AUTHORS_AT_ONCE):
        own = tastes[first : first + AUTHORS_AT_ONCE]
        reach, least = np.linalg.norm(own, axis=1), np.full(len(own), -np.inf)
        reach[reach == 0] = 1
        unit = (own / reach[:, None]).astype(np.float32)
        a, b = np.searchsorted(rows, [first, first + len(own)])
        row, column = rows[a:b] - first, columns[a:b]
        at, film, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        for start in range(0, len(what), VIDEOS_AT_ONCE):
            # Single precision finds who may be among the best; bounds leave room for its errors.
            room = lengths[start] * 1e-5
            live = np.flatnonzero((least == -np.inf) | unit.any(axis=1) & (lengths[start] + room >= least))
            if not len(live):
                break
            scores = unit[live] @ rough[start : start + VIDEOS_AT_ONCE].T
            line = np.full(len(own), -1)
            line[live] = np.arange(len(live))
            here = (column >= start) & (column < start + VIDEOS_AT_ONCE) & (line[row] >= 0)
            scores[line[row[here]], column[here] - start] = -np.inf
            cut = least[live]
            new = cut == -np.inf
            if new.any() and scores.shape[1] > k:
                cut[new] = np.partition(scores[new], -k, axis=1)[:, -k]
            near = np.flatnonzero(scores >= (cut - room).astype(np.float32)[:, None])
            near = near[scores.ravel()[near] > -np.inf]
            if not len(near):
                continue
            i, j = np.divmod(near, scores.shape[1])
            at, film = np.append(at, live[i]), np.append(film, start + j)
            score = np.append(score, (own[live[i]] * traits[start + j]).sum(axis=1))
            best = np.lexsort((what[film], -score, at))
            rank = np.arange(len(at)) - np.searchsorted(at[best], at[best])
            best, rank = best[rank < k], rank[rank < k]
            at, film, score = at[best], film[best], score[best]
            last = rank == k - 1
            least[at[last]] = score[last] / reach[at[last]]
        found.append(pd.DataFrame({"who": who[first + at], "what": what[film], "score": score}).astype({"who": "int32", "what": "int32"}))
    return pd.concat(found, ignore_index=True)


def suggest_videos(videos: DataFrame, comments: DataFrame, k: int = 10, rank: int = 8, weight: float = 2.0, smooth: float = 0.3, seed: int = 3) -> DataFrame:
    """(author, rank, video_id, score): ``k`` loaded videos for each author, none of which they commented on, best first.

    Authors who commented on no loaded video get the most commented ones, with a null score.  Fewer than ``k`` come back
    only for authors who have commented on nearly all videos.
    """
    pairs = comment_pairs(videos, comments).checkpoint()
    people, films = numbered(pairs, "author", "who").checkpoint(), numbered(videos, "video_id", "what").checkpoint()
    seen = pairs.join(people, "author").join(films, "video_id").select("who", "what", "times").checkpoint()
    often = pairs.groupBy("video_id").agg(F.sum("times").alias("n")).orderBy(F.desc("n"), "video_id").limit(k)
    popular = F.posexplode(F.array(*(F.struct(F.lit(r.video_id).alias("video_id")) for r in often.collect())).cast("array<struct<video_id:string>>"))
    others = comments.select(nonempty(F.col("comment_author")).alias("author")).dropna().distinct().join(people, "author", "left_anti")
    others = others.select("author", popular.alias("at", "v")).select("author", (F.col("at") + 1).alias("rank"), "v.video_id", F.lit(None).cast("double").alias("score"))
    if seen.isEmpty():
        return others

    model = ALS(rank=rank, maxIter=10, regParam=smooth, alpha=weight, implicitPrefs=True, userCol="who", itemCol="what", ratingCol="times", seed=seed).fit(seen)
    rows, columns = max(1, ceil(people.count() / BLOCK)), max(1, ceil(model.itemFactors.count() / VIDEO_BLOCK))
    own = lambda column, n: F.pmod(F.col(column), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none, no_id = F.lit(None).cast("array<float>"), F.lit(None).cast("int")
    tiles = (
        model.userFactors.select(own("id", rows).alias("row"), each(columns).alias("col"), F.col("id").alias("who"), no_id.alias("what"), "features")
        .unionByName(model.itemFactors.select(each(rows).alias("row"), own("id", columns).alias("col"), no_id.alias("who"), F.col("id").alias("what"), "features"))
        .unionByName(seen.select(own("who", rows).alias("row"), own("what", columns).alias("col"), "who", "what", none.alias("features")))
    )

    found = tiles.groupBy("row", "col").applyInPandas(lambda tile: _best_of_tile(tile, k), "who int, what int, score double")
    ranked = top_k_per_group(found, "who", [F.desc("score"), F.col("what")], k)
    return ranked.join(people, "who").join(films, "what").select("author", "rank", "video_id", "score").unionByName(others)


def run_recommend_videos_to_commenters(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return suggest_videos(t.videos, t.comments)
